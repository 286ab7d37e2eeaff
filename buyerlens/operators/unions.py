"""Union DataFrames whose columns are in different orders."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from buyerlens.functions.values import quoted
from buyerlens.sources.tables import require_columns


def union_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Union all sources by column name, using the columns of the first source.

    Extra columns in later sources are dropped; a missing column raises an error.
    """
    if not sources:
        raise ValueError("there are no sources to unite")
    columns = sources[0].columns
    for position, source in enumerate(sources, start=1):
        require_columns(source.columns, columns, f"source {position}")
    aligned = [source.select(*map(quoted, columns)) for source in sources]
    return reduce(DataFrame.unionByName, aligned)
