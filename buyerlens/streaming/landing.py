"""Read landing files as a stream and process them in micro-batches."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from buyerlens.sources.workspace import Scratch

# Cap the micro-batch size after an outage to limit the cost of a retry.
MAX_BATCH_BYTES = 256 << 30

type Writers = DataStreamWriter | Sequence[DataStreamWriter]


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders using an explicit schema."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def create_batch_writer(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output: str,
    mode: str = "append",
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer for ``handler`` that checkpoints to ``<output>/progress``.

    A restart may retry the last batch with the same ID, so ``handler`` must be idempotent.
    Any data that the handler stages or checkpoints is cleaned up when the batch ends.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/progress"
    )
    return writer.foreachBatch(process_with_cleanup)


def process_available_files(writers: Writers) -> None:
    """Start each query from its checkpoint, process all available files, and stop."""
    with ExitStack() as stack:
        queries = []
        for writer in writers if isinstance(writers, Sequence) else [writers]:
            queries.append(writer.trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
