"""Feature binning for tree models, and the MLlib stages that apply it."""

import math
import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    Bucketizer,
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, octet_length, sort_array

from buyerlens.functions.values import fill_missing_number, quoted
from buyerlens.operators.examples import split_features_by_type
from buyerlens.operators.features import value_counts
from buyerlens.operators.ranking import compute_exact_quantiles
from buyerlens.settings import UNKNOWN, Boosting
from buyerlens.sources.workspace import Scratch, checkpoint

# The vocabulary is sent to every task, and each cell uses four bytes per word during training.
MAX_WORDS, MAX_VOCABULARY_BYTES = 20_000, 16 << 20

_FILLED = "__filled"
_BIN = "__bin"
_SLOTS = "__slots"

# MLlib names each vector slot after its word and rejects empty names, so every word is prefixed.
_WORD_MARKER = "="


@dataclass(frozen=True)
class FeatureBins:
    """Vocabularies (``words``) for text features and bin ``bounds`` for numeric features.

    Each word has its own one-hot slot; out-of-vocabulary text encodes as all zeros. Numeric bin
    ``i`` covers ``[bounds[i], bounds[i + 1])``, with null and NaN treated as 0.
    """

    words: dict[str, list[str]]
    bounds: dict[str, list[float]]

    @classmethod
    def learn(
        cls, train: DataFrame, features: Sequence[str], boosting: Boosting
    ) -> "FeatureBins":
        """Fit the bins in one scan. Quantiles are exact, so they do not depend on partitioning.

        Words with fewer than ``min_instances`` rows are excluded, as no tree could split on them.
        """
        text_cols, numeric_cols = split_features_by_type(train, features)
        if not text_cols + numeric_cols:
            raise ValueError("at least one feature is needed")
        filled = train.withColumns(
            {name: fill_missing_number(name) for name in numeric_cols}
        )
        with Scratch(train.sparkSession):
            counts = checkpoint(value_counts(filled, [*text_cols, *numeric_cols]))
            vocabularies = _build_vocabularies(counts, boosting.min_instances)
            numeric_counts = counts.where(col("value").isNotNull())
            edges = dict(
                compute_exact_quantiles(
                    numeric_counts, ["feature"], boosting.max_bins
                ).collect()
            )
        return cls(
            {name: vocabularies.get(name, [UNKNOWN]) for name in text_cols},
            {name: _edges_to_splits(edges.get(name, [])) for name in numeric_cols},
        )

    @classmethod
    def of_model(cls, model: PipelineModel) -> "FeatureBins":
        """Extract the bins from a fitted or loaded model."""
        vocabularies, bounds = {}, {}
        for stage in model.stages:
            if isinstance(stage, StringIndexerModel):
                words = [label.removeprefix(_WORD_MARKER) for label in stage.labels]
                vocabularies |= _key_by_feature([stage.getOutputCol()], [words])
            elif isinstance(stage, Bucketizer):
                bounds = _key_by_feature(stage.getOutputCols(), stage.getSplitsArray())
        return cls(vocabularies, bounds)

    @property
    def features(self) -> list[str]:
        return [*self.words, *self.bounds]

    @property
    def slots(self) -> list[tuple[str, str | None]]:
        """The ``(feature, word)`` pair for each feature vector slot; numeric slots have no word."""
        one_hot = [(name, word) for name, words in self.words.items() for word in words]
        return one_hot + [(name, None) for name in self.bounds]

    def stages(self) -> list[Transformer]:
        """Build the stages that add one bin column per feature.

        Only built-in stages are used, so any Spark installation can load the model.
        """
        text_fill = f"concat('{_WORD_MARKER}', coalesce({{}}, '{UNKNOWN}'))"
        fills = {name: text_fill.format(quoted(name)) for name in self.words}
        fills |= {
            name: f"coalesce(nanvl(double({quoted(name)}), 0D), 0D)"
            for name in self.bounds
        }
        exprs = ", ".join(
            f"{fill} AS {quoted(name + _FILLED)}" for name, fill in fills.items()
        )
        stages: list[Transformer] = [
            SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")
        ]
        for name, words in self.words.items():
            labels = [_WORD_MARKER + word for word in words]
            columns = (name + _FILLED, name + _BIN)
            stages.append(
                StringIndexerModel.from_labels(labels, *columns, handleInvalid="keep")
            )
        if self.bounds:
            stages.append(
                Bucketizer(
                    splitsArray=[*self.bounds.values()],
                    **_build_column_params(self.bounds),
                )
            )
        return stages

    def vector_stages(self, binned: DataFrame) -> list[Transformer]:
        """Build the stages that assemble bin columns into ``features``, without scanning rows."""
        params = _build_column_params(self.words, _BIN, _SLOTS)
        input_cols = params["outputCols"] + [name + _BIN for name in self.bounds]
        one_hot = (
            [OneHotEncoder(dropLast=True, **params).fit(binned)] if self.words else []
        )
        return [*one_hot, VectorAssembler(inputCols=input_cols, outputCol="features")]

    def mark_ordered(self, binned: DataFrame) -> DataFrame:
        """Mark the bucketized columns as numeric in their ML metadata.

        Bucketizer marks its output as categorical, which would make trees ignore the bin order.
        """
        for name in self.bounds:
            binned = binned.withMetadata(name + _BIN, {"ml_attr": {"type": "numeric"}})
        return binned


def get_bin_columns(binned: DataFrame) -> list[str]:
    return [name for name in binned.columns if name.endswith(_BIN)]


def split_pipeline_at_binning(
    model: PipelineModel,
) -> tuple[PipelineModel, PipelineModel]:
    """Split a pipeline into its binning stages and the remaining stages, which need only bins."""
    binner_types = SQLTransformer, StringIndexerModel, Bucketizer
    n_binners = sum(isinstance(stage, binner_types) for stage in model.stages)
    return PipelineModel(model.stages[:n_binners]), PipelineModel(
        model.stages[n_binners:]
    )


def _build_vocabularies(counts: DataFrame, min_rows: int) -> dict[str, list[str]]:
    """Collect the words that occur in at least ``min_rows`` rows for each text feature.

    Raises ``ValueError`` if the combined vocabulary exceeds the size limits.
    """
    words = counts.where(col("text").isNotNull() & (col("n_rows") >= min_rows))
    n_words, n_bytes = words.agg(count("*"), F.sum(octet_length("text"))).collect()[0]
    if n_words > MAX_WORDS or (n_bytes or 0) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"the text features have {n_words} values ({n_bytes} bytes) with at least {min_rows} "
            "rows each, too many to encode; raise min_instances or leave a feature out"
        )
    return dict(
        words.groupBy("feature").agg(sort_array(collect_list("text"))).collect()
    )


def _edges_to_splits(edges: Sequence[float]) -> list[float]:
    """Convert inclusive upper edges to Bucketizer splits, with finite bins indexed from 1.

    Index 0 is avoided because MLlib infers the frequency of 0 from a sample and could lose the bin.
    """
    above_edges = {math.nextafter(edge, math.inf) for edge in edges}
    return sorted({-math.inf, -sys.float_info.max, *above_edges, math.inf})


def _build_column_params(
    features: Iterable[str], source: str = _FILLED, target: str = _BIN
) -> dict:
    return {
        "inputCols": [name + source for name in features],
        "outputCols": [name + target for name in features],
    }


def _key_by_feature(
    bin_columns: Sequence[str], values: Sequence[Sequence]
) -> dict[str, list]:
    return {
        name.removesuffix(_BIN): list(items) for name, items in zip(bin_columns, values)
    }
