"""Summarize and encode profile features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    posexplode,
    zeroifnull,
)

from buyerlens.functions.values import fill_missing_text, finite_or_null, tagged_structs
from buyerlens.operators.examples import fill_null_text_features, split_features_by_type
from buyerlens.operators.layout import broadcast_if_small
from buyerlens.operators.ranking import add_ranks

_SKETCH_ACCURACY = 5_000

# Scaling by a power of two is exact and prevents overflow when summing very large values.
_SUM_SCALE = 2.0**64


def value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` per ``feature`` and distinct ``text`` or finite ``value`` in one scan.

    Missing and infinite numeric values are counted with both columns null.
    """
    text_features, numeric_features = split_features_by_type(df, features)
    null_text = lit(None).cast("string")
    null_value = lit(None).cast("double")
    fields = {
        name: {"text": fill_missing_text(name), "value": null_value}
        for name in text_features
    }
    fields |= {
        name: {"text": null_text, "value": finite_or_null(name)}
        for name in numeric_features
    }
    unpivoted_df = df.select(*by, inline(tagged_structs("feature", fields)))
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(count("*").alias("n_rows"))


def approx_bin_edges(df: DataFrame, features: Sequence[str], n_bins: int) -> DataFrame:
    """Approximate equal-frequency bin edges per numeric feature in one scan, with no row shuffle.

    Each edge is an observed feature value with a relative rank error of at most 1/5000.
    """
    quantiles = lit([edge_no / n_bins for edge_no in range(1, n_bins)])
    feature_stats = {
        name: {
            "edges": percentile_approx(
                finite_or_null(name), quantiles, _SKETCH_ACCURACY
            ),
            "n_values": count(finite_or_null(name)),
            "n_missing": count_if(finite_or_null(name).isNull()),
        }
        for name in features
    }
    return (
        df.agg(tagged_structs("feature", feature_stats).alias("profiles"))
        .select(inline("profiles"))
        .select(
            "feature",
            posexplode("edges").alias("edge_no", "edge"),
            "n_values",
            "n_missing",
        )
        .withColumn("edge_no", col("edge_no") + 1)
    )


@dataclass(frozen=True)
class VectorEncoding:
    """One-hot encode text features and mean-impute numeric features into a dense vector.

    A text feature has one slot per training value, in code point order, plus one for unseen values.
    """

    slots: DataFrame | None
    widths: dict[str, int]
    means: dict[str, float]

    @classmethod
    def learn(cls, df: DataFrame, features: Sequence[str]) -> "VectorEncoding":
        text_features, numeric_features = split_features_by_type(df, features)
        slots_df = None
        widths = dict.fromkeys(text_features, 0)
        means = {}
        if text_features:
            vocabulary_df = add_ranks(
                value_counts(df, text_features), ["feature"], ["text"]
            )
            slot = (col("rank") - 1).cast("int").alias("slot")
            slots_df = broadcast_if_small(vocabulary_df.select("feature", "text", slot))
            widths |= dict(slots_df.groupBy("feature").count().collect())
        if numeric_features:
            mean_exprs = [
                zeroifnull(avg(finite_or_null(name) / _SUM_SCALE))
                for name in numeric_features
            ]
            scaled_means = df.agg(*mean_exprs).first()
            means = {
                name: mean * _SUM_SCALE
                for name, mean in zip(numeric_features, scaled_means)
            }
        return cls(slots_df, widths, means)

    def apply(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``features``, a fixed-length array of finite values."""
        df = fill_null_text_features(df, list(self.widths))
        encoded_cols = []
        for name, width in self.widths.items():
            lookup_df = self.slots.where(col("feature") == name).drop("feature")
            df = df.join(lookup_df.toDF(name, f"_slot_{name}"), name, "left")
            encoded_cols.append(
                _one_hot(coalesce(f"_slot_{name}", lit(width)), width + 1)
            )
        for name, mean in self.means.items():
            encoded_cols.append(array(coalesce(finite_or_null(name), lit(mean))))
        return df.select(*keep, concat(*encoded_cols).alias("features"))


def _one_hot(index: Column, length: int) -> Column:
    zero, one = lit(0.0), array(lit(1.0))
    return concat(
        array_repeat(zero, index), one, array_repeat(zero, length - 1 - index)
    )
