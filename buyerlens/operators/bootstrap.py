"""Poisson bootstrap for PR AUC that avoids replicating rows per resample.

Each row occurs Poisson(1) times in a resample, so ``k`` interchangeable rows together occur
Poisson(``k``) times. The ranking is compressed into segments (the ``stretches`` column), each with
three counts: the negatives since the last positive, then the positives and the negatives tied at
the next positive's score. Segments are packed into blocks of bounded size. The first pass samples
each block's totals to derive its cumulative offsets. The second pass repeats the same draws and
computes each block's contribution to the AUC.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    least,
    lit,
    percentile,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from buyerlens.functions.draws import row_hash
from buyerlens.functions.labels import has_both_classes
from buyerlens.operators.metrics import (
    CLASSES,
    compute_auc_from_curve,
    build_exact_curve,
)
from buyerlens.settings import Sampling
from buyerlens.sources.workspace import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESAMPLES = 400
POSITIVES_PER_BLOCK = 2048
CONFIDENCE_LEVEL = 0.95


def compute_pr_auc_intervals(
    df: DataFrame,
    keys: Sequence[str],
    resamples: int = RESAMPLES,
    seed: int = Sampling.seed,
    block_size: int = POSITIVES_PER_BLOCK,
) -> DataFrame:
    """Compute the exact ``pr_auc`` and a 95% confidence interval (``low``, ``high``) per group.

    Groups missing either class are excluded.
    """
    keys, block_keys = list(keys), [*keys, "block"]
    curve = build_exact_curve(df, keys)
    blocks = checkpoint(_blocks(curve, keys, block_size))
    blocks = blocks.withColumn(
        "seed", shiftrightunsigned(row_hash(block_keys, "bootstrap", seed), 1)
    )

    @arrow_udf("array<array<long>>")
    def resample_totals(seeds: pa.Array, segments: pa.Array) -> pa.Array:
        totals = [
            _block_totals(_resample_counts(*block, resamples))
            for block in zip(seeds, segments)
        ]
        return pa.array(
            [pairs.tolist() for pairs in totals], pa.list_(pa.list_(pa.int64()))
        )

    @arrow_udf("array<double>")
    def resample_areas(
        seeds: pa.Array, segments: pa.Array, above: pa.Array
    ) -> pa.Array:
        draws = (_resample_counts(*block, resamples) for block in zip(seeds, segments))
        return pa.array(list(map(_block_pr_auc, draws, above)), pa.list_(pa.float64()))

    block_window = Window.partitionBy(*keys, "resample").orderBy("block")
    offsets = [F.sum(name).over(block_window) - col(name) for name in CLASSES]
    per_block = (
        blocks.select(*block_keys, posexplode(resample_totals("seed", "stretches")))
        .selectExpr(
            *block_keys, "pos AS resample", "col[0] AS positives", "col[1] AS negatives"
        )
        .withColumn("above", array(*offsets))
        .groupBy(*block_keys)
        .agg(
            sort_array(collect_list(struct("resample", *CLASSES, "above"))).alias(
                "drawn"
            )
        )
    )
    tail = (1 - CONFIDENCE_LEVEL) / 2
    bounds = percentile(
        least(col("area") / col("positives"), lit(1.0)), [tail, 1 - tail]
    )
    intervals = (
        blocks.join(per_block, block_keys)
        .withColumn("area", resample_areas("seed", "stretches", "drawn.above"))
        .select(*keys, inline(arrays_zip("drawn", "area")))
        .select(*keys, "drawn.*", "area")
        .groupBy(*keys, "resample")
        .agg(*[F.sum(name).alias(name) for name in (*CLASSES, "area")])
        .where(has_both_classes())
        .groupBy(*keys)
        # Round off floating-point noise from the block summation order so reruns match exactly.
        .agg(F.round(bounds[0], 10).alias("low"), F.round(bounds[1], 10).alias("high"))
    )
    return compute_auc_from_curve(curve, keys).drop("roc_auc").join(intervals, keys)


def _blocks(curve: DataFrame, keys: Sequence[str], block_size: int) -> DataFrame:
    positives, negatives = map(col, CLASSES)
    tied_negatives = when(positives > 0, negatives).otherwise(0)
    counts = array(
        F.sum(negatives - tied_negatives), F.sum(positives), F.sum(tied_negatives)
    )
    sorted_segments = sort_array(collect_list(struct("positives_above", "counts")))
    return (
        curve.groupBy(
            *keys, (col("running_positives") - positives).alias("positives_above")
        )
        .agg(counts.alias("counts"))
        .groupBy(*keys, expr(f"positives_above div {block_size}").alias("block"))
        .agg(flatten(sorted_segments["counts"]).alias("stretches"))
    )


def _resample_counts(
    seed: pa.Scalar, segments: pa.ListScalar, resamples: int
) -> np.ndarray:
    """Draw Poisson counts with shape ``(3, n_segments, resamples)``.

    The first axis holds leading negatives, positives and tied negatives.
    """
    counts = segments.values.to_numpy().reshape(-1, 3).T
    rng = np.random.default_rng(seed.as_py())
    return rng.poisson(counts[..., None], (*counts.shape, resamples))


def _block_totals(draws: np.ndarray) -> np.ndarray:
    leading_negatives, positives, tied_negatives = draws.sum(axis=1)
    return np.column_stack([positives, leading_negatives + tied_negatives])


def _block_pr_auc(draws: np.ndarray, above: pa.ListScalar) -> np.ndarray:
    """Return the block's trapezoidal PR area per resample, not yet divided by total positives."""
    leading_negatives, positives, tied_negatives = draws
    tp_offset, fp_offset = above.values.flatten().to_numpy().reshape(-1, 2).T
    tp = tp_offset + positives.cumsum(axis=0)
    predicted = tp + fp_offset + (leading_negatives + tied_negatives).cumsum(axis=0)
    prev_predicted = predicted - positives - tied_negatives
    precision = tp / predicted.clip(min=1)
    prev_precision = np.where(
        prev_predicted > 0, (tp - positives) / prev_predicted.clip(min=1), precision
    )
    return (positives * (prev_precision + precision) / 2).sum(axis=0)
