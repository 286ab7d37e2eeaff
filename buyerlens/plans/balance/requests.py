"""Validate queued training requests and compute their dataset sizes before they run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from buyerlens.functions.ratios import pn_ratio, sampling_fraction
from buyerlens.functions.values import epoch_day, finite_or_null
from buyerlens.operators.layout import broadcast_if_small
from buyerlens.operators.windows import (
    WINDOWS_PER_BLOCK,
    count_per_window,
    compute_example_coverage,
    window_bit,
)
from buyerlens.settings import CONFIGURED_CATEGORIES, TEXT_FEATURES, TrainingRun
from buyerlens.sources.snapshots import read_snapshots
from buyerlens.sources.tables import distinct_values, read_table
from buyerlens.sources.workspace import checkpoint

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_WINDOW_KEY = ["starting_day", "rolling_days"]


def run_requested_windows(
    spark: SparkSession,
    data_dir: str,
    configured: Sequence[str] = CONFIGURED_CATEGORIES,
    defaults: TrainingRun = TrainingRun(features=TEXT_FEATURES),
) -> DataFrame:
    """Return a status per request and category, with window counts and sampling fraction if ``ok``.

    The other statuses are ``bad_arguments``, ``unknown_category`` and ``no_data``. All windows are
    counted in a single pass, regardless of their number or overlap.
    """
    requests = validate_requests(
        read_table(spark, data_dir, "run_requests"), configured, defaults
    )
    snapshots = read_snapshots(spark, data_dir).where(
        col("grass_region") == defaults.region
    )

    requested_windows = _windows_with_data(requests.where(isnull("fault")), snapshots)
    coverage = compute_example_coverage(
        _with_windows(snapshots, requested_windows), configured, defaults.features
    )
    status = coalesce("fault", when(isnull("window_no"), "no_data").otherwise("ok"))
    requests_with_counts = (
        requests.join(requested_windows, _WINDOW_KEY, "left")
        .join(count_per_window(coverage), ["window_no", "category"], "left")
        .fillna(0, ["positives", "negatives"])
        .withColumn("status", status)
    )
    metrics = {
        "days_loaded": array_size("days"),
        "positives": col("positives"),
        "negatives": col("negatives"),
        "fraction": sampling_fraction(pn_ratio(), col("np_ratio")),
    }
    metrics_if_ok = [
        when(col("status") == "ok", value).alias(name)
        for name, value in metrics.items()
    ]
    return requests_with_counts.select(
        "request_id", "category", "status", *metrics_if_ok
    )


def validate_requests(
    requests: DataFrame, configured: Sequence[str], defaults: TrainingRun
) -> DataFrame:
    """Return one row per request and category, with defaults applied and any error in ``fault``."""
    day_text = coalesce("starting_day", lit(defaults.day.isoformat()))
    categories = coalesce("production_list", lit(list(defaults.categories)))
    with_defaults = requests.select(
        "request_id",
        explode(array_distinct(array_compact(categories))).alias("category"),
        when(day_text.rlike(_DATE_PATTERN), day_text.try_cast("date")).alias(
            "starting_day"
        ),
        coalesce("rolling_days", lit(defaults.lookback.length)).alias("rolling_days"),
        coalesce("np_ratio", lit(defaults.sampling.np_ratio)).alias("np_ratio"),
    )
    has_valid_args = (
        isnotnull("starting_day")
        & (col("rolling_days") >= 1)
        & (finite_or_null("np_ratio") > 0)
    )
    category_error = when(~col("category").isin(list(configured)), "unknown_category")
    return with_defaults.withColumn(
        "fault", when(has_valid_args, category_error).otherwise("bad_arguments")
    )


def _windows_with_data(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the distinct non-empty windows, each with a ``window_no`` and its loaded ``days``."""
    snapshot_days = (
        snapshots.select("grass_date").distinct().agg(collect_list("grass_date"))
    )
    last_day = epoch_day("starting_day")
    first_day = last_day - col("rolling_days") + 1
    return checkpoint(
        requests.select(*_WINDOW_KEY)
        .distinct()
        .select("*", snapshot_days.scalar().alias("days"))
        .withColumn("window_no", monotonically_increasing_id())
        .withColumn(
            "days",
            F.filter("days", lambda day: epoch_day(day).between(first_day, last_day)),
        )
        .where(array_size("days") > 0)
    )


def _with_windows(snapshots: DataFrame, requested_windows: DataFrame) -> DataFrame:
    """Filter snapshots to the requested days and add ``block`` and the ``windows`` bitmask."""
    block = expr(f"window_no div {WINDOWS_PER_BLOCK}").alias("block")
    daily_bitmasks = broadcast_if_small(
        requested_windows.withColumn("grass_date", explode("days"))
        .groupBy("grass_date", block)
        .agg(bit_or(window_bit(col("window_no") % WINDOWS_PER_BLOCK)).alias("windows"))
    )
    is_requested_day = col("grass_date").isin(
        distinct_values(daily_bitmasks, "grass_date")
    )
    return snapshots.where(is_requested_day).join(daily_bitmasks, "grass_date")
