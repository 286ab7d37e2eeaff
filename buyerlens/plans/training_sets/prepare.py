"""Shared preparation for dataset and training jobs: split a window once and report statistics."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from buyerlens.functions.labels import class_counts, with_all_labels
from buyerlens.functions.ratios import pn_ratio
from buyerlens.operators import splitting
from buyerlens.operators.balance import account_for_days, class_ratios
from buyerlens.operators.copies import locate_copies
from buyerlens.operators.examples import (
    get_distinct_examples,
    resolve_feature_names,
    get_latest_examples,
)
from buyerlens.settings import SPLITS, Method, TrainingRun
from buyerlens.sources.snapshots import Source
from buyerlens.sources.sound_days import ReadRequest, ValidDays, with_sound_days
from buyerlens.sources.tables import replace_partitions
from buyerlens.sources.workspace import checkpoint, stage

# Takes the examples and the non-empty categories, writes the examples partitioned by category and
# split, and reads them back.
type Store = Callable[[DataFrame, Sequence[str]], DataFrame]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedSets:
    """Examples with their ``split``, per-category reports, and the starting day's class ratios."""

    rows: DataFrame
    reports: dict[str, Row]
    class_ratios: DataFrame

    def of(self, category: str) -> DataFrame:
        return self.rows.where(col("category") == category).drop("category")


def build_window_request(run: TrainingRun) -> ReadRequest:
    """Build the read request for a run's days and columns.

    With ``Method.EVERY_ROW``, duplicate rows are distinguished by their position in the files.
    """
    required_cols = ["user_id", *resolve_feature_names(run.features)]
    scan_transform = locate_copies if run.method is Method.EVERY_ROW else None
    return ReadRequest(
        run.region,
        run.lookback.days,
        run.categories,
        required_cols,
        ["loaded_at"],
        scan_transform,
    )


def assign_splits(window_df: DataFrame, run: TrainingRun) -> DataFrame:
    """Return the window's examples with ``fraction`` and ``split`` assigned by ``run.method``."""
    categories = run.categories
    features = run.features
    sampling = run.sampling
    match run.method:
        case Method.DEDUPLICATED:
            return splitting.split_window(window_df, categories, features, sampling)
        case Method.PER_DAY:
            daily_examples = get_distinct_examples(
                window_df, categories, features, by=["grass_date"]
            )
            return splitting.split_by_class_ratio(daily_examples, sampling)
        case Method.LATEST_PER_USER:
            latest_examples = get_latest_examples(window_df, categories, features).drop(
                "had_both_labels"
            )
            return splitting.split_by_class_ratio(latest_examples, sampling)
        case Method.BY_USER:
            return splitting.split_by_user(window_df, categories, features, sampling)
        case Method.EVERY_ROW:
            return splitting.split_each_day(
                window_df, run.lookback, categories, features, sampling
            )


def prepare_sets(
    spark: SparkSession,
    source: Source,
    run: TrainingRun,
    output: str,
    store: Store | None = None,
) -> PreparedSets:
    """Split the window for all categories in one pass, and write ``<output>/window_reports``.

    Missing and damaged days are skipped, and a category without a label column has no examples; the
    reports say so. The examples are staged unless another ``store`` is given.
    """

    def prepare(window: ValidDays) -> PreparedSets:
        start_time = time.perf_counter()
        daily_stats = account_for_days(window, run.lookback.days, run.categories)
        ratios = class_ratios(daily_stats.where(col("grass_date") == run.day))
        ratios = ratios.withColumn("duration_s", lit(time.perf_counter() - start_time))

        examples = assign_splits(with_all_labels(window.rows, run.categories), run)
        labeled_categories = sorted(
            {row.category for row in daily_stats.collect() if row.n_rows > row.unusable}
        )
        examples = (
            store(examples, labeled_categories)
            if store
            else stage(examples, "category", "split")
        )
        report_df = checkpoint(
            _build_report(daily_stats, examples).withColumn(
                "starting_day", lit(run.day)
            )
        )
        replace_partitions(
            report_df, f"{output}/window_reports", ["starting_day", "category"]
        )
        return PreparedSets(
            examples, {row.category: row for row in report_df.collect()}, ratios
        )

    sets = with_sound_days(spark, source, build_window_request(run), prepare)
    for report in sets.reports.values():
        is_complete = (
            report.status == "ok"
            and not report.missing_days
            and not report.skipped_days
        )
        logger.log(
            logging.INFO if is_complete else logging.WARNING, _format_report(report)
        )
    return sets


def _format_report(report: Row) -> str:
    missing = ", ".join(map(str, report.missing_days)) or "none"
    skipped = (
        ", ".join(f"{day.grass_date} ({day.status})" for day in report.skipped_days)
        or "none"
    )
    return (
        f"Window of {report.category} ending {report.starting_day} is {report.status}: "
        f"{report.rows_read} rows, {report.unusable_labels} unusable labels, "
        f"{report.positives} positive and {report.negatives} negative examples, "
        f"fraction {report.fraction:.4f}, missing days: {missing}, skipped days: {skipped}"
    )


def _build_report(days: DataFrame, examples: DataFrame) -> DataFrame:
    missing_day = when(col("status") == "missing", col("grass_date"))
    is_skipped = ~col("status").isin("missing", "loaded")
    skipped_day = when(is_skipped, struct("grass_date", "status", "error"))
    load_stats = days.groupBy("category").agg(
        sort_array(collect_list(missing_day)).alias("missing_days"),
        sort_array(collect_list(skipped_day)).alias("skipped_days"),
        F.sum("n_rows").alias("rows_read"),
        F.sum("unusable").alias("unusable_labels"),
        bool_or("has_label").alias("has_label"),
    )
    example_stats = examples.groupBy("category").agg(
        count("*").alias("n_examples"),
        *class_counts(),
        F.max("fraction").alias("fraction"),
        *[count_if(col("split") == name).alias(name) for name in (*SPLITS, "dropped")],
        count_if((col("split") == "train") & (col("label") == 1)).alias(
            "train_positives"
        ),
    )
    status = (
        when(~col("has_label"), "no_label_column")
        .when(col("n_examples") == 0, "empty")
        .otherwise("ok")
    )
    derived_cols = {
        "pn_ratio": pn_ratio(),
        "capped": col("fraction") >= 1,
        "status": status,
    }
    return (
        load_stats.join(example_stats, "category", "left")
        .fillna(0)
        .withColumns(derived_cols)
        .drop("has_label")
    )
