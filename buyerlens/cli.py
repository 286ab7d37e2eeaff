"""Command-line interface: ``buyerlens <job> <data_dir> [options]``.

Options are generated from each job's function signature. Settings dataclasses, such as
``Lookback`` and ``Boosting``, are flattened into one option per field.
"""

import argparse
import inspect
import logging
import textwrap
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from buyerlens.jobs import JOBS, JOBS_BY_TOPIC
from buyerlens.settings import Method
from buyerlens.sources.workspace import Scratch

MAX_DISPLAY_ROWS = 40

# Without this, AQE does not split a skewed join that is followed by an aggregation on the join key.
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Help text for options shared across jobs.
_OPTION_HELP = {
    "output": "folder for what the job writes; without it a new one under spark.checkpoint.dir",
    "database": "database of the session's catalog",
    "table": "name of the table",
    "region": "market whose snapshots are read",
    "categories": "product categories, each with a column label_<category>",
    "features": "profile columns to use",
    "starting_day": "newest day of the window",
    "length": "number of days in the window",
    "stride": "days between two days of the window",
    "method": "how the window becomes examples: " + ", ".join(Method),
    "np_ratio": "wanted negatives per positive outside test",
    "test_share": "share of the examples held out before thinning",
    "validation_share": "share of the thinned examples set aside",
    "max_iter": "number of trees",
    "max_depth": "levels of a tree below its root",
    "max_bins": "bins per feature",
    "min_instances": "least number of rows per node",
    "model_day": "newest day that the stored models were trained on",
    "day": "day of the snapshot to read",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show the first rows of its result or write it to Parquet."""
    parser = build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        job_kwargs = build_job_kwargs(job, vars(args))
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("buyerlens").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"buyerlens {args.job}").getOrCreate()
    spark.conf.set(
        _FORCE_SKEW_JOIN_CONF, spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) or "true"
    )
    with Scratch(spark):
        result_df = job(spark, args.data_dir, **job_kwargs)
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "buyerlens", epilog=_format_job_list(), formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="job", help="see below"
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), formatter_class=formatter
        )
        subparser.add_argument(
            "data_dir", help="folder of the input tables or snapshot folders"
        )
        subparser.add_argument(
            "--result", help="new folder in which to save the result as Parquet"
        )
        for option, default in dict(
            _flatten_defaults(_get_parameter_defaults(job))
        ).items():
            _add_option(subparser, option, default)
    return parser


def build_job_kwargs(job: Callable, options: Mapping[str, Any]) -> dict[str, Any]:
    """Return keyword arguments for ``job``, rebuilding settings objects from flat ``options``."""
    return {
        name: _resolve_parameter(name, default, options)
        for name, default in _get_parameter_defaults(job).items()
    }


def _get_parameter_defaults(job: Callable) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _get_field_values(settings: Any) -> dict[str, Any]:
    return {field.name: getattr(settings, field.name) for field in fields(settings)}


def _flatten_defaults(defaults: Mapping[str, Any]) -> Iterator[tuple[str, Any]]:
    for name, default in defaults.items():
        if is_dataclass(default):
            yield from _flatten_defaults(_get_field_values(default))
        else:
            yield name, default


def _resolve_parameter(name: str, default: Any, options: Mapping[str, Any]) -> Any:
    if not is_dataclass(default):
        return options[name]
    values = _get_field_values(default).items()
    return replace(
        default,
        **{field: _resolve_parameter(field, value, options) for field, value in values},
    )


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    is_list = isinstance(default, tuple)
    values = default if is_list else (default,)
    converters = {date: date.fromisoformat, type(None): str}
    default_help = (
        "" if default is None else f" (default: {' '.join(map(str, values))})"
    )
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=converters.get(type(values[0]), type(values[0])),
        nargs="+" if is_list else None,
        default=default,
        help=_OPTION_HELP.get(name, "") + default_help,
    )


def _format_job_list() -> str:
    lines = []
    for topic, jobs in JOBS_BY_TOPIC.items():
        lines.append(f"\n{topic}:")
        for job in jobs:
            name = f"  {job.__name__:32}"
            summary = inspect.getdoc(job).splitlines()[0]
            lines.append(
                textwrap.fill(name + summary, 100, subsequent_indent=" " * len(name))
            )
    return "\n".join(lines)
