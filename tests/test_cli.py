"""Tests for the command-line interface."""

import inspect
from datetime import date

import pytest

from buyerlens import Boosting, Lookback, Method, Sampling, TrainingRun
from buyerlens.cli import build_parser, build_job_kwargs, main
from buyerlens.jobs import JOBS
from tests.support import select_fields, read_stored_rows

PARSER = build_parser()


def parameters(command: str) -> dict:
    args = PARSER.parse_args(command.split())
    return build_job_kwargs(JOBS[args.job], vars(args))


def test_jobs_use_their_defaults_when_no_options_are_given():
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters.values())[2:]
        assert parameters(f"{name} /data") == {
            param.name: param.default for param in params
        }
        assert name in PARSER.format_help()


def test_options_populate_nested_settings():
    job_kwargs = parameters(
        "fit_save_reload_score /data --starting-day 2021-01-05 --categories toys --np-ratio 3 "
        "--max-iter 7 --seed 1 --method by_user --output /out"
    )
    expected_run = TrainingRun(
        Lookback(date(2021, 1, 5)),
        ["toys"],
        sampling=Sampling(np_ratio=3, seed=1),
        boosting=Boosting(max_iter=7, seed=1),
        method=Method.BY_USER,
    )
    assert job_kwargs == {"run": expected_run, "output": "/out"}


@pytest.mark.parametrize(
    "option", ["--starting-day=2020-02-30", "--np-ratio=-1", "--method=x"]
)
def test_invalid_options_exit_with_usage_message(option, capsys):
    with pytest.raises(SystemExit):
        main(["train_category_models", "/data", option])
    assert "usage:" in capsys.readouterr().err


def test_result_is_printed_or_saved(spark, odd_dir, tmp_path, capsys):
    options = ["--starting-days", "2020-10-31", "--categories", "category4"]
    command = ["class_ratio_report", odd_dir, *options]
    main(command)
    assert "Infinity" in capsys.readouterr().out
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    main([*command, "--result", f"{tmp_path}/ratios"])
    spark.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    saved_rows = select_fields(
        read_stored_rows(tmp_path / "ratios"), "category", "negatives", "status"
    )
    assert saved_rows == [dict(category="category4", negatives=0, status="ok")]
