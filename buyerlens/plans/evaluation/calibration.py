"""Calibrate probabilities to correct the bias introduced by negative downsampling."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators.calibration import build_calibration_table, fit_platt_scaling
from buyerlens.plans.evaluation.predictions import RUN_KEY, read_valid_predictions


def calibration_after_downsampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's raw and odds-corrected probabilities with observed test positive rates."""
    return build_calibration_table(read_valid_predictions(spark, data_dir), RUN_KEY)


def fit_sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling per run on the test split, the only one with the original class balance."""
    return fit_platt_scaling(read_valid_predictions(spark, data_dir, "test"), RUN_KEY)
