"""Per-category purchase propensity models on Spark, from daily profile snapshots to audiences."""

from buyerlens.settings import Boosting, Lookback, Method, Sampling, TrainingRun

__all__ = ["Boosting", "Lookback", "Method", "Sampling", "TrainingRun"]
