"""Tests for the scoring parity check between exported tree nodes and their pipeline model."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from buyerlens import Boosting, TrainingRun
from buyerlens.operators.ensembles import Ensembles
from buyerlens.plans.training.publishing import publish_model_tables
from tests.odd_tables import make_shopper_snapshots, write_tables

TRAINING_RUN = TrainingRun(
    categories=["category1"], boosting=Boosting(max_iter=2, min_instances=5)
)


def test_duplicate_profiles_are_compared_once_but_all_counted(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"profile_snapshots": make_shopper_snapshots([31], users=150) * 4}
    )
    row_counts = []

    def add_mismatched_margin(_ensembles, df, rounded):
        row_counts.append(df.count())
        return df.withColumn("margin", col("expected") + 1)

    with patch.object(Ensembles, "with_margin", add_mismatched_margin):
        with pytest.raises(RuntimeError, match="score 600 profiles unlike"):
            publish_model_tables(spark, data_dir, TRAINING_RUN)
    assert 0 < sum(row_counts) <= 150
