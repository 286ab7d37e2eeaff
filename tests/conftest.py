import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from buyerlens.sources import workspace
from tests.odd_tables import make_edge_case_tables, write_tables

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The suite's many short queries run faster without the optimizing JIT compiler.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def new_scratch(spark):
    """Return a function that lists the staged tables and checkpoints the test has left behind."""
    root = Path(workspace.ensure_checkpoint_dir(spark).removeprefix("file:"))

    def list_scratch_paths() -> set[Path]:
        return {
            *root.glob("stage-*"),
            *root.glob("rdd-*/part-*"),
            *root.glob("*/rdd-*/part-*"),
        }

    initial_paths = list_scratch_paths()
    return lambda: list_scratch_paths() - initial_paths


@pytest.fixture
def staged(monkeypatch):
    """Record every DataFrame staged during the test."""
    staged_dfs, original_stage = [], workspace._stage

    def stage_spy(owner, df, partition_by):
        staged_dfs.append(df)
        return original_stage(owner, df, partition_by)

    monkeypatch.setattr(workspace, "_stage", stage_spy)
    return staged_dfs


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
