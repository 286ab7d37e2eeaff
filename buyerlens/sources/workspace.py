"""Store intermediate results on the cluster's shared storage so that they survive executor loss."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from buyerlens.sources import files
from buyerlens.sources.tables import read_partitioned

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = threading.Lock()
_current_scratch: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)

logger = logging.getLogger(__name__)


class Scratch:
    """Context manager that deletes its staged tables and checkpoints on exit.

    Only folders created by ``stage`` and ``checkpoint`` within the scope are deleted. Use ``keep``
    for results that must outlive it. Scopes may be nested.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> "Scratch":
        self._outer = _current_scratch.get()
        _current_scratch.set(self)
        return self

    def __exit__(self, *_exc_info) -> None:
        _current_scratch.set(self._outer)
        while self._folders:
            files.remove_folder(self._spark, self._folders.pop())

    def keep(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Stage ``rows`` in the enclosing scope, or permanently if there is none."""
        return _stage(self._outer, rows, partition_by)


def leaves_no_scratch[Job: Callable](job: Job) -> Job:
    """Decorate a job that takes ``(spark, ...)`` to run in a ``Scratch`` scope.

    The job's result must not depend on scratch data, which is deleted when the job returns.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with Scratch(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="buyerlens-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output`` if given; otherwise generate, log and return a new workspace path."""
    if not output:
        output = new_workspace(spark, purpose)
        logger.info("No output folder was given; writing to %s", output)
    return output


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and truncate their lineage."""
    ensure_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if scratch := _current_scratch.get():
        scratch._folders.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``checkpoint``, but write a Parquet table to allow partition and column pruning."""
    return _stage(_current_scratch.get(), rows, partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept to recompute lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _stage(
    owner: Scratch | None, rows: DataFrame, partition_by: tuple[str, ...]
) -> DataFrame:
    path = new_workspace(rows.sparkSession, "stage")
    if owner:
        owner._folders.append(path)
    rows.write.partitionBy(*partition_by).parquet(path)
    return read_partitioned(rows.sparkSession, path, rows.schema, partition_by)
