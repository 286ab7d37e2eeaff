"""Failure isolation for training tasks, so that one failure does not stop the others."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from buyerlens.operators.boosting import InsufficientTrainingDataError

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TaskOutcome:
    """The outcome of a training task: ``trained`` (with a result), ``skipped`` or ``failed``."""

    status: str
    error: str | None
    duration_s: float
    result: Any = None

    @property
    def ending(self) -> tuple[str, str | None, float]:
        return self.status, self.error, self.duration_s


def attempt_training(name: str, train_fn: Callable[[str], Any]) -> TaskOutcome:
    """Run ``train_fn(name)`` and return its outcome, logging exceptions instead of raising them."""
    start_time = time.perf_counter()
    try:
        result = train_fn(name)
    except InsufficientTrainingDataError as error:
        logger.warning("Skipping %s: %s", name, error)
        return TaskOutcome("skipped", str(error), time.perf_counter() - start_time)
    except Exception as error:
        logger.exception("The task for %s failed", name)
        return TaskOutcome(
            "failed",
            f"{type(error).__name__}: {error}",
            time.perf_counter() - start_time,
        )
    logger.info("Finished %s", name)
    return TaskOutcome("trained", None, time.perf_counter() - start_time, result)
