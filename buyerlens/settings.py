"""Job parameters. Defaults match the daily production run."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from enum import StrEnum

# Source table, region and date for the daily training run.
DATABASE = "ecommerce"
SNAPSHOT_TABLE = "daily_profiles"
REGION = "TW"
STARTING_DAY = date(2020, 10, 31)

# Product categories that are trained daily, served, and available on request, respectively.
CATEGORIES = ("category1", "category2")
SERVED_CATEGORIES = ("category1", "category2", "category3")
CONFIGURED_CATEGORIES = ("category1", "category2", "category3", "category4")

# Profile features and the placeholder for missing text values.
TEXT_FEATURES = ("age_range", "gender")
NUMERIC_FEATURES = ("tenure_months", "visits_30d", "spend_30d")
FEATURES = TEXT_FEATURES + NUMERIC_FEATURES
UNKNOWN = "unknown"

SPLITS = ("train", "validation", "test")

# Users with a probability above this threshold are predicted positive.
DECISION_THRESHOLD = 0.5

# A snapshot is considered complete this many days after its date; rows loaded after that are late.
ALLOWED_LATENESS_DAYS = 3


def as_day(day: date | str) -> date:
    """Parse a ``YYYY-MM-DD`` string as a date. Dates are returned unchanged."""
    return day if isinstance(day, date) else date.fromisoformat(day)


@dataclass(frozen=True)
class Lookback:
    """A training window: ``length`` days, ``stride`` apart, counted back from ``starting_day``."""

    starting_day: date = STARTING_DAY
    length: int = 10
    stride: int = 1

    def __post_init__(self) -> None:
        object.__setattr__(self, "starting_day", as_day(self.starting_day))
        if self.length < 1 or self.stride < 1:
            raise ValueError(f"length and stride must be at least 1: {self}")

    @property
    def days(self) -> list[date]:
        """The window's days, newest first."""
        return [
            self.starting_day - timedelta(step * self.stride)
            for step in range(self.length)
        ]

    @property
    def first_day(self) -> date:
        return self.starting_day - timedelta((self.length - 1) * self.stride)

    @property
    def next_day(self) -> date:
        """The first out-of-sample day after the training window."""
        return self.starting_day + timedelta(1)


@dataclass(frozen=True)
class Sampling:
    """Parameters for rebalancing and splitting examples.

    ``test_share`` is held out first and preserves the original class distribution. The remaining
    negatives are downsampled toward ``np_ratio`` per positive, and ``validation_share`` of the
    resulting examples is held out for validation.
    """

    np_ratio: float = 2.0
    test_share: float = 0.05
    validation_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if not (math.isfinite(self.np_ratio) and self.np_ratio > 0):
            raise ValueError(
                f"np_ratio must be finite and positive, not {self.np_ratio}"
            )
        if not (0 <= self.test_share < 1 and 0 <= self.validation_share < 1):
            raise ValueError(f"shares must lie in [0, 1): {self}")


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters; ``min_instances`` is the minimum row count per node."""

    max_iter: int = 210
    max_depth: int = 12
    max_bins: int = 32
    min_instances: int = 512
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.max_iter, self.max_depth, self.min_instances) < 1
            or self.max_bins < 2
        ):
            raise ValueError(
                f"a model needs a tree, a level, a row per node and two bins: {self}"
            )


STRIDED_LOOKBACK = Lookback(stride=3)

# For jobs that use out-of-time evaluation and so need no random holdout.
TRAIN_ONLY = Sampling(test_share=0.0, validation_share=0.0)

# For jobs that compare many models, where relative ranking matters more than peak accuracy.
LIGHT_BOOSTING = Boosting(max_iter=20, max_depth=4, min_instances=32)


class Method(StrEnum):
    """Strategy for splitting a window of snapshots into train, validation and test sets.

    ``DEDUPLICATED`` splits distinct examples and downsamples by the window's class ratio.
    ``PER_DAY`` deduplicates examples within each day.
    ``LATEST_PER_USER`` keeps only each user's latest example.
    ``BY_USER`` splits distinct examples by user, so no user appears in more than one split.
    ``EVERY_ROW`` keeps duplicates and downsamples by the starting day's positive rate.
    """

    DEDUPLICATED = "deduplicated"
    PER_DAY = "per_day"
    LATEST_PER_USER = "latest_per_user"
    BY_USER = "by_user"
    EVERY_ROW = "every_row"


@dataclass(frozen=True)
class TrainingRun:
    """Configuration for one run of the training job."""

    lookback: Lookback = Lookback()
    categories: Sequence[str] = CATEGORIES
    features: Sequence[str] = FEATURES
    sampling: Sampling = Sampling()
    boosting: Boosting = Boosting()
    method: Method = Method.DEDUPLICATED
    region: str = REGION

    def __post_init__(self) -> None:
        object.__setattr__(self, "categories", tuple(dict.fromkeys(self.categories)))
        object.__setattr__(self, "method", Method(self.method))

    @property
    def day(self) -> date:
        return self.lookback.starting_day

    @property
    def category(self) -> str:
        """The run's only category. Raises ValueError unless there is exactly one."""
        if len(self.categories) != 1:
            raise ValueError(
                f"this job takes exactly one category, not {self.categories}"
            )
        return self.categories[0]

    def starting_on(self, day: date) -> "TrainingRun":
        """Return a copy of this run with the given starting day."""
        return replace(self, lookback=replace(self.lookback, starting_day=day))
