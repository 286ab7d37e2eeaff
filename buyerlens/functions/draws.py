"""Deterministic, hash-based random values for sampling and bucketing.

``rand`` and ``sample`` depend on partitioning and row order, so a task retried after executor loss
can produce different results. Hashing the row's values is stable across retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    isnull,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

NUM_BUCKETS = 10_000

_DOUBLE_BITS = 53


def row_hash(key_cols: Sequence[str], salt: str, seed: int) -> Column:
    """Return a 64-bit hash of ``key_cols``. Different salts give independent hashes."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (null, 5) from (5, null).
    null_flags = [isnull(name) for name in key_cols]
    return xxhash64(lit(seed), lit(salt), *key_cols, *null_flags)


def uniform_draw(key_cols: Sequence[str], salt: str, seed: int) -> Column:
    """Return a deterministic value in [0, 1), uniformly distributed over distinct keys."""
    top_bits = shiftrightunsigned(row_hash(key_cols, salt, seed), 64 - _DOUBLE_BITS)
    return top_bits / float(1 << _DOUBLE_BITS)


def md5_bucket(key_col: str, salt: str) -> Column:
    """Assign a bucket in [0, ``NUM_BUCKETS``) that any system with MD5 can reproduce.

    The bucket is the first eight hex digits of the MD5 of ``<salt>|<key>``, modulo ``NUM_BUCKETS``.
    """
    digest = md5(concat(lit(f"{salt}|"), col(key_col).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") % NUM_BUCKETS
