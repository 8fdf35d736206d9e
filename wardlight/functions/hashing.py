"""Stable, engine-neutral hash buckets for reproducible splits.

``stable_bucket`` is a multiplicative (Lehmer) hash of an integer key and a seed.
It depends only on the key and the seed, so partitioning, reruns or adding other
keys never move a key, and it is plain integer arithmetic, so any SQL engine can
reproduce the same population tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODULUS = 2147483647  # 2^31 - 1, a prime
MULTIPLIER = 48271


def stable_hash(key: str | Column, seed: int) -> Column:
    """Hash of a non-negative integer key in [0, 2^31 - 1)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.pmod(k, F.lit(MODULUS)) * MULTIPLIER + F.lit(seed), F.lit(MODULUS))


def stable_bucket(key: str | Column, seed: int, buckets: int = 1000) -> Column:
    """Bucket in [0, buckets) of ``key`` under ``seed``."""
    return F.pmod(stable_hash(key, seed), F.lit(buckets)).cast("int")


def stable_bucket_sql(key: str, seed: int, buckets: int = 1000) -> str:
    """The same bucket as SQL text for engines other than Spark (non-negative keys)."""
    return f"((({key} % {MODULUS}) * {MULTIPLIER} + {seed}) % {MODULUS}) % {buckets}"


def mixed_hash(seed: int, *keys: str | Column) -> Column:
    """Well-mixed 64-bit hash of keys and a seed, for draws and quantile splits."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(seed), *cols)
