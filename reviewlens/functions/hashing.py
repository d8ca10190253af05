"""Deterministic pseudorandom values derived from a key and a seed, independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_BUCKETS = 10_000


def hash_bucket(seed: int, *keys: str) -> Column:
    """Hash 'seed:key:key' to a bucket in [0, `NUM_BUCKETS`) with MD5, reproducible in any engine."""
    digest = F.md5(
        F.concat_ws(":", F.lit(str(seed)), *(F.col(key).cast("string") for key in keys))
    )
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % NUM_BUCKETS


def seeded_vector(
    key: Column | str, dim: int, seed: int, low: float, high: float
) -> Column:
    """Return an array of `dim` pseudorandom values, uniformly distributed in [`low`, `high`)."""
    steps = 1 << 30
    return F.transform(
        F.sequence(F.lit(1), F.lit(dim)),
        lambda i: low
        + F.pmod(F.xxhash64(F.lit(seed), key, i), steps) * ((high - low) / steps),
    )
