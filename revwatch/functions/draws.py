"""Deterministic pseudorandom values derived from a seed and a row key.

`rand(seed)` depends on partitioning, so its output can differ across clusters or task retries.
Hashing the key gives reproducible values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start and length of the five groups of a UUID within its 32 hexadecimal digits.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def seeded_integer(
    seed: int, salt: str, key: Sequence[Column], low: int, high: int
) -> Column:
    """Return a uniform integer from `low` to `high` inclusive, independent for each salt."""
    key_hash = F.xxhash64(F.lit(f"{seed}:{salt}"), *(part.cast("long") for part in key))
    return F.pmod(key_hash, F.lit(high - low + 1)) + low


def seeded_uuid(seed: int, key: Sequence[Column]) -> Column:
    """Return a 128-bit hash of the seed and key, formatted as a UUID."""
    digest = F.md5(
        F.concat_ws(":", F.lit(str(seed)), *(part.cast("string") for part in key))
    )
    return F.concat_ws(
        "-", *(F.substring(digest, start, length) for start, length in _UUID_GROUPS)
    )
