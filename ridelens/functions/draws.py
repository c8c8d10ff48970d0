"""Deterministic pseudorandom values keyed by trip id and seed, independent of row order, partitioning and retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.schema import TRIP_ID


def trip_random_key(seed: int, salt: str) -> Column:
    """Return a pseudorandom 64-bit integer per trip.

    Keys never collide because the hash is a bijection on 64-bit inputs. Different salts give independent
    values for the same seed, so sampling does not bias a subsequent split.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(TRIP_ID).cast("bigint"))


def uniform(seed: int, salt: str) -> Column:
    """Return a uniform pseudorandom number in [0, 1) per trip."""
    return F.shiftrightunsigned(trip_random_key(seed, salt), 11) / float(1 << 53)
