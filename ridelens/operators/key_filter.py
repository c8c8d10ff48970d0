"""A Bloom filter built from plain joins, to prefilter a large table before a shuffle join with a small key set.

Up to 10 million keys, the false positive rate is about 1%. Far beyond that the filter saturates and all rows pass,
leaving the filtering to the exact join that follows. The key must have the same type in both tables.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is stored as a table of its non-zero 64-bit words, so this caps the row count of the broadcast.
MAX_WORDS = 1 << 21
BITS_PER_KEY = 4


def prefilter(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return all rows whose `key` is in `keys`, plus some false positives, without shuffling `rows`."""
    return _join_bloom_filter(rows, keys, key, "semi")


def prefilter_with_range(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Apply `prefilter` after a min/max key predicate, which enables data skipping when scanning a sorted table."""
    keys = keys.select(F.col(key).cast(rows.select(key).schema[0].dataType))
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    return prefilter(rows.filter(F.col(key).between(min_key, max_key)), keys, key)


def anti_join_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Perform an exact anti join that shuffles only the rows matching the filter, at the cost of a second scan."""
    candidates_df = prefilter(rows, keys, key)
    excluded_keys_df = keys.select(F.col(key).alias("unwanted"))
    false_positives_df = candidates_df.join(
        excluded_keys_df, candidates_df[key] == excluded_keys_df["unwanted"], "anti"
    )
    return _join_bloom_filter(rows, keys, key, "anti").union(false_positives_df)


def _join_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, how: str
) -> DataFrame:
    word_index, bitmask = _place(F.col(key))
    bloom_df = F.broadcast(
        keys.groupBy(word_index.alias("word")).agg(F.bit_or(bitmask).alias("bits"))
    )
    return rows.join(
        bloom_df,
        (bloom_df["word"] == word_index)
        & (bloom_df["bits"].bitwiseAND(bitmask) == bitmask),
        how,
    )


def _place(key: Column) -> tuple[Column, Column]:
    """Hash a key to its word index in the filter and its bitmask within that word."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    return F.pmod(F.shiftright(key_hash, 32), F.lit(MAX_WORDS)), bitmask
