"""Exact substring deduplication across documents, using super-k-mer partitioning.

The minimiser of a word window is the smallest hash among its short phrases, so identical windows have the same
minimiser, and adjacent windows usually do too. Consecutive windows with the same minimiser are shuffled to its
bucket as a single string, a super-k-mer, which cuts shuffle volume from about 50x the text size to about 3x.
Each bucket sorts the windows of its super-k-mers to determine exactly which documents contain each one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.llm.arrays import (
    change_mask,
    window_coverage_mask,
    distinct,
    from_binary,
    mix64,
    to_numpy,
    sizes_to_offsets,
    segment_sums,
    to_binary,
)
from ridelens.llm.documents import (
    ID,
    ROW,
    TEXT,
    nest_columns,
    map_blocks,
    cache_per_worker,
    total_text_bytes,
    unnest_columns,
)
from ridelens.llm.lookups import LookupRequest, distributed_lookup
from ridelens.llm.words import Words, not_space, sliding_window_reduce

PHRASE_WORDS = 4

# Common phrases are penalised as minimisers to avoid skew: otherwise all text around them would go to one
# bucket. They are estimated from a sample, which affects bucket balance but never the result.
SAMPLE_SHARE = 0.01
MIN_SAMPLE_FREQUENCY = 4
MAX_COMMON_PHRASES = 1_000_000
_SLOT_BITS = 22


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word in a span of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the original input, and
    a passage repeated only within its first document is kept. Each word is removed with its trailing whitespace;
    other formatting is preserved. All rows and columns are returned, plus `n_words` and `n_removed`.

    Null, empty and short texts are returned unchanged, and long texts are searched in full. Rows with the same id
    are not deduplicated against each other, and rows with a null id are excluded from matching. Empty input
    returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    nested_df = nest_columns(docs)
    phrase_size = min(PHRASE_WORDS, window)
    get_penalties = cache_per_worker(
        docs.sparkSession,
        _build_penalty_table,
        *_find_common_phrases(nested_df, phrase_size),
    )

    def build_request(batch):
        words = Words.of(batch[TEXT])
        starts, _ = _windows_with_ids(words, batch[ID], window)
        # Shuffle only the first occurrence of each window in the batch; later occurrences reuse its result.
        lag = np.arange(len(starts)) - words.first_equal(starts, window)
        unique_starts = starts[lag == 0]
        minimisers = _minimisers(words, window, phrase_size, get_penalties())[
            unique_starts
        ]
        run_starts = np.flatnonzero(
            change_mask(minimisers, unique_starts - np.arange(len(unique_starts)))
        )
        word_starts = unique_starts[run_starts]
        word_ends = (
            unique_starts[run_starts]
            + np.diff(run_starts, append=len(unique_starts))
            + window
            - 1
        )
        data = words.data.tobytes()
        hashes = mix64(minimisers[run_starts])
        strings = [
            data[start:stop]
            for start, stop in zip(
                words.bounds[word_starts].tolist(), words.bounds[word_ends].tolist()
            )
        ]
        super_kmers = {
            ID: batch[ID].take(
                np.searchsorted(words.offsets, word_starts, "right") - 1
            ),
            "minimiser": (hashes >> 32).astype(np.uint32),
            "words": pa.array(strings, pa.large_binary()),
        }
        context = [
            batch,
            pa.table({"lag": lag.astype(np.int32)}),
            pa.table({"head": run_starts.astype(np.int32)}),
        ]
        return LookupRequest(pa.table(super_kmers), hashes, context)

    def apply_responses(responses, batch, lag_table, run_start_table):
        words = Words.of(batch[TEXT])
        lag = to_numpy(lag_table["lag"])
        starts, ids = _windows_with_ids(words, batch[ID], window)
        is_duplicate = np.zeros(len(starts), bool)
        first_indices = np.arange(len(starts)) - lag
        if responses is not None:
            positions, offsets = from_binary(responses["repeated"], np.int32)
            is_duplicate[
                np.flatnonzero(lag == 0)[
                    np.repeat(to_numpy(run_start_table["head"]), np.diff(offsets))
                    + positions
                ]
            ] = True
        remove_mask = window_coverage_mask(
            starts[is_duplicate[first_indices] | (ids[first_indices] < ids)],
            window,
            len(words),
        )
        return (
            batch[ROW],
            _remove_words(batch[TEXT], remove_mask),
            words.counts,
            segment_sums(remove_mask, words.offsets),
        )

    schema = StructType(
        [
            nested_df.schema[ROW],
            *StructType.fromDDL(f"{TEXT} string, n_words bigint, n_removed bigint"),
        ]
    )
    return unnest_columns(
        distributed_lookup(
            nested_df,
            build_request,
            _make_repeated_window_finder(window),
            apply_responses,
            schema,
            total_text_bytes(nested_df),
        ),
        docs,
    )


def _windows_with_ids(
    words: Words, ids: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and document id of every window, skipping texts with a null id."""
    starts, text_indices = words.windows(window)
    has_id = to_numpy(ids.is_valid())[text_indices]
    return starts[has_id], to_numpy(ids.fill_null(0))[text_indices[has_id]]


def _make_repeated_window_finder(window: int):
    """Build the per-bucket lookup function.

    For each super-k-mer, it returns the positions of the windows that also occur in a document with a smaller id.
    """

    def find_repeated_windows(super_kmers):
        _, minimiser_codes = distinct(to_numpy(super_kmers["minimiser"]))
        candidates = np.flatnonzero(np.bincount(minimiser_codes)[minimiser_codes] > 1)
        words = Words.of(super_kmers["words"].take(candidates))
        starts, kmer_indices = words.windows(window)
        ids = to_numpy(super_kmers[ID])[candidates][kmer_indices]
        first_indices = words.first_equal(starts, window)
        min_ids = ids.copy()
        np.minimum.at(min_ids, first_indices, ids)
        is_duplicate = min_ids[first_indices] < ids
        positions = (
            starts[is_duplicate] - words.offsets[kmer_indices[is_duplicate]]
        ).astype(np.int32)
        counts = np.bincount(
            candidates[kmer_indices[is_duplicate]], minlength=len(super_kmers)
        )
        return pa.table({"repeated": to_binary(positions, sizes_to_offsets(counts))})

    return find_repeated_windows


def _find_common_phrases(
    docs: DataFrame, phrase_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and counts of the most frequent phrases in a sample of the documents."""

    def count_phrases(batch):
        words = Words.of(batch[TEXT])
        hashes, inverse = distinct(
            mix64(words.hashes(phrase_size)[words.windows(phrase_size)[0]])
        )
        return hashes.view(np.int64), np.bincount(inverse)

    counts_df = map_blocks(
        docs.select(TEXT).sample(SAMPLE_SHARE, seed=0),
        count_phrases,
        "hash bigint, uses bigint",
    )
    common_df = (
        counts_df.groupBy("hash")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") >= MIN_SAMPLE_FREQUENCY)
    )
    top_phrases = common_df.orderBy(F.desc("uses")).limit(MAX_COMMON_PHRASES).toArrow()
    return to_numpy(top_phrases["hash"]), to_numpy(top_phrases["uses"])


def _build_penalty_table(hashes: np.ndarray, uses: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << _SLOT_BITS, np.uint8)
    np.maximum.at(table, hashes & len(table) - 1, np.log2(uses).astype(np.uint8))
    return table


def _minimisers(
    words: Words, window: int, phrase_size: int, penalties: np.ndarray
) -> np.ndarray:
    """Return the minimiser of the window starting at each word: the smallest hash among its rarest phrases."""
    hashes = mix64(words.hashes(phrase_size))
    ranks = (
        penalties[hashes.view(np.int64) & len(penalties) - 1].astype(np.uint64) << 56
        | hashes >> 8
    )
    return sliding_window_reduce(ranks, window - phrase_size + 1, np.minimum)


def _remove_words(texts: pa.ChunkedArray, remove_mask: np.ndarray) -> pa.Array:
    """Remove the words flagged in `remove_mask`, along with their trailing whitespace."""
    data, offsets = from_binary(texts)
    is_word_byte = not_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] > is_word_byte[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    keep_mask = np.ones(len(boundaries) - 1, bool)
    sizes = np.diff(boundaries)
    keep_mask[is_word_byte[boundaries[:-1]]] = ~remove_mask
    filtered_texts = to_binary(
        data[np.repeat(keep_mask, sizes)],
        sizes_to_offsets(sizes * keep_mask)[np.searchsorted(boundaries, offsets)],
    )
    return filtered_texts.view(pa.large_string()).take(
        pa.array(np.arange(len(texts)), mask=to_numpy(texts.is_null()))
    )
