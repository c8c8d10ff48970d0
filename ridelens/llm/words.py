"""Vectorized tokenization and word n-grams for a batch of texts, without creating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridelens.llm.arrays import (
    GOLDEN_RATIO_64,
    change_mask,
    as_contiguous_array,
    from_binary,
    mix64,
    to_numpy,
    segment_ids,
    concat_ranges,
    to_binary,
)

SPACE = np.uint8(32)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

# (lowest two-byte prefix, highest two-byte prefix, byte length) in UTF-8 for Latin-1 symbols, general punctuation
# and symbols, CJK punctuation and emoji.
_SYMBOL_RANGES = (
    (0xC280, 0xC2BF, 2),
    (0xE280, 0xE2AF, 3),
    (0xE380, 0xE380, 3),
    (0xF09F, 0xF09F, 4),
)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != SPACE) & (data - np.uint8(9) > 4)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are upper- or lowercase ASCII letters."""
    return (data | SPACE) - np.uint8(97) < 26


def letter_like(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes of ASCII letters and of non-ASCII characters other than common symbols."""
    mask = is_ascii_letter(data) | (data > 127)
    lead_positions = np.flatnonzero(data[:-1] >= 0xC2)
    prefixes = data[lead_positions].astype(np.int32) << 8 | data[lead_positions + 1]
    for low, high, size in _SYMBOL_RANGES:
        symbol_starts = lead_positions[(prefixes >= low) & (prefixes <= high)]
        mask.put(symbol_starts[:, None] + np.arange(size), False, mode="clip")
    return mask


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, reading eight bytes at a time."""
    chunks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    sizes = ends - starts
    salt = mix64(np.array([seed + 1]))
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")) ^ salt
    ) + sizes.view(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    extra_chunk_counts = (sizes[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, extra_chunk_counts)
    byte_offsets = concat_ranges(1, extra_chunk_counts) << 3
    extra_chunks = chunks[starts[span_ids] + byte_offsets] & _LOW_BYTE_MASKS.take(
        sizes[span_ids] - byte_offsets, mode="clip"
    )
    np.add.at(
        hashes,
        span_ids,
        mix64(extra_chunks ^ (salt + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64)),
    )
    return hashes


def sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every `width` consecutive values by repeatedly merging smaller windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise into order-dependent hashes."""
    combined = left * GOLDEN_RATIO_64
    combined ^= combined >> np.uint64(31)
    combined += right
    return combined


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in a single byte buffer, each preceded by exactly one space.

    Word `i` and its space are `data[bounds[i]:bounds[i + 1]]`; text `t` has words `offsets[t]:offsets[t + 1]`.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, is_word_byte: Callable = not_space
    ) -> "Words":
        """Tokenize texts into maximal runs of bytes that satisfy `is_word_byte`. A null text has no words."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        texts = as_contiguous_array(texts).cast(pa.large_binary()).fill_null(empty)
        raw, text_starts = from_binary(pc.binary_join_element_wise(empty, texts, space))
        keep_mask = is_word_byte(raw)
        separators = np.flatnonzero(keep_mask[1:] > keep_mask[:-1])
        keep_mask[separators] = True
        raw = raw.copy()
        raw[separators] = SPACE
        data = raw[keep_mask]
        return cls(
            data,
            np.append(np.flatnonzero(data == SPACE), len(data)),
            np.searchsorted(separators, text_starts),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return every word with its leading space."""
        return to_binary(self.data, self.bounds)

    def hashes(self, width: int = 1, seed: int = 0) -> np.ndarray:
        """Hash every window of `width` words, including windows that cross text boundaries."""
        return sliding_window_reduce(
            hash_spans(self.data, self.bounds[:-1] + 1, self.bounds[1:], seed),
            width,
            chain_hashes,
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of every window of `width` words within a single text."""
        windows_per_text = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], windows_per_text), segment_ids(
            windows_per_text
        )

    def first_equal(
        self, starts: np.ndarray, width: int, scopes: np.ndarray | None = None
    ) -> np.ndarray:
        """For each window at the ascending `starts`, return the index of the first with the same words and scope.

        Windows are sorted by hash, and neighbours with equal hashes are then compared byte by byte. On a hash
        collision, the sort is retried with a new seed, so the result is exact.
        """
        for seed in count():
            keys = self.hashes(width, seed)[starts]
            if scopes is not None:
                keys += mix64(scopes)
            order = _find_duplicate_candidates(keys)
            order = order[np.argsort(keys[order], kind="stable")]
            is_group_start = change_mask(keys[order])
            previous = np.full(len(starts), -1)
            previous[order[~is_group_start]] = order[
                np.flatnonzero(~is_group_start) - 1
            ]
            duplicates = np.flatnonzero(previous >= 0)
            if self._all_equal(starts[duplicates], starts[previous[duplicates]], width):
                first_indices = np.arange(len(starts))
                first_indices[order] = order[is_group_start][
                    np.cumsum(is_group_start) - 1
                ]
                return first_indices

    def _all_equal(
        self, left_starts: np.ndarray, right_starts: np.ndarray, width: int
    ) -> bool:
        """Return whether all window pairs match. Each run of consecutive pairs is compared as a single span."""
        run_starts = np.flatnonzero(
            change_mask(
                left_starts - right_starts, left_starts - np.arange(len(left_starts))
            )
        )
        lengths = np.diff(run_starts, append=len(left_starts)) + width - 1
        byte_bounds = (
            self.bounds[side[run_starts] + offset].tolist()
            for side in (left_starts, right_starts)
            for offset in (0, lengths)
        )
        data = self.data.tobytes()
        return all(
            data[start:end] == data[other_start:other_end]
            for start, end, other_start, other_end in zip(*byte_bounds)
        )


def _find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicated hashes, possibly with a few false positives."""
    sorted_hashes = np.sort(hashes)
    bitmap = np.zeros(4 << len(hashes).bit_length(), bool)
    bitmap[
        sorted_hashes[~change_mask(sorted_hashes)].view(np.int64) & len(bitmap) - 1
    ] = True
    return np.flatnonzero(bitmap[hashes.view(np.int64) & len(bitmap) - 1])


class WordCache:
    """Caches the results of an expensive function for the first words seen, up to `max_bytes`.

    The function maps a binary column of words to a binary column of results. Frequent words appear
    early, so a full cache stops growing instead of evicting entries.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        # Row 0 is a sentinel that matches no word and has the largest key, so every search stays in bounds.
        self._words = self._results = pa.nulls(1, pa.large_binary())
        self._keys = _LOW_BYTE_MASKS[-1:]
        self._rows = np.zeros(1, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word. The words must be distinct."""
        data, offsets = from_binary(words)
        keys = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(keys)
        rows = np.empty(len(words), np.int32)
        rows[order] = self._rows[np.searchsorted(self._keys, keys[order])]
        is_cached = to_numpy(pc.equal(self._words.take(rows), words).fill_null(False))
        hits = np.flatnonzero(is_cached)
        misses = order[~is_cached[order]]
        computed = self._compute(words.take(misses))
        results = pa.concat_arrays([self._results.take(rows[hits]), computed])
        if self._words.nbytes + self._results.nbytes < self._max_bytes:
            self._remember(keys[misses], words.take(misses), computed)
        rows[np.concatenate([hits, misses])] = np.arange(len(words))
        return results.take(rows)

    def _remember(self, keys: np.ndarray, words: pa.Array, results: pa.Array) -> None:
        positions = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, positions, keys)
        self._rows = np.insert(
            self._rows, positions, len(self._words) + np.arange(len(keys))
        )
        self._words = pa.concat_arrays([self._words, words])
        self._results = pa.concat_arrays([self._results, results])
