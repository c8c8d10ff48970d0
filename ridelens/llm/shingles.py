"""Word shingle sets, and pairwise intersection sizes for a bounded number of sets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridelens.llm.arrays import change_mask, mix64, to_numpy, to_binary
from ridelens.llm.words import Words, hash_spans

# Shingles above this document frequency are counted by dense matrix multiplication, `_CHUNK_SIZE` at a time.
_MAX_SPARSE_DOC_FREQ = 16
_CHUNK_SIZE = 1024


def split_lowercase_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Lowercase ASCII letters and split the texts on ASCII whitespace."""
    return Words.of(pc.ascii_lower(texts))


class ShingleSets(NamedTuple):
    """Distinct shingles per text: shingle `tokens[i]` belongs to text `texts[i]`, sorted by text index.

    A text shorter than the shingle size has one shingle containing all its words. A text without words has none.
    """

    texts: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def hashed(cls, words: Words, shingle_size: int) -> "ShingleSets":
        """Build exactly deduplicated sets whose tokens are hashes, and therefore comparable across tasks."""
        starts, text_indices = words.windows(shingle_size)
        is_first = words.first_equal(
            starts, shingle_size, scopes=text_indices
        ) == np.arange(len(starts))
        short_indices = _short_text_indices(words, shingle_size)
        byte_offsets = words.bounds[words.offsets]
        text_indices, insert_at = text_indices[is_first], np.searchsorted(
            text_indices[is_first], short_indices
        )
        short_hashes = hash_spans(
            words.data, byte_offsets[short_indices], byte_offsets[short_indices + 1]
        )
        text_indices = np.insert(text_indices, insert_at, short_indices)
        tokens = np.insert(
            words.hashes(shingle_size)[starts[is_first]], insert_at, short_hashes
        )
        return cls(
            text_indices,
            mix64(tokens),
            np.bincount(text_indices, minlength=len(words.counts)),
        )

    @classmethod
    def numbered(cls, words: Words, shingle_size: int) -> "ShingleSets":
        """Build sets whose tokens are collision-free shingle ids, comparable only within these texts."""
        starts, text_indices = words.windows(shingle_size)
        short_indices = _short_text_indices(words, shingle_size)
        short_texts = (
            to_binary(words.data, words.bounds[words.offsets])
            .take(short_indices)
            .dictionary_encode()
        )
        tokens = np.concatenate(
            [
                words.first_equal(starts, shingle_size),
                len(starts) + to_numpy(short_texts.indices),
            ]
        )
        pairs = np.sort(np.concatenate([text_indices, short_indices]) << 32 | tokens)
        pairs = pairs[change_mask(pairs)]
        return cls(
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            np.bincount(pairs >> 32, minlength=len(words.counts)),
        )

    def overlaps(self) -> np.ndarray:
        """Return the intersection sizes of `numbered` sets: entry `[i, j]` for `i < j`, and 0 elsewhere."""
        num_sets = len(self.sizes)
        postings = np.sort(self.tokens << 32 | self.texts)
        tokens = postings >> 32
        text_indices = postings & 0xFFFFFFFF
        doc_freqs = np.bincount(tokens)[tokens]
        intersections = np.zeros((num_sets, num_sets), np.int32)
        rare_indices = np.flatnonzero(
            (doc_freqs > 1) & (doc_freqs <= _MAX_SPARSE_DOC_FREQ)
        )
        gap = 1
        padded_tokens = np.append(tokens, -1)
        while len(
            rare_indices := rare_indices[
                padded_tokens[rare_indices + gap] == tokens[rare_indices]
            ]
        ):
            np.add.at(
                intersections.reshape(-1),
                text_indices[rare_indices] * num_sets
                + text_indices[rare_indices + gap],
                np.int32(1),
            )
            gap += 1
        is_frequent = doc_freqs > _MAX_SPARSE_DOC_FREQ
        text_indices = text_indices[is_frequent]
        columns = np.cumsum(change_mask(tokens[is_frequent])) - 1
        for chunk_start in range(0, columns.max(initial=-1) + 1, _CHUNK_SIZE):
            chunk = slice(
                *np.searchsorted(columns, [chunk_start, chunk_start + _CHUNK_SIZE])
            )
            incidence = np.zeros((num_sets, _CHUNK_SIZE), np.float32)
            incidence[text_indices[chunk], columns[chunk] - chunk_start] = 1
            intersections += (incidence @ incidence.T).astype(np.int32)
        return np.triu(intersections, 1)


def _short_text_indices(words: Words, shingle_size: int) -> np.ndarray:
    return np.flatnonzero((words.counts > 0) & (words.counts < shingle_size))
