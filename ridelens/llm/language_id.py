"""Language identification using unigram models over a fixed vocabulary of subword pieces.

Each language has its own probability for each piece. The likelihood of a word is the product of its piece
probabilities, summed over all segmentations, which the forward algorithm computes without enumerating them.
The probabilities are fitted by expectation-maximisation (EM) over the distinct words of all training texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ridelens.llm.arrays import (
    from_binary,
    to_numpy,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    to_binary,
)
from ridelens.llm.documents import (
    MEGABYTE,
    TEXT,
    annotate,
    map_blocks,
    cache_per_worker,
)
from ridelens.llm.words import WordCache, Words, letter_like
from ridelens.sources.storage import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# Fraction of each language's probability mass that is spread uniformly over all pieces.
SMOOTHING = 1e-3

# Longer runs of letters are split into words of this many bytes. Together with scaling each byte by `_BYTE_WEIGHT`,
# which is the same for all languages, this keeps word likelihoods within float64 range without using log space.
MAX_WORD_BYTES = 48
_BYTE_WEIGHT = 1000.0
# Maximum number of (word, language) pairs scored in one lattice.
_LATTICE_SIZE = 1 << 16


def read_pieces(path: str) -> tuple[bytes, ...]:
    """Read a SentencePiece model's pieces as UTF-8, with the word marker replaced by a space, plus all single bytes."""
    model = SentencePieceProcessor(model_file=path)
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = {model.id_to_piece(i).replace("▁", " ").encode() for i in regular_ids}
    return tuple(sorted(pieces | {bytes([byte]) for byte in range(256)}))


class PieceTrie:
    """A trie stored as a transition table. Node 0 is the dead state, 1 is the root, and only `inner` nodes have a row."""

    END = 256

    def __init__(self, pieces: tuple[bytes, ...]):
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece))}
        )
        node_ids = {
            prefix: node
            for node, prefix in enumerate(dict.fromkeys([*prefixes, *pieces]), 1)
        }
        self.inner = len(prefixes) + 1
        self.children = np.zeros(
            (self.inner, self.END + 1), np.min_scalar_type(len(node_ids))
        )
        self.piece_at = np.full(len(node_ids) + 1, -1)
        self.piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        edges = [
            (node_ids[prefix[:-1]], prefix[-1], node)
            for prefix, node in node_ids.items()
            if prefix
        ]
        parents, last_bytes, children = zip(*edges)
        self.children[parents, last_bytes] = children


class Lattice:
    """A segmentation lattice for a batch of words. States are byte boundaries, and edges are pieces.

    States are ordered by position within the word first, so `steps` can be vectorised across all words: each
    step holds the edges `(sources, targets, pieces)` that share a start position and a length.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = from_binary(words)
        sizes = np.diff(offsets)
        longest_first = np.argsort(-sizes, kind="stable")
        state_counts = np.cumsum(np.bincount(sizes)[::-1])[::-1]
        state_offsets = sizes_to_offsets(state_counts)
        positions = segment_ids(state_counts)
        self.words = longest_first[concat_ranges(0, state_counts)]
        self.finals = state_offsets[sizes] + np.argsort(longest_first)
        next_state = np.arange(len(positions)) + state_counts[positions]
        next_byte = data.take(offsets[self.words] + positions, mode="clip").astype(
            np.int64
        )
        next_byte[self.finals] = trie.END
        sources = targets = np.arange(len(positions))
        nodes = np.ones(len(positions), np.int64)
        steps_by_position = [[] for _ in state_counts]
        while len(sources):
            nodes = trie.children.take(
                nodes * (trie.END + 1) + next_byte[targets]
            ).astype(np.int64)
            targets = next_state[targets]
            pieces = trie.piece_at[nodes]
            matches = np.flatnonzero(pieces >= 0)
            edges = sources[matches], targets[matches], pieces[matches]
            edge_offsets = np.searchsorted(edges[0], state_offsets)
            for pos in np.flatnonzero(np.diff(edge_offsets)):
                steps_by_position[pos].append(
                    tuple(
                        array[edge_offsets[pos] : edge_offsets[pos + 1]]
                        for array in edges
                    )
                )
            active = np.flatnonzero((nodes > 0) & (nodes < trie.inner))
            sources = sources[active]
            targets = targets[active]
            nodes = nodes[active]
        self.steps = [step for steps in steps_by_position for step in steps]

    def likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's likelihood per language, summed over all segmentations, given `weights[piece, language]`."""
        edge_weights = (weights.take(pieces, axis=0) for _, _, pieces in self.steps)
        return self._forward(edge_weights, weights.shape[1:])[self.finals]

    def expected_uses(
        self, weights: np.ndarray, language_ids: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts per language by forward-backward, given each word's language and count."""
        flat_indices = [
            pieces * weights.shape[1] + language_ids[self.words[sources]]
            for sources, _, pieces in self.steps
        ]
        forward = self._forward(map(weights.take, flat_indices), ())
        backward = np.zeros(len(forward))
        expected_counts = np.zeros(weights.size)
        backward[self.finals] = word_counts / forward[self.finals]
        for (sources, targets, _), indices in zip(
            reversed(self.steps), reversed(flat_indices)
        ):
            edge_backward = weights.take(indices) * backward[targets]
            backward[sources] += edge_backward
            np.add.at(expected_counts, indices, forward[sources] * edge_backward)
        return expected_counts.reshape(weights.shape)

    def _forward(self, edge_weights, shape: tuple[int, ...]) -> np.ndarray:
        forward = np.zeros((len(self.words), *shape))
        forward[: len(self.finals)] = 1
        for (sources, targets, _), weights in zip(self.steps, edge_weights):
            forward[targets] = (
                forward.take(targets, axis=0) + forward.take(sources, axis=0) * weights
            )
        return forward


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary, stored as `probabilities[piece, language]`."""

    pieces: tuple[bytes, ...]
    languages: tuple[str, ...]
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pieces: tuple[bytes, ...],
        language_col: str = "lang",
        rounds: int = 3,
    ) -> "LanguageModel":
        """Train on the full text of every row whose `language_col` is not null. Rows are not deduplicated.

        Languages whose texts contain no words are skipped, so empty input returns a model with no languages.
        """
        spark = docs.sparkSession
        train_df = docs.select(
            F.col(TEXT).cast("string"),
            F.col(language_col).cast("string").alias("language"),
        ).dropna()
        partial_counts_df = map_blocks(
            train_df,
            _count_words,
            "language string, word binary, uses bigint",
            8 * MEGABYTE,
        )
        totals_df = partial_counts_df.groupBy("language", "word").agg(
            F.sum("uses").alias("uses")
        )
        with staged(totals_df) as words:
            languages = sorted(
                row[0]
                for row in words.select("language").distinct().take(MAX_LANGUAGES + 1)
            )
            if len(languages) > MAX_LANGUAGES:
                raise ValueError(
                    f"column {language_col} holds more than {MAX_LANGUAGES} languages"
                )
            model = cls(
                pieces,
                tuple(languages),
                np.full((len(pieces), len(languages)), 1 / len(pieces)),
            )
            get_trie = cache_per_worker(spark, PieceTrie, pieces)
            for _ in range(rounds if languages else 0):
                model = model._improved(words, get_trie)
        return model

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the most likely language of the full text, and `score`, its posterior under a uniform prior.

        Texts that are null or have no letters get "und" and 0, as do all texts if the model has no languages. Ties
        go to the language that sorts first. Predictions depend only on the row's text; other columns are preserved.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        num_languages = len(self.languages)
        if not num_languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        get_scorer = cache_per_worker(
            docs.sparkSession, _build_word_scorer, self.pieces, self._weights()
        )

        def predict_batch(texts):
            words, offsets = _extract_letter_words(texts)
            words = words.dictionary_encode()
            scores_by_language = (
                from_binary(get_scorer()(words.dictionary), np.float32)[0]
                .reshape(-1, num_languages)
                .T
            )
            word_ids = to_numpy(words.indices).astype(np.intp)
            scores = np.column_stack(
                [
                    segment_sums(word_scores.take(word_ids), offsets, np.float64)
                    for word_scores in scores_by_language
                ]
            )
            confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letters = to_numpy(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            return (
                labels.take(
                    np.where(has_letters, scores.argmax(axis=1), num_languages)
                ),
                confidence * has_letters,
            )

        return annotate(
            docs, predict_batch, "lang_pred string, score double", 4 * MEGABYTE
        )

    def _weights(self) -> np.ndarray:
        sizes = np.minimum([len(piece) for piece in self.pieces], MAX_WORD_BYTES)
        return self.probabilities * (_BYTE_WEIGHT**sizes)[:, None]

    def _improved(self, words: DataFrame, get_trie) -> "LanguageModel":
        """Run one EM iteration. At most one value per piece and language is collected to the driver."""
        broadcast_weights = words.sparkSession.sparkContext.broadcast(self._weights())
        labels = pa.array(self.languages)

        def compute_expected_counts(batch):
            language_ids = to_numpy(pc.index_in(batch["language"], labels))
            lattice = Lattice(batch["word"], get_trie())
            expected_counts = lattice.expected_uses(
                broadcast_weights.value, language_ids, to_numpy(batch["uses"])
            ).ravel()
            return (
                np.flatnonzero(expected_counts),
                expected_counts[expected_counts != 0],
            )

        partial_counts_df = map_blocks(
            words, compute_expected_counts, "cell bigint, uses double", column="word"
        )
        totals = (
            partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        )
        piece_counts = np.zeros(self.probabilities.shape)
        piece_counts.put(to_numpy(totals["cell"]), to_numpy(totals["uses"]))
        probabilities = (1 - SMOOTHING) * piece_counts / piece_counts.sum(
            axis=0
        ) + SMOOTHING / len(self.pieces)
        return LanguageModel(self.pieces, self.languages, probabilities)


def _extract_letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased runs of letters, each prefixed with a space, and the word offsets of each text."""
    words = Words.of(pc.utf8_lower(texts), letter_like)
    chunk_counts = -(-np.diff(words.bounds) // MAX_WORD_BYTES)
    starts = (
        np.repeat(words.bounds[:-1], chunk_counts)
        + concat_ranges(0, chunk_counts) * MAX_WORD_BYTES
    )
    return (
        to_binary(words.data, np.append(starts, len(words.data))),
        sizes_to_offsets(chunk_counts)[words.offsets],
    )


def _count_words(batch: pa.RecordBatch) -> tuple:
    words, offsets = _extract_letter_words(batch[TEXT])
    words = words.dictionary_encode()
    languages = batch["language"].dictionary_encode()
    language_ids = np.repeat(
        to_numpy(languages.indices).astype(np.int64), np.diff(offsets)
    )
    pairs, counts = np.unique(
        language_ids << 32 | to_numpy(words.indices), return_counts=True
    )
    return (
        languages.dictionary.take(pairs >> 32),
        words.dictionary.take(pairs & 0xFFFFFFFF),
        counts,
    )


def _build_word_scorer(pieces: tuple[bytes, ...], weights: np.ndarray) -> WordCache:
    """Build a cached scorer that returns a word's float32 log-likelihood in each language, up to a constant."""
    trie = PieceTrie(pieces)
    num_languages = weights.shape[1]

    def score_words(words):
        scores = np.empty((len(words), num_languages), np.float32)
        batch_size = _LATTICE_SIZE // num_languages
        for start in range(0, len(words), batch_size):
            scores[start : start + batch_size] = np.log(
                Lattice(words[start : start + batch_size], trie).likelihoods(weights)
            )
        return to_binary(scores.ravel(), np.arange(len(words) + 1) * num_languages)

    return WordCache(score_words)
