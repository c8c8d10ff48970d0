"""Lexicon and regex labelling functions (voters) for toxicity, and lexicon mining from labelled documents."""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.arrays import mix64, to_numpy, segment_ids
from ridelens.llm.documents import MEGABYTE, TEXT, map_blocks
from ridelens.llm.training import LABEL
from ridelens.llm.words import Words, letter_like
from ridelens.sources.storage import staged

# Common abusive terms by category, in lowercase.
LEXICONS = {
    "name_calling": "clown creep dumbass fool freak idiot idiots imbecile jerk loser losers moron morons",
    "contempt": "brainless disgusting dumb pathetic repulsive stupid ugly useless vile worthless",
    "dehumanising": "filth garbage parasite parasites scum subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit crap fuck fucking shit",
    "german": "abschaum arschloch depp dummkopf scheiße trottel vollidiot",
    "french": "abruti connard connasse crétin imbécile merde ordure salaud",
    "spanish": "cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo",
}
# RE2 patterns for hostile phrases, matched against lowercased text.
PATTERNS = {
    "threat": r"\b(kill|hurt|beat|destroy|punch) (you|yourself|your family)\b",
    "dismissal": r"\b(shut up|get lost|go to hell|drop dead|nobody (likes|wants) you)\b",
    "hatred": r"\b(hate|despise) (you|them all|those people)\b",
    "masked_profanity": r"\b(f[*#@]+(ck|k)|sh[*#@!1]+t|b[*#@!1]+tch)",
}

# A term is either a whole word (size 0) or a stem: a word prefix of the given size in bytes.
TERM_SIZES = (0, 5, 7)
Lexicon = list[tuple[int, bytes]]

# Hits are considered sparse when a text has more than this many words per hit.
SPARSE_WORDS_PER_HIT = 400

MAX_MINED_TERMS = 50_000
MIN_PRECISION, HIGH_PRECISION = 0.7, 0.95
SIGNIFICANCE_LEVEL = 0.05
MAX_OCCURRENCES_PER_DOCUMENT = 3
_PHRASE_WORDS = 4


class VoterEnsemble:
    """The full set of toxicity voters.

    Each lexicon has two voters that vote toxic: one on any hit and one on multiple hits. Each pattern votes toxic on
    a match. Four more use the total hit count: many or dense hits vote toxic, and sparse or no hits vote non-toxic.
    """

    def __init__(self, lexicons: Mapping[str, Lexicon], patterns: Mapping[str, str]):
        self.lexicons = dict(lexicons)
        self.patterns = dict(patterns)
        toxic_voters = [
            *lexicons,
            *(f"{name}_repeated" for name in lexicons),
            *patterns,
            "many_hits",
            "dense_hits",
        ]
        self.names = [*toxic_voters, "stray_hits", "no_hits"]
        self.votes = (np.arange(len(self.names)) < len(toxic_voters)).astype(np.intp)
        # One lookup table per term size: the terms and a boolean `membership[term, lexicon]` matrix.
        self._tables = []
        for size in TERM_SIZES:
            term_sets = [
                {b" " + term for term_size, term in lexicon if term_size == size}
                for lexicon in lexicons.values()
            ]
            terms = sorted(set().union(*term_sets))
            membership = np.array(
                [[term in term_set for term in terms] for term_set in term_sets], bool
            ).T
            self._tables.append((pa.array(terms, pa.large_binary()), membership))

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Apply all voters and return the words, the boolean `vote_matrix[text, voter]`, and the hit count per text."""
        lowercased = pc.utf8_lower(texts.fill_null(""))
        words = Words.of(lowercased, letter_like)
        term_indices = [
            pc.index_in(terms, vocabulary)
            for terms, (vocabulary, _) in zip(_extract_terms(words), self._tables)
        ]
        hit_positions = np.flatnonzero(
            np.logical_or.reduce(
                [to_numpy(indices.is_valid()) for indices in term_indices]
            )
        )
        text_indices = np.searchsorted(words.offsets, hit_positions, "right") - 1
        hit_membership = np.zeros((len(hit_positions), len(self.lexicons)), bool)
        for indices, (_, membership) in zip(term_indices, self._tables):
            indices = indices.take(hit_positions)
            hit_membership[to_numpy(indices.is_valid())] |= membership[
                to_numpy(indices.drop_null())
            ]
        lexicon_hits = np.zeros((len(texts), len(self.lexicons)), np.int64)
        np.add.at(lexicon_hits, text_indices, hit_membership)
        pattern_matches = [
            to_numpy(pc.match_substring_regex(lowercased, pattern))
            for pattern in self.patterns.values()
        ]
        hit_counts = sum(
            pattern_matches, np.bincount(text_indices, minlength=len(texts))
        )
        is_dense = (hit_counts > 1) & (
            hit_counts * SPARSE_WORDS_PER_HIT >= words.counts
        )
        is_sparse = (hit_counts > 0) & ~is_dense
        vote_matrix = np.column_stack(
            [
                lexicon_hits > 0,
                lexicon_hits > 1,
                *pattern_matches,
                hit_counts > 2,
                is_dense,
                is_sparse,
                hit_counts == 0,
            ]
        )
        return words, vote_matrix, hit_counts


def parse_lexicons(word_lists: Mapping[str, str]) -> dict[str, Lexicon]:
    """Parse space-separated word lists into lexicons."""
    return {
        name: [(0, word.encode()) for word in words.lower().split()]
        for name, words in word_lists.items()
    }


def mine_lexicons(labelled_df: DataFrame) -> dict[str, Lexicon]:
    """Mine words and stems that indicate toxicity from labelled texts, in any language.

    A term's support in a class is its estimated number of distinct contexts there, so duplicate documents count
    about once. A term is selected if its precision for the toxic class is high and statistically significant.
    """
    schema = f"size int, term binary, {LABEL} int, before bigint, after bigint, documents bigint"
    sketches_df = map_blocks(labelled_df, _sketch_term_contexts, schema, 2 * MEGABYTE)

    def estimate_support(label: int) -> Column:
        def estimate_distinct(sketch_column):
            set_bits = F.bit_count(
                F.bit_or(
                    F.when(F.col(LABEL) == label, F.col(sketch_column)).otherwise(0)
                )
            )
            return -64 * F.log1p(-F.least(set_bits, F.lit(63.5)) / 64)

        return F.least(
            estimate_distinct("before"),
            estimate_distinct("after"),
            MAX_OCCURRENCES_PER_DOCUMENT * estimate_distinct("documents"),
        )

    support_df = sketches_df.groupBy("size", "term").agg(
        estimate_support(1).alias("toxic"), estimate_support(0).alias("clean")
    )
    lexicons = {"mined_words": [], "mined_likely_words": [], "mined_stems": []}
    with staged(
        support_df.filter(f"toxic + clean > {MAX_OCCURRENCES_PER_DOCUMENT}")
    ) as terms_df:
        for size, term, precision in _select_significant_terms(terms_df):
            name = (
                "mined_stems"
                if size
                else (
                    "mined_words"
                    if precision >= HIGH_PRECISION
                    else "mined_likely_words"
                )
            )
            lexicons[name].append((size, bytes(term)))
    return lexicons


def _select_significant_terms(terms_df: DataFrame) -> list[tuple[int, bytes, float]]:
    """Return the size, bytes and precision of the terms that pass a Bonferroni-corrected likelihood-ratio test."""
    toxic, clean = F.col("toxic"), F.col("clean")
    num_tests, base_rate = terms_df.agg(
        F.count("*"), F.sum(toxic) / F.sum(toxic + clean)
    ).first()
    if not num_tests or base_rate in (0, 1):
        return []
    precision = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * F.log(precision / base_rate) + F.coalesce(
        clean * F.log((1 - precision) / (1 - base_rate)), F.lit(0)
    )
    significant_df = terms_df.filter(
        (precision >= max(MIN_PRECISION, base_rate))
        & (log_likelihood_ratio >= math.log(num_tests / SIGNIFICANCE_LEVEL))
    )
    return (
        significant_df.orderBy(log_likelihood_ratio.desc(), "size", "term")
        .select("size", "term", precision)
        .take(MAX_MINED_TERMS)
    )


def _extract_terms(words: Words) -> Iterator[pa.Array]:
    """Yield the space-prefixed term of every word for each term size.

    A word shorter than the stem size is left whole and matches no stem.
    """
    strings = words.strings()
    return (
        pc.binary_slice(strings, 0, size + 1) if size else strings
        for size in TERM_SIZES
    )


def _sketch_term_contexts(batch: pa.RecordBatch) -> list[pa.Array]:
    """Build 64-bit linear-counting sketches of the preceding words, following words and documents per term and label."""
    words = Words.of(pc.utf8_lower(batch[TEXT]), letter_like)
    hashes = words.hashes()
    text_indices = segment_ids(words.counts)
    # Edits in a large near-duplicate cluster inflate its words' context counts. Skip documents that mostly repeat
    # earlier text in the batch, and identify documents by their phrase MinHash, which near-duplicates usually share.
    starts, phrase_text_indices = words.windows(_PHRASE_WORDS)
    duplicate_counts = np.bincount(
        phrase_text_indices,
        words.first_equal(starts, _PHRASE_WORDS) != np.arange(len(starts)),
        len(batch),
    )
    keep_mask = (2 * duplicate_counts < words.counts)[text_indices]
    minhashes = np.full(len(batch), np.iinfo(np.uint64).max)
    np.minimum.at(
        minhashes, phrase_text_indices, mix64(words.hashes(_PHRASE_WORDS)[starts])
    )
    contexts = np.roll(hashes, 1), np.roll(hashes, -1), minhashes[text_indices]
    context_bits = [
        1 << (mix64(context[keep_mask]) >> 58).view(np.int64) for context in contexts
    ]
    labels = to_numpy(batch[LABEL])[text_indices[keep_mask]]
    chunks = []
    for size, terms in zip(TERM_SIZES, _extract_terms(words)):
        terms = terms.filter(keep_mask).dictionary_encode()
        group_keys = 2 * to_numpy(terms.indices) + labels
        sketches = np.zeros((len(context_bits), 2 * len(terms.dictionary)), np.int64)
        for sketch, bits in zip(sketches, context_bits):
            np.bitwise_or.at(sketch, group_keys, bits)
        valid_keys = np.flatnonzero(
            (sketches[0] != 0)
            & np.repeat(to_numpy(pc.binary_length(terms.dictionary)) > size, 2)
        )
        stripped_terms = pc.binary_replace_slice(
            terms.dictionary.take(valid_keys >> 1), 0, 1, b""
        )
        chunks.append(
            [
                pa.array(np.full(len(valid_keys), size)),
                stripped_terms,
                pa.array(valid_keys & 1),
                *map(pa.array, sketches[:, valid_keys]),
            ]
        )
    return [pa.concat_arrays(column) for column in zip(*chunks)]
