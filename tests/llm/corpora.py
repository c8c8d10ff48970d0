"""Small test corpora. All texts, insults and languages here are synthetic."""

import random

import pyarrow as pa

from ridelens.llm.lookups import BLOCK_BYTES_CONF, FAN_OUT_CONF
from ridelens.sources.tables import create_literal_table
from tests.awkward import write_table

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Force a small corpus through the large-scale code paths: many blocks, batches pooled to limit fan-out, no broadcasts.
MANY_BLOCKS_CONF = {
    BLOCK_BYTES_CONF: "8000",
    FAN_OUT_CONF: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " one ",
    "12 345 !?",
    "It's  a\ttest,\n\n we'll see \u00a0 non\u00a0breaking  \u2003wide\x1c\x85 spaces\u2028 ",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ e\u0301 \u0301 日本語のテキスト。 🙂🙂 «quoted»",
    "nul\x00byte <|endoftext|> #*$%&|<> \ufeff a new letter\U000323b0's suffix",
    "x" * 30_000,
    "again " * 3_000,
    "line\nline\n\n\nline \nline\r\n \n \n",
]
# Covers IDs that are unordered, negative, wider than 32 bits, duplicated (with the same or different text) and null.
EDGE_CASE_ROWS = [(2**40 - 7 * i**11, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
EDGE_CASE_ROWS += [
    (5, "twice the same"),
    (5, "twice the same"),
    (-5, "first"),
    (-5, "second"),
    (None, "no id"),
    (None, None),
]

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es or nt ea ti st".split(),
    "bb": "sch ung ein lich keit ge be ver ie ch au zu pf tz ä ö ü".split(),
    "cc": "ка ло ми ну ре ст во пр да жи ль ск".split(),
}


def generate_words(rng, num_words, language="aa"):
    """Generate a list of random words from the syllables of `language`."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def apply_random_edits(rng, words, num_edits):
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def generate_overlapping_texts(seed=0):
    """Generate a shuffled corpus with varying degrees of overlap.

    It contains near-duplicate clusters and chains of various sizes, exact duplicates, boilerplate and unrelated texts.
    """
    rng, texts = random.Random(seed), []
    for size in (1, 3, 4, 5, 8, 12, 20, 35, 60, 100, 170, 300):
        original = variant = generate_words(rng, size)
        texts += [original, original, [word.upper() for word in original]]
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 1 + size // 25))
            for _ in range(4)
        ]
        texts += [
            original + generate_words(rng, extra)
            for extra in (size // 8, size // 6, size // 4, size // 3)
        ]
        texts += [
            variant := apply_random_edits(rng, variant, 1 + size // 70)
            for _ in range(5)
        ]
    cluster_base = generate_words(rng, 90)
    boilerplate = generate_words(rng, 70)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(1, 5)) for _ in range(70)
    ]
    texts += [
        generate_words(rng, rng.randrange(25))
        + boilerplate
        + generate_words(rng, rng.randrange(9))
        for _ in range(30)
    ]
    texts += [generate_words(rng, rng.randrange(1, 150)) for _ in range(30)]
    rng.shuffle(texts)
    return [
        "".join(word + rng.choice([" "] * 9 + ["\n", "\t "]) for word in words)
        for words in texts
    ]


def make_documents_df(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_literal_table(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def to_sorted_tuples(rows):
    """Convert rows to tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def write_corpus(folder, texts, labels=()):
    """Write a `documents` table of `texts` and a `labels` table of (doc_id, quality, toxic); return the folder."""
    rows = [
        (i, text, "aa" if i % 9 else None, [None, "a", "b"][i % 3], len(text or ""))
        for i, text in enumerate(texts)
    ]
    string_columns = dict.fromkeys(["text", "lang", "source"], pa.string())
    write_table(
        folder,
        "documents",
        rows,
        doc_id=pa.int64(),
        **string_columns,
        n_chars=pa.int64(),
    )
    write_table(
        folder,
        "labels",
        labels,
        doc_id=pa.int64(),
        quality=pa.int32(),
        toxic=pa.int32(),
    )
    return str(folder)
