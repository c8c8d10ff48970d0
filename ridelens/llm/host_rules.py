"""Document quality rules, and host-level filtering based on how often a host's documents violate them.

If a host mostly serves low-quality pages, even those that pass the rules are unlikely to be good. Each host's
failure rate is shrunk towards a beta prior estimated from all hosts, so a few bad pages do not exclude a small host.
"""

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.arrays import window_coverage_mask, distinct, to_numpy, segment_sums
from ridelens.llm.documents import ID, TEXT, annotate
from ridelens.llm.words import Words
from ridelens.operators.slicing import lookup_join
from ridelens.sources.storage import stage

HOST = "host"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# A document that violates a base rule is rejected. The other rules only affect its host's failure rate.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
RULES = BASE_RULES | {
    "symbol_heavy": "2 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

# Minimum and maximum prior strength (alpha + beta), as an equivalent number of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


def url_domain(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading `www.`, or null if it cannot be parsed."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def add_document_metrics(docs: DataFrame) -> DataFrame:
    """Add `METRIC_COLUMNS`, computed over the full text (all 0 if it is null or blank), and `base_failed`.

    Words are separated by ASCII whitespace, and `word_chars` counts their code points. `n_lines` counts
    non-blank lines and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words
    covered by any window of `REPEAT_WINDOW` words that occurs more than once in the text.
    """
    metrics_df = annotate(
        docs,
        _compute_text_metrics,
        ", ".join(f"{name} bigint" for name in METRIC_COLUMNS),
    )
    return metrics_df.withColumn("base_failed", _violates_any_rule(BASE_RULES))


def estimate_beta_prior(host_stats_df: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta of the true host failure rates from `documents` and `failures` by the method of moments.

    Hosts with at least two documents are weighted equally, so one large host cannot dominate the prior.
    Falls back to a uniform prior if there are no such hosts.
    """
    num_docs = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    moments = F.avg(failures / num_docs), F.avg(
        failures * (failures - 1) / (num_docs * (num_docs - 1))
    )
    mean, second_moment = host_stats_df.filter(num_docs > 1).agg(*moments).first()
    if mean is None:
        return 1.0, 1.0
    variance = second_moment - mean**2
    strength = float(
        np.clip(
            mean * (1 - mean) / variance - 1 if variance > 0 else np.inf,
            *PRIOR_STRENGTH_BOUNDS,
        )
    )
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(metrics_df: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Return the document count, total and per-rule failures, `host_failure_rate` and `host_kept` per non-null host."""
    rule_counts = (F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items())
    counts = (
        F.count("*").alias("documents"),
        F.count_if(_violates_any_rule(RULES)).alias("failures"),
        *rule_counts,
    )
    host_stats_df = stage(
        metrics_df.filter(F.col(HOST).isNotNull()).groupBy(HOST).agg(*counts)
    )
    alpha, beta = estimate_beta_prior(host_stats_df)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_stats_df.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_kept": smoothed_rate <= max_failure_rate,
        }
    )


def apply_host_rules(
    docs: DataFrame, host: Column | str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, `METRIC_COLUMNS`, `base_failed`, `kept`, `host` and `host_failure_rate`.

    A row is kept unless it violates a base rule or its host's smoothed failure rate exceeds `max_failure_rate`.
    If the host is null, the rate is null and only the base rules apply. Duplicate rows and rows with a null id
    are counted like any other, extra columns are ignored, and empty input returns no rows.
    """
    with_host_df = docs.select(
        ID, TEXT, (F.col(host) if isinstance(host, str) else host).alias(HOST)
    )
    metrics_df = stage(add_document_metrics(with_host_df).drop(TEXT))
    host_stats_df = evaluate_hosts(metrics_df, max_failure_rate).select(
        HOST, "host_failure_rate", "host_kept"
    )
    is_kept = ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))
    joined_df = lookup_join(metrics_df, host_stats_df, [HOST], "left")
    return joined_df.select(
        ID,
        *METRIC_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        HOST,
        "host_failure_rate",
    )


def _violates_any_rule(rules: dict[str, str]) -> Column:
    return reduce(or_, map(F.expr, rules.values()))


def _compute_text_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    byte_offsets = words.bounds[words.offsets]

    def count_matching_bytes(mask):
        return np.diff(np.searchsorted(np.flatnonzero(mask), byte_offsets))

    word_chars = (
        np.diff(byte_offsets)
        - words.counts
        - count_matching_bytes(words.data & 0xC0 == 0x80)
    )
    n_symbols = count_matching_bytes(
        reduce(or_, (words.data == symbol for symbol in SYMBOLS))
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return [
        words.counts,
        word_chars,
        n_symbols,
        n_lines - n_distinct_lines,
        _count_repeated_words(words),
        n_lines,
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    non_blank = ~to_numpy(pc.ascii_is_space(lines)) & (
        to_numpy(pc.binary_length(lines)) > 0
    )
    text_ids = to_numpy(lines_by_text.value_parent_indices())[non_blank]
    line_ids = to_numpy(lines.dictionary_encode().indices)[non_blank]
    pairs, _ = distinct(text_ids.astype(np.int64) << 32 | line_ids)
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        pairs >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, text_ids = words.windows(REPEAT_WINDOW)
    first_indices = words.first_equal(starts, REPEAT_WINDOW, scopes=text_ids)
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    return segment_sums(
        window_coverage_mask(starts[is_repeated], REPEAT_WINDOW, len(words)),
        words.offsets,
    )
