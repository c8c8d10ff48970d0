"""Tests for document metrics and host-level filtering with an empirical Bayes prior."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm.host_rules import (
    METRIC_COLUMNS,
    apply_host_rules,
    estimate_beta_prior,
    add_document_metrics,
    url_domain,
)
from ridelens.sources.tables import create_literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, to_sorted_tuples
from tests.support import TINY_SLICES_CONF, settings

GOOD = " ".join(f"word{i}" for i in range(20))
SHORT = "too short"


def test_metrics_count_code_points_symbols_lines_and_repeated_ngram_words(spark):
    eight_words = "a b c d e f g h"
    cases = {
        None: (0, 0, 0, 0, 0, 0),
        " \n\n \n ": (0, 0, 0, 0, 0, 0),
        "né #1\u00a0<b> 🙂": (3, 9, 3, 0, 0, 1),
        "x\nx\n\n\nx \nx\r\nx": (5, 5, 0, 2, 0, 5),
        f"{eight_words} i\n{eight_words} j": (18, 18, 0, 0, 16, 2),
        eight_words: (8, 8, 0, 0, 0, 1),
        "z " * 8: (8, 8, 0, 0, 0, 1),
        "z " * 9: (9, 9, 0, 0, 9, 1),
    }
    metrics_df = add_document_metrics(
        make_documents_df(spark, enumerate(cases)).coalesce(1)
    ).select("text", *METRIC_COLUMNS)
    assert {text: tuple(counts) for text, *counts in metrics_df.collect()} == cases


def test_estimate_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = np.append(rng.integers(1, 60, 20_000), 10**9)
    hosts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    prior = estimate_beta_prior(
        create_literal_table(spark, hosts, "documents bigint, failures bigint")
    )
    assert prior == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_drops_all_pages_of_spam_host_but_keeps_valid_pages_of_small_host(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("ridelens.operators.slicing.MAX_BROADCAST_ROWS", broadcast_rows)
    page_counts = {f"https://site{i}.test/": (18, 2) for i in range(20)}
    page_counts |= {
        "http://WWW.Spam.test/a?b": (40, 160),
        "https://small.test:81": (1, 2),
        "no url": (2, 9),
        None: (1, 0),
    }
    rows = [
        (0, text, url)
        for url, (n_good, n_bad) in page_counts.items()
        for text in [GOOD] * n_good + [SHORT] * n_bad
    ]
    with settings(spark, TINY_SLICES_CONF):
        docs = create_literal_table(
            spark, rows, "doc_id bigint, text string, url string"
        )
        result_df = apply_host_rules(docs, url_domain("url"))
        kept_by_host = dict(result_df.groupBy("host").agg(F.count_if("kept")).collect())
    assert kept_by_host == {f"site{i}.test": 18 for i in range(20)} | {
        "spam.test": 0,
        "small.test": 1,
        None: 3,
    }


def test_host_rules_evaluate_every_edge_case_row(odd_docs):
    rows = apply_host_rules(odd_docs, host="host").collect()
    expected = [
        (doc_id, len((text or "").encode().split()), False)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.n_words, row.kept) for row in rows
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert apply_host_rules(no_docs, host=F.lit("any")).isEmpty()
