"""Tests for the built-in corpus queries on sample, edge-case and empty datasets."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from ridelens.llm import plans, plans_sql
from ridelens.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from ridelens.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_overlapping_texts, write_corpus
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL_BY_PLAN = {
    plans.similar_document_groups: plans_sql.SIMILAR_DOCUMENT_GROUPS,
    plans.repeated_passage_report: plans_sql.REPEATED_PASSAGES,
    plans.exact_copy_report: plans_sql.EXACT_DUPLICATES,
    plans.host_rule_report: plans_sql.HOST_RULES,
}
# Maps each model query to (number of folds, held-out fold, ground-truth SQL).
MODEL_PLAN_CASES = {
    plans.quality_scores: (3, 1, "SELECT doc_id, quality AS predicted FROM labels"),
    plans.toxicity_scores: (5, 0, "SELECT doc_id, toxic AS predicted FROM labels"),
    plans.language_predictions: (
        4,
        2,
        "SELECT doc_id, lang AS lang_pred FROM documents",
    ),
}

pytestmark = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def folders(tmp_path_factory, medium_folder):
    labels = [
        (doc_id, [0, 1, None][doc_id % 3], [0, 0, 0, 1, None][doc_id % 5])
        for doc_id in range(0, 400, 2)
    ]
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("awkward"),
        [*EDGE_CASE_TEXTS, *generate_overlapping_texts(), *EDGE_CASE_TEXTS],
        labels,
    )
    return {
        "sample": medium_folder,
        "awkward": edge_case_dir,
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), []),
    }


@pytest.fixture(scope="module")
def started(request, spark, folders):
    """Yield futures for the selected cases, run concurrently because query planning dominates at this data size."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query, tables):
        return query(spark, folders[tables]).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, query, tables):
    return started[query, tables].result()


@pytest.fixture
def texts(folders, tables):
    rows = (
        pq.read_table(f"{folders[tables]}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


def get_sorted_rows(table):
    return sorted(zip(*table.to_pydict().values()))


def encode_with_reference_tokenizer(texts, filename, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(filename))
    tokenizer.encode_special_tokens = True
    return [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, end_id], "<u4")
        for text in texts
    ]


@parametrize_queries(REFERENCE_SQL_BY_PLAN)
def test_query_matches_sql(result, folders, query, tables):
    assert_same_rows(result, run_sql(folders[tables], REFERENCE_SQL_BY_PLAN[query]))


@parametrize_queries(MODEL_PLAN_CASES)
def test_all_documents_are_scored_and_held_out_predictions_are_accurate(
    result, texts, folders, query, tables
):
    n_folds, held_out_fold, sql = MODEL_PLAN_CASES[query]
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % n_folds == held_out_fold
        for doc_id in texts
    }
    assert get_sorted_rows(result.select(["doc_id", "held_out"])) == list(
        held_out.items()
    )
    assert all(0 <= score <= 1 for score in result["score"].to_pylist())
    if tables == "sample":
        ground_truth = run_sql(folders[tables], sql)
        predicted = dict(get_sorted_rows(result.select(ground_truth.column_names)))
        assert (
            np.mean(
                [
                    predicted[doc_id] == label
                    for doc_id, label in get_sorted_rows(ground_truth)
                    if held_out[doc_id]
                ]
            )
            > 0.97
        )


@parametrize_queries([plans.token_file_round_trip])
def test_token_files_match_reference_tokenizer(result, texts):
    ids = encode_with_reference_tokenizer(texts.values(), "byte_bpe_50k.json", 2)
    starts = accumulate(map(len, ids), initial=0)
    assert get_sorted_rows(result) == list(
        zip(texts, starts, map(len, ids), map(zlib.crc32, ids))
    )


@parametrize_queries([plans.packed_pieces])
def test_packed_pieces_match_reference_tokenizer_and_are_contiguous(result, texts):
    documents = zip(
        texts, encode_with_reference_tokenizer(texts.values(), "word_bpe_49k.json", 0)
    )
    pieces = [
        (doc_id, start, ids[start : start + 2048])
        for doc_id, ids in documents
        for start in range(0, len(ids), 2048)
    ]
    expected = [
        (doc_id, start // 2048, start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in pieces
    ]
    assert (
        get_sorted_rows(
            result.select(["doc_id", "piece", "start", "length", "ids_crc32"])
        )
        == expected
    )
    for _, sequence_rows in groupby(
        get_sorted_rows(result.select(["sequence_id", "offset", "length"])),
        key=lambda row: row[0],
    ):
        _, offsets, lengths = zip(*sequence_rows)
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 2048
        )
    assert (
        len(result["sequence_id"].unique())
        <= sum(result["length"].to_pylist()) / 2048 + 2
    )


@parametrize_queries([plans.byte_bpe_round_trip])
def test_digests_match_tiktoken_ids_and_original_text(result, texts):
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encode = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary

    def compute_count_and_digests(text, ids):
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    assert get_sorted_rows(result) == [
        (doc_id, *compute_count_and_digests(text, encode(text)))
        for doc_id, text in texts.items()
    ]
