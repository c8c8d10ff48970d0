"""Tests for the corpus pipeline on synthetic cases, and for its stages on edge-case and empty input."""

import json
import random

import pytest

import corpus_pipeline
from ridelens.llm.plans import build_training_pieces
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_words,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_removes_toxic_and_duplicate_text_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    clean_docs = [generate_words(rng, 200) for _ in range(40)]
    # Synthetic test data: toxic words, duplicates and copied passages mixed into generated text.
    toxic_docs = [
        generate_words(rng, 60) + rng.sample(["idiot", "vile", "vermin", "jerk"], 3)
        for _ in range(10)
    ]
    unique_words = generate_words(rng, 100)
    duplicate_docs = [
        ["\n".join(clean_docs[0])],
        clean_docs[1] + ["more"],
        unique_words + clean_docs[2][:60],
        clean_docs[3][:70],
    ]
    texts = [" ".join(words) for words in clean_docs + toxic_docs + duplicate_docs]
    folder = write_corpus(
        tmp_path, texts, [(doc_id, 1, int(doc_id >= 40)) for doc_id in range(20, 45)]
    )
    outputs = []
    original_stage = corpus_pipeline.stage
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda df: outputs.append(original_stage(df)) or outputs[-1],
    )

    packed_df = corpus_pipeline.run(spark, folder)
    remaining_ids = [
        {row.doc_id for row in output.collect()} - set(range(40)) for output in outputs
    ]
    assert remaining_ids == [{50, 51, 52, 53}, {51, 52, 53}, {52, 53}, {52}, {52}]
    assert all(
        output.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for output in outputs[:-1]
    )
    assert outputs[3].filter("n_chars != length(text)").isEmpty()
    expected_df = build_training_pieces(
        make_documents_df(spark, [*enumerate(texts[:40]), (52, " ".join(unique_words))])
    )
    assert sorted(packed_df.select("doc_id", "ids").collect()) == sorted(
        expected_df.select("doc_id", "ids").collect()
    )


@pytest.mark.parametrize(
    ("name", "rows_lost"),
    [("toxicity", 0), ("exact_dedup", 5), ("jaccard_join", 5), ("substring_dedup", 0)],
)
def test_filter_stage_preserves_schema_on_edge_case_rows(
    spark, odd_docs, tmp_path, name, rows_lost
):
    result_df = STAGES[name](spark, odd_docs, write_corpus(tmp_path, []))
    rows = result_df.collect()
    assert result_df.dtypes == odd_docs.dtypes
    assert len(rows) == len(EDGE_CASE_ROWS) - rows_lost and set(rows) <= set(
        odd_docs.collect()
    )


def test_packing_includes_every_edge_case_row(spark, odd_docs):
    assert STAGES["packing"](spark, odd_docs, "unused").filter(
        "piece = 0"
    ).count() == len(EDGE_CASE_ROWS)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    corpus_pipeline.main([write_corpus(tmp_path, []), str(tmp_path / "packed")])
    assert spark.read.parquet(str(tmp_path / "packed")).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def filter_odd_ids(spark, docs, folder):
        calls.append("odd")
        return docs.filter("doc_id % 2 = 1")

    def fail_once_then_pack(spark, docs, folder):
        calls.append("packing")
        if calls.count("packing") == 1:
            return docs.selectExpr(
                "if(doc_id > 1, raise_error('made-up outage'), doc_id) AS doc_id"
            )
        return STAGES["packing"](spark, docs, folder)

    calls = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("odd", filter_odd_ids), ("packing", fail_once_then_pack)],
    )
    argv = [
        write_corpus(tmp_path, ["some words"] * 5),
        str(tmp_path / "packed"),
        "--work",
        str(tmp_path / "work"),
    ]
    with pytest.raises(Exception, match="made-up outage"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert calls == ["odd", "packing", "packing"]
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
        "documents": 5,
        "odd": 2,
        "packing": 2,
        "output": 1,
    }
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
