"""Tests that results are unchanged after executor loss and that physical plans have no joins without a join key."""

import pytest

from ridelens.llm import plans
from tests.llm.corpora import generate_overlapping_texts, write_corpus
from tests.support import simulate_executor_loss, get_physical_plan


@pytest.mark.parametrize(
    "query",
    [plans.similar_document_groups, plans.repeated_passage_report, plans.packed_pieces],
)
def test_result_is_recomputable_after_executor_loss(
    spark, many_blocks, tmp_path, query
):
    result_df = query(spark, write_corpus(tmp_path, generate_overlapping_texts()))
    expected = sorted(result_df.collect())
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == expected
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "InMemoryTable")
        if node in get_physical_plan(result_df)
    ]
