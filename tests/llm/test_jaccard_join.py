"""Tests for the pigeonhole Jaccard join and connected components against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ridelens.llm.components import connected_components, find_local_roots
from ridelens.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from ridelens.llm.pigeonhole import SizeBands, allocate
from ridelens.llm.shingles import ShingleSets, split_lowercase_words
from ridelens.sources.tables import create_literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_overlapping_texts,
    generate_words,
)


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_similarity_groups(texts, width, threshold):
    sets = {doc_id: make_shingles(text, width) for doc_id, text in texts.items()}
    min_jaccard = Fraction(str(threshold))
    pairs = combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    roots = find_component_roots(
        sets,
        (
            (a, b)
            for a, b in pairs
            if len(sets[a] & sets[b]) >= min_jaccard * len(sets[a] | sets[b])
        ),
    )
    return sorted((doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sets)


@pytest.mark.parametrize(
    ("width", "threshold", "tile"),
    [(5, 0.8, 1 << 18), (4, 0.85, 2000), (2, 0.5, 4000), (3, 1, 600)],
)
def test_components_match_brute_force(spark, many_blocks, width, threshold, tile):
    texts = dict(enumerate(generate_overlapping_texts(seed=width)))
    components_df = similarity_components(
        make_documents_df(spark, texts.items()), width, threshold, tile
    )
    assert sorted(components_df.collect()) == brute_force_similarity_groups(
        texts, width, threshold
    )


@pytest.mark.parametrize("tile", [1 << 18, 3000])
def test_each_similar_pair_of_distinct_texts_is_returned_once(spark, tile):
    texts = dict(enumerate(generate_overlapping_texts()))
    first_id_by_text = {}
    canonical_ids = {
        doc_id: first_id_by_text.setdefault(
            tuple(text.lower().split()) or doc_id, doc_id
        )
        for doc_id, text in texts.items()
    }
    sets = {
        doc_id: make_shingles(texts[doc_id], 3)
        for doc_id in first_id_by_text.values()
        if texts[doc_id]
    }
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, texts.items()), 3, 0.75, tile
    )
    assert sorted(pairs_df.collect()) == [pair for pair in expected if pair[2] >= 0.75]
    assert dict(members_df.drop("n_shingles").collect()) == canonical_ids


def test_isolated_pairs_match_only_at_or_above_threshold(spark):
    texts = []
    for n_shared in range(1, 90):
        for n_unshared in (n_shared // 4, n_shared // 4 + 1):
            for n_left_only in {0, n_unshared // 2}:
                words = [f"{len(texts)}-{i}" for i in range(n_shared + n_unshared)]
                texts += [
                    " ".join(words[: n_left_only + n_shared]),
                    " ".join(words[n_left_only:]),
                ]
    texts = dict(enumerate(texts))
    assert sorted(
        similarity_components(make_documents_df(spark, texts.items()), 1, 0.8).collect()
    ) == brute_force_similarity_groups(texts, 1, 0.8)


def test_no_false_negatives_when_frequent_segments_force_deletion_probes(
    spark, monkeypatch
):
    def spy_allocate(*args):
        deletion_probe_count.add(int((allocate(*args) == 2).sum()))
        return allocate(*args)

    rng = random.Random(1)
    deletion_probe_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr("ridelens.llm.candidates.allocate", spy_allocate)
    texts = {
        doc_id: " ".join(map(str, rng.sample(range(22), rng.randint(7, 15))))
        for doc_id in range(900)
    }
    expected = brute_force_similarity_groups(texts, 1, 0.75)
    assert 30 < sum(doc_id != root for doc_id, _, root in expected) < 450
    assert (
        sorted(
            similarity_components(
                make_documents_df(spark, texts.items()), 1, 0.75
            ).collect()
        )
        == expected
    )
    assert deletion_probe_count.value > 100


def test_edge_case_rows_are_deduplicated_by_id_and_blank_texts_never_match(odd_docs):
    expected = brute_force_similarity_groups(
        {doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None}, 5, 0.8
    )
    assert sorted(similarity_components(odd_docs).collect()) == expected
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {root for _, _, root in expected}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert similarity_components(no_docs).isEmpty()


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 0.99, 1])
def test_set_probes_every_size_band_that_can_contain_a_smaller_match(threshold):
    bands = SizeBands(threshold)
    sizes = np.arange(1, 700)
    larger, smaller = np.nonzero(np.tril(bands.similar(sizes, sizes[:, None], sizes)))
    band_gap = bands.band_of(sizes[larger]) - bands.band_of(sizes[smaller])
    assert band_gap.max() <= 1 and bands.roles_of(sizes)[larger, band_gap].all()


def test_allocate_selects_lowest_cost_probes():
    exact_costs = np.array([0, 900, 1, 5, 7, 7])
    deletion_costs = np.array([2, 0, 800, 900, 0, 0])
    assert allocate(
        np.array([0, 4, 6]), np.array([4, 1]), exact_costs, deletion_costs
    ).tolist() == [2, 0, 1, 1, 1, 0]


def test_overlaps_count_both_rare_and_common_shingles():
    rng = random.Random(0)
    common_words = generate_words(rng, 1500)
    texts = [
        " ".join(common_words[rng.randrange(200) :] + generate_words(rng, 40))
        for _ in range(25)
    ] + ["a", "A", "", "a b"]
    actual = ShingleSets.numbered(split_lowercase_words(pa.array(texts)), 2).overlaps()
    assert (
        actual.tolist()
        == np.triu(
            [
                [len(make_shingles(a, 2) & make_shingles(b, 2)) for a in texts]
                for b in texts
            ],
            1,
        ).tolist()
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((299, leaf) for leaf in range(200, 299)), (7, 7)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    roots = find_component_roots(range(400), edges)
    assert find_local_roots(400, *np.array(edges).T).tolist() == list(roots.values())
    components_df = connected_components(
        create_literal_table(spark, edges, "a bigint, b bigint")
    )
    assert sorted(components_df.collect()) == [
        (node, root) for node, root in roots.items() if node != root
    ]
