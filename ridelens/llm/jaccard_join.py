"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Two documents match if the similarity of their shingle sets is at least the threshold; no pair is missed and
no similarity is approximated. `candidates` selects the documents to compare using the `pigeonhole` signatures,
and `verification` compares their actual words. Documents with identical words share one representative.

Words are separated by ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle size has a
single shingle. A null or blank text has none and never matches. Texts are never truncated. Null and duplicate
ids are handled by `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.candidates import (
    assign_cells,
    select_inverted_lists,
    prefilter_documents,
)
from ridelens.llm.components import connected_components
from ridelens.llm.documents import (
    ID,
    deduplicate_by_id,
    select_id_and_text,
    total_text_bytes,
)
from ridelens.llm.pigeonhole import SizeBands
from ridelens.llm.verification import TILE_SHINGLES, PairVerifier
from ridelens.operators.key_filter import prefilter, anti_join_keys
from ridelens.operators.slicing import lookup_join, salted_join
from ridelens.sources.storage import checkpoint, stage, staged


class SimilarPairs(NamedTuple):
    """All similar pairs of distinct texts, and the mapping from documents to their representatives.

    `pairs` has one row per matching pair of representatives: `doc_id`, a larger `other_id` and their `similarity`.
    `members` has each document's `doc_id`, `n_shingles` and `representative` (the smallest id with the same words).
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> SimilarPairs:
    """Return all similar pairs. n near-duplicates yield up to n * n / 2; `similarity_components` avoids listing them."""
    prefiltered_df, representatives_df, pairs_df = _similarity_join(
        deduplicate_by_id(docs),
        shingle_words,
        threshold,
        tile_shingles,
        PairVerifier.all_links,
    )
    return SimilarPairs(
        pairs_df,
        _assign_ids_by_digest(
            prefiltered_df, representatives_df.select("digest", ID), "representative"
        ),
    )


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component).

    A null or blank text forms its own component. Rows with a null id are dropped, and for duplicate ids the
    greatest text is used. `tile_shingles` sets the size of the verification tasks and does not affect the result.
    """
    return _compute_components(
        deduplicate_by_id(docs), shingle_words, threshold, tile_shingles
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each of the `similarity_components`, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates_df = _compute_components(
        docs, shingle_words, threshold, TILE_SHINGLES
    ).filter(F.col(ID) != F.col("component_id"))
    return anti_join_keys(
        docs,
        checkpoint(duplicates_df.select(F.col(ID).cast(docs.schema[ID].dataType))),
        ID,
    )


def _compute_components(
    docs: DataFrame, shingle_words: int, threshold: float, tile_shingles: int
) -> DataFrame:
    prefiltered_df, representatives_df, edges_df = _similarity_join(
        docs, shingle_words, threshold, tile_shingles, PairVerifier.spanning_links
    )
    components_df = representatives_df.join(
        connected_components(edges_df).toDF(ID, "root"), ID, "left"
    )
    return _assign_ids_by_digest(
        prefiltered_df,
        components_df.select("digest", F.coalesce("root", ID)),
        "component_id",
    )


def _similarity_join(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    tile_shingles: int,
    verify: Callable,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the `prefilter_documents` output, one representative per candidate text, and their verified pairs."""
    docs = select_id_and_text(docs)
    bands = SizeBands(threshold)
    prefiltered_df = stage(prefilter_documents(docs, shingle_words, bands))
    # Identical texts share all their segments, so they have the same `resides` and `visits` flags.
    grouped_candidates = prefiltered_df.filter("resides OR visits").groupBy(
        "digest", "resides", "visits"
    )
    representatives_df = checkpoint(grouped_candidates.agg(F.min(ID).alias(ID)))
    with staged(
        lookup_join(
            prefilter(docs, representatives_df, ID),
            representatives_df.drop("digest"),
            [ID],
            "inner",
        )
    ) as candidates_df:
        text_bytes = total_text_bytes(candidates_df)
        with staged(
            assign_cells(
                select_inverted_lists(candidates_df, text_bytes, shingle_words, bands),
                text_bytes,
                bands,
            )
        ) as cell_members_df:
            return (
                prefiltered_df,
                representatives_df,
                verify(
                    PairVerifier(candidates_df, shingle_words, bands, tile_shingles),
                    cell_members_df,
                ),
            )


def _assign_ids_by_digest(
    prefiltered_df: DataFrame, digest_ids_df: DataFrame, output_col: str
) -> DataFrame:
    """Set `output_col` to the id mapped to each document's digest, falling back to the document's own id."""
    joined_df = salted_join(
        prefiltered_df,
        checkpoint(digest_ids_df.toDF("digest", output_col)),
        ["digest"],
        "left",
    )
    return joined_df.select(
        ID, "n_shingles", F.coalesce(output_col, ID).alias(output_col)
    )
