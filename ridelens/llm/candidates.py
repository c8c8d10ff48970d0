"""Candidate generation for the Jaccard similarity join. Each of the three steps is a distributed lookup.

1. `prefilter_documents` partitions every set into the segments defined in `pigeonhole`. A set with more unique
   segments than a match could differ in has no match and is pruned, which eliminates most of a corpus.
2. `select_inverted_lists` indexes the remaining sets by their subsets and those subsets' one-deletion neighbourhoods.
   Each set looks up the lengths of the inverted lists it could probe and allocates its probe budget to the shortest.
3. `assign_cells` co-locates the members of each probed list in a *cell*, keyed by the best-connected member. A text
   is shuffled once for all the lists it shares with its near-duplicates, and candidate pairs are never materialised.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelens.llm.arrays import (
    change_mask,
    distinct,
    from_binary,
    mix64,
    to_numpy,
    sizes_to_offsets,
    segment_ids,
    segment_sums,
    to_binary,
)
from ridelens.llm.documents import ID, MEGABYTE, TEXT, total_text_bytes
from ridelens.llm.lookups import LookupRequest, distributed_lookup
from ridelens.llm.pigeonhole import SizeBands, allocate
from ridelens.llm.shingles import ShingleSets, split_lowercase_words

# The ways a signature can occur in a block. Only "subsets" and "deletions" are indexed.
_SIGNATURE_KINDS = ("subsets", "visiting_subsets", "deletions", "visiting_deletions")
# The lowest bit of an entry in `lists` is 1 if the set probes that list, and 0 if it is only indexed in it.
_PROBE_FLAG = np.uint64(1)
# `patron` is a set's leader, initially itself. A list goes to the cell of the top-ranked leader among its members.
_SELECTED_LISTS_SCHEMA = f"{ID} bigint, n_shingles bigint, rank bigint, patron bigint, patron_rank bigint, lists binary"


def prefilter_documents(
    docs: DataFrame, shingle_width: int, bands: SizeBands
) -> DataFrame:
    """Return each document's shingle count, a digest of its words, and the roles in which it may have a match."""

    def build_request(block):
        words = split_lowercase_words(block[TEXT])
        sets = ShingleSets.hashed(words, shingle_width)
        partition = bands.partition(sets, bands.roles_of(sets.sizes))
        signatures, inverse = distinct(partition.signatures[partition.fill > 0])
        # Each signature's owning role: 2 * set index, plus 1 if visiting; -1 if it is shared within this block.
        owners = np.empty(len(signatures), np.int32)
        owners[inverse] = (2 * partition.sets + partition.visits)[
            partition.roles[partition.fill > 0]
        ]
        owners[np.bincount(inverse) > 1] = -1
        budgets = np.zeros(2 * len(block), np.int64)
        budgets[2 * partition.sets + partition.visits] = bands.units(
            sets.sizes, partition, larger_too=True
        )
        texts = to_binary(words.data, words.bounds[words.offsets])
        digests = [hashlib.sha256(text.as_buffer()).digest() for text in texts]
        summary = pa.table({ID: block[ID], "n_shingles": sets.sizes, "digest": digests})
        context = [summary, pa.table({"holder": owners}), pa.table({"units": budgets})]
        return LookupRequest(
            pa.table({"key": _truncate_signatures(signatures)}), signatures, context
        )

    def flag_unique_keys(bucket):
        _, inverse = distinct(to_numpy(bucket["key"]))
        return pa.table({"alone": np.bincount(inverse)[inverse] == 1})

    def flag_candidates(responses, summary, owners, budgets):
        owners = to_numpy(owners["holder"])
        sole_owners = (
            owners
            if responses is None
            else owners[to_numpy(responses["alone"]) & (owners >= 0)]
        )
        is_candidate = np.bincount(sole_owners, minlength=len(budgets)) < to_numpy(
            budgets["units"]
        )
        return *summary.columns, is_candidate[0::2], is_candidate[1::2]

    schema = f"{ID} bigint, n_shingles bigint, digest binary, resides boolean, visits boolean"
    return distributed_lookup(
        docs,
        build_request,
        flag_unique_keys,
        flag_candidates,
        schema,
        total_text_bytes(docs),
    )


def _truncate_signatures(signatures: np.ndarray) -> np.ndarray:
    """Keep the upper 32 bits, enough for counting within a bucket: a collision only overestimates a list's length."""
    return (signatures >> 32).astype(np.uint32)


def select_inverted_lists(
    candidates: DataFrame, total_bytes: int, shingle_width: int, bands: SizeBands
) -> DataFrame:
    """Return the inverted `lists` each set probes or is indexed in, and its `rank` (number of exact subset matches)."""

    def compute_signatures(block):
        sets = ShingleSets.hashed(split_lowercase_words(block[TEXT]), shingle_width)
        partition = bands.partition(
            sets,
            np.column_stack([to_numpy(block["resides"]), to_numpy(block["visits"])]),
        )
        return (
            sets,
            partition,
            *distinct(np.concatenate([partition.signatures, partition.deletions()])),
        )

    def build_request(block):
        _, partition, signatures, inverse = compute_signatures(block)
        is_visiting = partition.visits[partition.roles]
        kinds = np.concatenate([is_visiting, 2 + is_visiting[partition.segments]])
        counts = np.bincount(
            kinds * len(signatures) + inverse,
            minlength=len(_SIGNATURE_KINDS) * len(signatures),
        ).astype(np.int32)
        request_columns = {
            "key": _truncate_signatures(signatures),
            **dict(zip(_SIGNATURE_KINDS, counts.reshape(len(_SIGNATURE_KINDS), -1))),
        }
        return LookupRequest(pa.table(request_columns), signatures, [block])

    def sum_signature_counts(bucket):
        _, inverse = distinct(to_numpy(bucket["key"]))
        totals = (
            np.bincount(inverse, to_numpy(bucket[name]))
            .clip(max=1 << 30)
            .astype(np.int32)
            for name in _SIGNATURE_KINDS
        )
        return pa.table([total[inverse] for total in totals], names=_SIGNATURE_KINDS)

    def select_lists(responses, block):
        sets, partition, signatures, inverse = compute_signatures(block)
        subset_idx = inverse[: len(partition.signatures)]
        deletion_idx = inverse[len(partition.signatures) :]
        subsets, visiting_subsets, deletions, visiting_deletions = (
            to_numpy(responses[name]) for name in _SIGNATURE_KINDS
        )
        is_indexed = ~partition.visits[partition.roles]
        segment_sets = partition.sets[partition.roles]
        exact_counts = subsets[subset_idx].astype(np.int64) - is_indexed
        near_counts = deletions[subset_idx] + np.bincount(
            partition.segments, subsets[deletion_idx], len(subset_idx)
        ).astype(np.int64)
        units = allocate(
            partition.offsets,
            bands.units(sets.sizes, partition, larger_too=False),
            exact_counts,
            near_counts,
        )
        # Each signature keys two lists: one for the subsets equal to it, and one for the subsets one token larger.
        equal_keys = signatures & ~_PROBE_FLAG
        larger_keys = mix64(signatures) & ~_PROBE_FLAG
        may_be_probed = (exact_counts > 0) | (
            (visiting_subsets | deletions | visiting_deletions)[subset_idx] > 0
        )
        token_sets = segment_sets[partition.segments]
        matches_subset = (subsets | visiting_subsets)[deletion_idx] > 0
        # One (set indices, list keys, mask) tuple per kind of entry. Lists that cannot contain a match are skipped.
        entries = (
            # The first budget unit probes for equal subsets, and the second for those one token larger or smaller.
            (
                segment_sets,
                equal_keys[subset_idx] | _PROBE_FLAG,
                (units > 0) & (exact_counts > 0),
            ),
            (
                segment_sets,
                larger_keys[subset_idx] | _PROBE_FLAG,
                (units == 2) & (deletions[subset_idx] > 0),
            ),
            (
                token_sets,
                equal_keys[deletion_idx] | _PROBE_FLAG,
                (units == 2)[partition.segments] & (subsets[deletion_idx] > 0),
            ),
            # A set in the resident (non-visiting) role is indexed under its subsets and their deletions.
            (segment_sets, equal_keys[subset_idx], is_indexed & may_be_probed),
            (
                token_sets,
                larger_keys[deletion_idx],
                is_indexed[partition.segments] & matches_subset,
            ),
        )
        owners = np.concatenate([owner[mask] for owner, _, mask in entries])
        keys = np.concatenate([key[mask] for _, key, mask in entries])[
            np.argsort(owners, kind="stable")
        ]
        lists = to_binary(
            keys, sizes_to_offsets(np.bincount(owners, minlength=len(block)))
        )
        rank = np.bincount(
            segment_sets, exact_counts * (partition.fill > 1), len(block)
        ).astype(np.int64)
        return block[ID], sets.sizes, rank, block[ID], rank, lists

    return distributed_lookup(
        candidates,
        build_request,
        sum_signature_counts,
        select_lists,
        _SELECTED_LISTS_SCHEMA,
        total_bytes,
        MEGABYTE,
    )


def assign_cells(
    selected_lists: DataFrame, total_bytes: int, bands: SizeBands
) -> DataFrame:
    """Return `(cell, doc_id, n_shingles, rank, probes)` so each set shares a cell with all sets in the lists it probes."""

    def build_request(block):
        owners, probes, keys, inverse = _unpack_list_entries(block)
        leaders, ranks = (
            to_numpy(block[name])[owners] for name in ("patron", "patron_rank")
        )
        return LookupRequest(
            _aggregate_lists(inverse, probes, leaders, ranks).append_column(
                "key", [keys]
            ),
            keys >> 1,
            [block],
        )

    def aggregate_bucket(bucket):
        _, inverse = distinct(to_numpy(bucket["key"]))
        return _aggregate_lists(
            inverse, *(to_numpy(bucket[name]) for name in ("probed", "patron", "rank"))
        ).take(inverse)

    def update_leaders(responses, block):
        """Adopt the top leader if it occurs in at least a quarter of a set's segments, so near-duplicates share a cell."""
        if responses is None:
            return block.columns
        owners, _, _, inverse = _unpack_list_entries(block)
        list_leaders = to_numpy(responses["patron"])[inverse]
        list_ranks = to_numpy(responses["rank"])[inverse]
        leaders, ranks = _top_ranked_per_group(
            owners, len(block), list_leaders, list_ranks
        )
        leader_counts = np.bincount(
            owners[list_leaders == leaders[owners]], minlength=len(block)
        )
        should_adopt = 4 * leader_counts >= bands.segments[
            bands.band_of(to_numpy(block["n_shingles"]))
        ].clip(min=16)
        leaders = np.where(should_adopt, leaders, to_numpy(block[ID]))
        ranks = np.where(should_adopt, ranks, to_numpy(block["rank"]))
        return (
            block[ID],
            block["n_shingles"],
            block["rank"],
            leaders,
            ranks,
            block["lists"],
        )

    def emit_cell_members(responses, block):
        if responses is None:
            return [[]] * 5
        owners, probes, _, inverse = _unpack_list_entries(block)
        cells = to_numpy(responses["patron"])[inverse]
        order = np.flatnonzero(to_numpy(responses["probed"])[inverse])
        order = order[np.lexsort((cells[order], owners[order]))]
        group_starts = np.flatnonzero(change_mask(owners[order], cells[order]))
        is_probing = (
            segment_sums(probes[order], np.append(group_starts, len(order))) > 0
        )
        members = block.select([ID, "n_shingles", "rank"]).take(
            owners[order[group_starts]]
        )
        return cells[order[group_starts]], *members.columns, is_probing

    with_leaders = distributed_lookup(
        selected_lists,
        build_request,
        aggregate_bucket,
        update_leaders,
        _SELECTED_LISTS_SCHEMA,
        total_bytes,
        payload="lists",
    )
    schema = f"cell bigint, {ID} bigint, n_shingles bigint, rank bigint, probes boolean"
    return distributed_lookup(
        with_leaders,
        build_request,
        aggregate_bucket,
        emit_cell_members,
        schema,
        total_bytes,
        payload="lists",
    )


def _unpack_list_entries(block: pa.Table) -> tuple[np.ndarray, ...]:
    """Return each entry's set index and probe flag, the distinct list keys, and each entry's index into those keys."""
    entries, offsets = from_binary(block["lists"], np.uint64)
    return (
        segment_ids(np.diff(offsets)),
        (entries & _PROBE_FLAG).astype(bool),
        *distinct(entries & ~_PROBE_FLAG),
    )


def _aggregate_lists(
    list_ids: np.ndarray, probes: np.ndarray, leaders: np.ndarray, ranks: np.ndarray
) -> pa.Table:
    probed = np.bincount(list_ids, probes) > 0
    return pa.table(
        [probed, *_top_ranked_per_group(list_ids, len(probed), leaders, ranks)],
        names=["probed", "patron", "rank"],
    )


def _top_ranked_per_group(
    groups: np.ndarray, num_groups: int, ids: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-ranked id in each group and its rank, breaking ties by smallest id."""
    max_ranks = np.zeros(num_groups, np.int64)
    top_ids = np.full(num_groups, np.iinfo(np.int64).max)
    np.maximum.at(max_ranks, groups, ranks)
    has_max_rank = ranks == max_ranks[groups]
    np.minimum.at(top_ids, groups[has_max_rank], ids[has_max_rank])
    return top_ids, max_ranks
