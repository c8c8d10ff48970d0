"""Exact verification of the candidate documents that the Jaccard join has grouped into cells.

Each task compares the texts of one *tile* of bounded size. Most cells fit in a single tile. An oversized cell
is split into several parts, which are compared pairwise.

When only connected components are needed, each part is first compared with the cell's best-connected document,
its *anchor*. Documents linked to the anchor already form one component and need not be compared with each other,
so a large cluster of near-duplicates takes linear time. Tasks then return one edge per document, not per pair.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.arrays import to_numpy
from ridelens.llm.components import find_local_roots
from ridelens.llm.documents import ID, TEXT, arrow_schema
from ridelens.llm.pigeonhole import SizeBands
from ridelens.llm.shingles import ShingleSets, split_lowercase_words
from ridelens.operators.slicing import lookup_join
from ridelens.sources.storage import checkpoint

TILE_SHINGLES = 1 << 18
# Minimum weight per document, which bounds the dimensions of a tile's overlap matrix.
MIN_WEIGHT = 512

# Bit flags for `kind`. Two members of a cell need no comparison if they share a flag.
_ANCHORED, _ONLY_INDEXED = 1, 2
_NUM_KINDS = 4

_ROOTS_SCHEMA = f"cell bigint, {ID} bigint, weight bigint, kind int, root bigint"
_PAIRS_SCHEMA = f"{ID} bigint, other_id bigint, similarity double"


@dataclass(frozen=True)
class PairVerifier:
    """Finds similar pairs within each cell from the texts in `docs`, where at least one member has `probes` set."""

    docs: DataFrame
    width: int
    bands: SizeBands
    tile_shingles: int

    def all_links(self, members: DataFrame) -> DataFrame:
        """Return each similar pair once, with its similarity."""
        pairs = self._per_tile(
            self._pair_parts(_with_weight_and_kind(members)), _list_pairs, _PAIRS_SCHEMA
        )
        return checkpoint(pairs.distinct())

    def spanning_links(self, members: DataFrame) -> DataFrame:
        """Return edges that yield the same connected components as the full set of similar pairs."""
        members = _with_weight_and_kind(members)
        anchor = F.max_by(ID, F.struct("rank", ID)).alias("anchor")
        cells = members.groupBy("cell").agg(
            self._parts(F.col("weight")).alias("parts"), anchor
        )
        oversized_cells = checkpoint(cells.filter("parts > 1"))

        is_anchor = F.col(ID).eqNullSafe(F.col("anchor"))
        num_parts = F.coalesce("parts", F.lit(1))
        tile = F.explode(
            F.when(is_anchor, F.sequence(F.lit(0), num_parts - 1)).otherwise(
                F.array(_hash_partition(num_parts))
            )
        )
        tiled_df = (
            lookup_join(members, oversized_cells, ["cell"], "left")
            .withColumn("tile", tile)
            .withColumn("anchor", is_anchor)
        )
        roots_df = checkpoint(self._per_tile(tiled_df, _find_roots, _ROOTS_SCHEMA))
        if oversized_cells.count():
            oversized_members = (
                lookup_join(roots_df, oversized_cells.select("cell"), ["cell"], "semi")
                .drop("root")
                .distinct()
            )
            roots_df = roots_df.union(
                checkpoint(
                    self._per_tile(
                        self._pair_parts(oversized_members), _find_roots, _ROOTS_SCHEMA
                    )
                )
            )
        return roots_df.select(ID, "root")

    def _parts(self, weight: Column) -> Column:
        """Return an aggregate for the number of parts. Weights are capped so that any two texts fit in one part."""
        return F.ceil(
            F.sum(F.least(weight, F.lit(self.tile_shingles // 2))) / self.tile_shingles
        )

    def _pair_parts(self, members: DataFrame) -> DataFrame:
        """Split each kind of member into parts, and create a tile for every two parts that may need comparing."""
        kind = F.col("kind")
        parts_per_kind = [
            self._parts(F.when(kind == k, F.col("weight")).otherwise(0))
            for k in range(_NUM_KINDS)
        ]
        sized_df = lookup_join(
            members,
            members.groupBy("cell").agg(F.array(*parts_per_kind).alias("parts")),
            ["cell"],
            "inner",
        )

        # Part `n` of a kind has the id `n * _NUM_KINDS + kind`.
        def is_partner(part_id):
            other_kind = (part_id % _NUM_KINDS).cast("int")
            return (part_id < F.get("parts", other_kind) * _NUM_KINDS) & (
                kind.bitwiseAND(other_kind) == 0
            )

        own_part_id = _hash_partition(F.get("parts", kind)) * _NUM_KINDS + kind
        partner = F.explode(
            F.filter(
                F.sequence(F.lit(0), F.array_max("parts") * _NUM_KINDS), is_partner
            )
        )
        tile = F.shiftleft(F.least(own_part_id, "partner"), 32) + F.greatest(
            own_part_id, "partner"
        )
        return sized_df.withColumn("partner", partner).withColumns(
            {"tile": tile, "anchor": F.lit(False)}
        )

    def _per_tile(
        self, tiled_df: DataFrame, build_columns: Callable, schema: str
    ) -> DataFrame:
        """Compare each tile's texts. `build_columns(tile, left, right, similarity)` converts its matches to columns."""
        width = self.width
        bands = self.bands
        output_schema = arrow_schema(schema)

        def compare_tile(tile):
            tile = tile.sort_by(ID)
            sets = ShingleSets.numbered(split_lowercase_words(tile[TEXT]), width)
            overlaps = sets.overlaps()
            left, right = np.nonzero(overlaps >= bands.smallest_partner(sets.sizes))
            is_similar = bands.similar(
                overlaps[left, right].astype(np.int64),
                sets.sizes[left],
                sets.sizes[right],
            )
            left, right = left[is_similar], right[is_similar]
            similarity = overlaps[left, right] / (
                sets.sizes[left] + sets.sizes[right] - overlaps[left, right]
            )
            return pa.table(
                build_columns(tile, left, right, similarity), schema=output_schema
            )

        assignments = tiled_df.select("cell", "tile", ID, "weight", "kind", "anchor")
        texts = lookup_join(self.docs.select(ID, TEXT), assignments, [ID], "inner")
        return texts.groupBy("cell", "tile").applyInArrow(compare_tile, schema)


def _with_weight_and_kind(members: DataFrame) -> DataFrame:
    kind = F.when(F.col("probes"), 0).otherwise(_ONLY_INDEXED)
    return members.withColumns(
        {"weight": F.greatest("n_shingles", F.lit(MIN_WEIGHT)), "kind": kind}
    )


def _hash_partition(num_parts: Column) -> Column:
    return F.pmod(F.xxhash64(ID), num_parts)


def _list_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, similarity: np.ndarray
) -> list:
    return [tile[ID].take(left), tile[ID].take(right), similarity]


def _find_roots(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> list:
    """Return each member with the smallest id of its component in the tile, and flag the anchor's component."""
    roots = find_local_roots(len(tile), left, right)
    kinds = to_numpy(tile["kind"]) | _ANCHORED * np.isin(
        roots, roots[to_numpy(tile["anchor"])]
    )
    return [tile["cell"], tile[ID], tile["weight"], kinds, tile[ID].take(roots)]
