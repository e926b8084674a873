"""Find near-duplicate embeddings with a pigeonhole join on subspaces, with no false negatives.

Unit vectors with cosine similarity at least ``t`` have squared distance at most ``2 - 2t``. If the
dimensions are split into blocks, each with a proportional share of that distance budget, such a
pair must be within budget in at least one block. The candidate pairs are therefore the union of one
low-dimensional range join per block, and each is verified against its original vectors. A random
rotation is applied first to balance the variance across blocks.

Each range join uses a grid whose resolution grows with the table. A vector is assigned to its home
cell and replicated to higher-numbered cells within its budget. Skewed cells are split into tiles of
bounded size.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from math import ceil, log2, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.linking import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    assign_clusters,
    with_nodes,
)
from varve.llm.tasks import Batches, Columns, map_batches, iter_sorted_groups
from varve.session import get_shuffle_partitions
from varve.sources.workspace import Scratch, materialize

CELL_KEY_COLUMNS = ["length", "block", "cell"]
TILE_KEY_COLUMNS = [*CELL_KEY_COLUMNS, "home_part", "probe_part"]
# Approximate ratio of replicated vectors to home vectors in a cell.
PROBES_PER_TARGET = 4
STRIP_ROWS = 64
ASSIGNMENT_BATCH_ROWS = 1024

# Rotated coordinates are quantized to multiples of 1 / GRAIN, from inputs quantized to 1 / FINE.
# Their sums are exact, so every task assigns a given pair to the same block.
GRAIN = 1 << 10
FINE = 1 << 20


@dataclass(frozen=True)
class Subspaces:
    """The rotation, blocks and grid for vectors of a given dimensionality."""

    rotation: np.ndarray
    blocks: list[slice]
    budgets: list[int]
    grid_bits: int

    @classmethod
    def plan(
        cls, dim: int, threshold: float, block_dims: int, num_cells: float, seed: int
    ) -> "Subspaces":
        rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))
        # The second term bounds the rounding error in the difference of two vectors.
        radius = GRAIN * sqrt(2 - 2 * threshold) + sqrt(dim) * (
            1 + 4 * sqrt(dim) / GRAIN
        )
        axes = np.array_split(np.arange(dim), ceil(dim / block_dims))
        return cls(
            np.rint(rotation * FINE),
            [slice(block[0], block[-1] + 1) for block in axes],
            [ceil(radius**2 * len(block) / dim) for block in axes],
            ceil(log2(max(num_cells, 1))),
        )

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        quantized = np.rint(vectors / _l2_norms(vectors)[:, None] * FINE)
        return np.rint(quantized @ self.rotation * (GRAIN / FINE**2)).astype(np.float32)

    def cells(
        self, rotated: np.ndarray, block: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return grid assignments as parallel arrays of row index, cell id and home-cell flag.

        If two vectors are in range, the one in the lower-numbered cell is in range of the other's
        cell, so replicating in one direction is enough.
        """
        points = rotated[:, self.blocks[block]]
        rows = np.arange(len(points))
        cells = np.zeros_like(rows)
        home_cells = np.zeros_like(rows)
        sq_dists = np.zeros(len(points))
        normal = NormalDist(0, GRAIN / sqrt(rotated.shape[1]))
        for axis, values in enumerate(points.T):
            num_bins = 1 << len(range(axis, self.grid_bits, points.shape[1]))
            edges = np.rint(
                [normal.inv_cdf(bin_idx / num_bins) for bin_idx in range(1, num_bins)]
            )
            home_cells = home_cells * num_bins + np.searchsorted(edges, values)
            coords = values[rows, None]
            deltas = coords - np.clip(
                coords, np.append(-np.inf, edges), np.append(edges, np.inf)
            )
            totals = sq_dists[:, None] + deltas**2
            hits, bin_idx = np.nonzero(totals <= self.budgets[block])
            rows = rows[hits]
            cells = cells[hits] * num_bins + bin_idx
            sq_dists = totals[hits, bin_idx]
        mask = cells >= home_cells[rows]
        return rows[mask], cells[mask], (cells == home_cells[rows])[mask]


def cluster_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_dims: int = 16,
    tile_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows, linking pairs with cosine similarity >= ``threshold``.

    Returns one row per id with ``n_links``, the number of other vectors directly linked to it;
    ``component_id``, the smallest id in its connected component; and ``kept``, true for that
    smallest id. Similarities are computed in double precision. The remaining arguments only affect
    how the work is partitioned.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are invalid
    and have no links. Vectors of different lengths are never linked. Rows are deduplicated by id,
    keeping the greatest valid vector. Rows with a null id and any other columns are dropped. Empty
    input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    deduped = (
        embeddings.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.max(valid_vector).alias("vector"))
    )
    with Scratch(embeddings.sparkSession) as scratch:
        items = scratch.materialize(with_nodes(scratch.materialize(deduped), "vector"))
        nodes = items.filter(
            F.col("vector").isNotNull() & (F.col("id") == F.col("node"))
        ).drop("id")
        spaces = {
            dim: Subspaces.plan(dim, threshold, block_dims, count / tile_rows, seed)
            for dim, count in nodes.groupBy(F.size("vector")).count().collect()
        }
        tiles = (
            nodes.join(_assign_tiles(nodes, spaces, tile_rows, scratch), "node")
            .repartition(get_shuffle_partitions(nodes.sparkSession), *TILE_KEY_COLUMNS)
            .sortWithinPartitions(*TILE_KEY_COLUMNS)
        )
        compare = partial(_compare_tiles, spaces=spaces, threshold=threshold)
        clusters = assign_clusters(
            items, map_batches(tiles, compare, LINK_COUNTS_SCHEMA), scratch
        )
        return materialize(
            clusters.withColumnsRenamed({"id": "vec_id", "class_id": "component_id"})
        )


def _assign_tiles(
    nodes: DataFrame, spaces: Mapping[int, Subspaces], tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Assign each ``node`` to tiles, flagging it as a ``target``, a ``probe`` or both in each.

    A cell's targets are its home vectors, and its probes are its home and replicated vectors. Both
    sides are hashed into buckets of bounded size, with one tile per pair of target bucket and probe
    bucket.
    """
    assignments = scratch.materialize(
        map_batches(
            nodes.select("node", "vector"),
            partial(_assign_cells, spaces=spaces),
            "node long, length int, block int, cell long, home boolean",
        )
    )
    counts = assignments.groupBy(*CELL_KEY_COLUMNS).agg(
        F.ceil(F.count_if("home") / tile_rows).alias("home_parts"),
        F.ceil(F.count("*") / (PROBES_PER_TARGET * tile_rows)).alias("probe_parts"),
    )
    home_bucket = F.pmod(F.xxhash64("node"), F.col("home_parts"))
    probe_bucket = F.pmod(F.xxhash64("node", "block"), F.col("probe_parts"))

    def tile_key(home_part: Column, probe_part: Column) -> Column:
        return F.struct(home_part.alias("home_part"), probe_part.alias("probe_part"))

    def bucket_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    probe_tiles = F.transform(
        bucket_ids("home_parts"), lambda i: tile_key(i, probe_bucket)
    )
    target_tiles = F.transform(
        bucket_ids("probe_parts"), lambda i: tile_key(home_bucket, i)
    )
    tiles = F.when(F.col("home"), F.array_union(probe_tiles, target_tiles)).otherwise(
        probe_tiles
    )
    return (
        assignments.join(
            scratch.materialize(counts.filter(F.col("home_parts") > 0)),
            CELL_KEY_COLUMNS,
        )
        .select("*", F.inline(tiles))
        .select(
            "node",
            *TILE_KEY_COLUMNS,
            "home",
            (F.col("home") & (F.col("home_part") == home_bucket)).alias("target"),
            (F.col("probe_part") == probe_bucket).alias("probe"),
        )
    )


def _assign_cells(
    batches: Batches, spaces: Mapping[int, Subspaces]
) -> Iterator[Columns]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims).tolist():
            dim_batch = batch.filter(dims == dim)
            space = spaces[dim]
            for start in range(0, len(dim_batch), ASSIGNMENT_BATCH_ROWS):
                chunk = dim_batch.slice(start, ASSIGNMENT_BATCH_ROWS)
                rotated = space.rotate(_to_scaled_matrix(chunk["vector"]))
                for block in range(len(space.blocks)):
                    rows, cells, is_home = space.cells(rotated, block)
                    yield {
                        "node": chunk["node"].take(rows),
                        "length": np.full(len(rows), dim),
                        "block": np.full(len(rows), block),
                        "cell": cells,
                        "home": is_home,
                    }


def _compare_tiles(
    batches: Batches, spaces: Mapping[int, Subspaces], threshold: float
) -> Iterator[Columns]:
    for tile in iter_sorted_groups(batches, TILE_KEY_COLUMNS):
        vectors = _to_scaled_matrix(tile["vector"])
        norms = _l2_norms(vectors)
        space = spaces[vectors.shape[1]]
        link_counter = LinkCounter(tile["node"].to_numpy(), tile["copies"].to_numpy())
        for probes, targets, is_candidate in _iter_candidate_pairs(
            tile, space.rotate(vectors), space
        ):
            cosines = (
                vectors[probes]
                @ vectors[targets].T
                / np.outer(norms[probes], norms[targets])
            )
            left, right = np.nonzero(is_candidate & (cosines >= threshold))
            link_counter.add(probes[left], targets[right])
        yield link_counter.rows()


def _iter_candidate_pairs(
    tile: pa.RecordBatch, rotated: np.ndarray, space: Subspaces
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield probe row indices, target row indices and a mask of the candidate pairs to verify.

    A candidate is in range in this tile's block and in no earlier block, so each pair is emitted
    only once across all tiles.
    """
    block = tile["block"][0].as_py()
    nodes = tile["node"].to_numpy()
    probes, targets = (np.flatnonzero(tile[role]) for role in ("probe", "target"))
    is_home = tile["home"].to_numpy(zero_copy_only=False)

    points = rotated[:, space.blocks[block]]
    augmented_targets = _augment_points(points[targets])
    for start in range(0, len(probes), STRIP_ROWS):
        chunk = probes[start : start + STRIP_ROWS]
        mask = _in_range(points[chunk], augmented_targets, space.budgets[block])
        matched_cols = np.flatnonzero(mask.any(axis=0))
        mask = mask[:, matched_cols]
        matches = targets[matched_cols]
        # Deduplicate pairs of home vectors, which appear twice because each probes the other.
        mask &= ~is_home[chunk, None] | (nodes[chunk, None] < nodes[matches])
        for axes, budget in zip(space.blocks[:block], space.budgets):
            mask &= ~_in_range(
                rotated[chunk, axes], _augment_points(rotated[matches, axes]), budget
            )
        has_candidate = mask.any(axis=0)
        if has_candidate.any():
            yield chunk, matches[has_candidate], mask[:, has_candidate]


def _augment_points(points: np.ndarray) -> np.ndarray:
    """Map each point ``p`` to a column whose product with ``(x, 1)`` is ``|x - p|^2 - |x|^2``."""
    return np.vstack([-2 * points.T, (points * points).sum(axis=1)])


def _in_range(
    points: np.ndarray, augmented_targets: np.ndarray, budget: int
) -> np.ndarray:
    homogeneous = np.column_stack([points, np.ones(len(points), points.dtype)])
    return homogeneous @ augmented_targets <= budget - (points * points).sum(
        axis=1, keepdims=True
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by powers of two to avoid overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))
