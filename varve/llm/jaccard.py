"""Near-duplicate text detection: a Jaccard self-join on word n-grams, using a MinHash LSH forest.

1. Documents with identical shingle sets collapse into one node, which gets a path in every tree.
2. Sorting the paths builds the prefix tries. The prefix length is reduced from the full depth until
   the target recall is reached; nodes that share a prefix (a *branch*) are candidates.
3. Each candidate is assigned to a *family*, keyed by the smallest node it shares a branch with, and
   families are hashed into blocks of bounded size. A node is replicated to one tile (block pair)
   per block of each family in its branches, so each candidate pair is compared in exactly one tile.
4. Each tile computes exact similarities and emits link counts rather than pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.llm.linking import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    assign_clusters,
    with_nodes,
)
from varve.llm.minhash import LSHForest, compute_shingle_sets, find_similar_pairs
from varve.llm.tasks import (
    Batches,
    Columns,
    select_keyed_texts,
    map_batches,
    iter_sorted_groups,
    iter_text_slices,
    to_utf8_bytes,
)
from varve.operators.joins import with_group_totals
from varve.session import get_shuffle_partitions
from varve.sources.workspace import Scratch, materialize

TILE_KEY_COLUMNS = ["left_family", "left_block", "right_family", "right_block"]
# A text with more shingles than this counts as multiple rows when sizing blocks.
SHINGLES_PER_ROW = 512


def cluster_similar_texts(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99995,
    forest: LSHForest = LSHForest(),
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster ``docs`` whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``n_links`` (the number of directly linked documents),
    ``class_id`` (the smallest id in its connected component) and ``kept`` (true for that id).
    Every link is verified exactly. A pair at the threshold is found with probability at least
    ``recall``, and more similar pairs are far less likely to be missed.

    A text shorter than one shingle only matches texts with the same words. Null, empty and blank
    texts match nothing. Rows that share an id are treated as one document, using the text with the
    smallest hash. Rows with a null id and all other columns are dropped. Empty input gives an
    empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = (
        select_keyed_texts(docs)
        .filter(F.col("doc_id").isNotNull())
        .withColumnRenamed("doc_id", "id")
    )
    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.materialize(
            map_batches(
                texts,
                partial(
                    _compute_signatures,
                    forest=forest,
                    shingle_words=shingle_words,
                    threshold=threshold,
                ),
                "id long, variant long, digest binary, shingles long, paths binary, probe int",
            )
        )
        unique_docs = signatures.groupBy("id").agg(
            F.min(F.struct("variant", "digest")).alias("text")
        )
        items = scratch.materialize(
            with_nodes(unique_docs.select("id", "text.*"), "digest")
        )
        nodes = items.filter(
            F.col("digest").isNotNull() & (F.col("id") == F.col("node"))
        )

        probes = (
            signatures.filter(F.col("digest").isNotNull())
            .select("digest", "probe")
            .distinct()
        )
        prefix_length = forest.shorten(
            dict(probes.groupBy("probe").count().collect()), threshold, recall
        )
        paths = _join_nodes_to_docs(signatures, nodes).select(
            "node", "shingles", "paths"
        )
        branches = scratch.materialize(
            _find_candidate_branches(paths, forest, prefix_length)
        )

        candidates = _join_nodes_to_docs(
            texts,
            nodes.join(_assign_candidate_blocks(branches, block_rows, scratch), "node"),
        )
        verify = partial(
            _verify_candidates, shingle_words=shingle_words, threshold=threshold
        )
        link_counts = map_batches(_assign_tiles(candidates), verify, LINK_COUNTS_SCHEMA)
        return materialize(
            assign_clusters(items, link_counts, scratch).withColumnRenamed(
                "id", "doc_id"
            )
        )


def deduplicate_similar_texts(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return one row, with all columns, for each id that ``cluster_similar_texts`` keeps."""
    kept_ids = (
        cluster_similar_texts(docs, threshold, shingle_words)
        .filter("kept")
        .select("doc_id")
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        F.xxhash64(to_utf8_bytes("doc.text"))
    )
    return (
        docs.select("doc_id", F.struct("*").alias("doc"))
        .join(kept_ids, "doc_id", "left_semi")
        .withColumn("rank", F.row_number().over(dedup_window))
        .filter(F.col("rank") == 1)
        .select("doc.*")
    )


def _join_nodes_to_docs(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each node to its representative document, returning one row per node."""
    return docs.join(nodes, ["id", "variant"]).dropDuplicates(["id", "variant"])


def _find_candidate_branches(
    signatures: DataFrame, forest: LSHForest, prefix_length: int
) -> DataFrame:
    """Return each ``node`` with its ``branch`` in every tree where it may collide with another."""
    path_bytes = forest.prefix_bytes(forest.depth)
    prefix_bytes = forest.prefix_bytes(prefix_length)

    def drop_singletons(batches: Batches) -> Iterator[Columns]:
        for leaves in filter(len, batches):
            paths = np.frombuffer(
                leaves["path"].buffers()[2], np.uint8, len(leaves) * path_bytes
            )
            prefixes = paths.reshape(-1, path_bytes)[:, :prefix_bytes]
            # Always keep the first and last leaf, since they may match a leaf in another batch.
            matched = np.concatenate(
                [[True], (prefixes[1:] == prefixes[:-1]).all(axis=1), [True]]
            )
            candidates = leaves.filter(matched[1:] | matched[:-1])
            yield dict(zip(candidates.schema.names, candidates.columns))

    starts = F.explode(F.lit([1 + tree * path_bytes for tree in range(forest.trees)]))
    sorted_paths = (
        signatures.withColumn("start", starts)
        .select(
            F.substr("paths", "start", F.lit(path_bytes)).alias("path"),
            "node",
            "shingles",
        )
        .repartitionByRange("path", "node")
        .sortWithinPartitions("path")
    )
    return map_batches(
        sorted_paths, drop_singletons, "path binary, node long, shingles long"
    ).select(
        F.xxhash64(F.substring("path", 1, prefix_bytes)).alias("branch"),
        "node",
        "shingles",
    )


def _assign_candidate_blocks(
    branches: DataFrame, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Return each candidate ``node``, its ``home`` block and the ``families`` to compare it to."""
    branch_aggs = {"leader": (F.min, F.col("node")), "members": (F.sum, F.lit(1))}
    node_families = (
        with_group_totals(branches, ["branch"], branch_aggs, "node")
        .filter(F.col("members") > 1)
        .groupBy("node", "shingles")
        .agg(F.min("leader").alias("family"))
    )
    family_aggs = {"rows": (F.sum, F.ceil(F.col("shingles") / SHINGLES_PER_ROW))}
    block_counts = with_group_totals(
        scratch.materialize(node_families), ["family"], family_aggs, "node"
    ).select("node", "family", F.ceil(F.col("rows") / block_rows).alias("blocks"))
    branch_nodes = scratch.materialize(
        branches.select("branch", "node").join(block_counts, "node")
    )
    branch_families = branch_nodes.select(
        "branch", F.struct("family", "blocks").alias("other")
    ).distinct()
    home_block = F.struct(
        "family", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")
    )
    return (
        branch_nodes.join(scratch.materialize(branch_families), "branch")
        .groupBy("node", "family", "blocks")
        .agg(F.collect_set("other").alias("families"))
        .select("node", home_block.alias("home"), "families")
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate candidates to their tiles with left/right flags, partitioned and sorted by tile."""
    other_block = F.struct("family", "block")
    left = F.least("home", other_block)
    right = F.greatest("home", other_block)
    return (
        candidates.select("node", "copies", "text", "home", F.inline("families"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            *("node", "copies", "text"),
            *(left[field].alias(f"left_{field}") for field in ("family", "block")),
            *(right[field].alias(f"right_{field}") for field in ("family", "block")),
            (F.col("home") == left).alias("left"),
            (F.col("home") == right).alias("right"),
        )
        .repartition(get_shuffle_partitions(candidates.sparkSession), *TILE_KEY_COLUMNS)
        .sortWithinPartitions(*TILE_KEY_COLUMNS)
    )


def _compute_signatures(
    batches: Batches, forest: LSHForest, shingle_words: int, threshold: float
) -> Iterator[Columns]:
    for rows, texts in iter_text_slices(batches):
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        placeholder = np.zeros(1, np.uint64)
        paths, match_lengths = forest.sign(
            [shingles if len(shingles) else placeholder for shingles in shingle_sets],
            threshold,
        )
        yield {
            "id": rows["id"],
            "variant": rows["variant"],
            "digest": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            "shingles": [len(shingles) for shingles in shingle_sets],
            "paths": paths,
            "probe": match_lengths,
        }


def _verify_candidates(
    batches: Batches, shingle_words: int, threshold: float
) -> Iterator[Columns]:
    for tile in iter_sorted_groups(batches, TILE_KEY_COLUMNS):
        if len(tile) < 2:
            continue
        is_left, is_right = (
            tile[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
        )
        shingle_sets = compute_shingle_sets(tile["text"].to_pylist(), shingle_words)
        left_indices, right_indices = find_similar_pairs(
            shingle_sets, is_left, is_right, threshold
        )
        # When a block is compared with itself, its nodes are on both sides. Count each pair once.
        is_canonical = ~is_right[left_indices] | (left_indices < right_indices)
        counter = LinkCounter(tile["node"].to_numpy(), tile["copies"].to_numpy())
        counter.add(left_indices[is_canonical], right_indices[is_canonical])
        yield counter.rows()
