"""Aggregate per-task links into a cluster assignment per item, without materializing the pairs.

Exact duplicates are compared only once, as a single *node* identified by their smallest id. Each
task reduces its links to one row per node: the number of linked items, and the smallest node in
its task-local connected component.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.tasks import Columns
from varve.operators.components import contract_edges
from varve.operators.joins import with_group_totals
from varve.sources.workspace import Scratch

LINK_COUNTS_SCHEMA = "node long, links long, root long"


def with_nodes(items: DataFrame, content_column: str) -> DataFrame:
    """Add each item's ``node`` and number of exact ``copies``. ``id`` must be unique.

    Items with a null ``content_column`` are never treated as duplicates.
    """
    node_aggs = {"node": (F.min, F.col("id")), "copies": (F.sum, F.lit(1))}
    is_null = F.col(content_column).isNull()
    singletons = items.filter(is_null).withColumns(
        {"node": F.col("id"), "copies": F.lit(1)}
    )
    return with_group_totals(
        items.filter(~is_null), [content_column], node_aggs, "id"
    ).unionByName(singletons)


class LinkCounter:
    """Track link counts and connected components (via union-find) for the nodes in one task."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, first_indices, self._slots = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        self._copies = copies[first_indices]
        self._links = np.zeros(len(first_indices), np.int64)
        self._roots = np.arange(len(first_indices))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links, given as indices into ``nodes``. Each pair must be passed only once."""
        left = self._slots[left]
        right = self._slots[right]
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (needs_merge := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[needs_merge]]
            right = self._roots[right[needs_merge]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def rows(self) -> Columns:
        """Return the nodes that have at least one link, in ``LINK_COUNTS_SCHEMA``."""
        has_links = self._links > 0
        return {
            "node": self._nodes[has_links],
            "links": self._links[has_links],
            "root": self._nodes[self._roots[has_links]],
        }


def assign_clusters(
    items: DataFrame, link_counts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``id``, ``n_links``, ``class_id`` (smallest connected id) and ``kept`` per item."""
    link_counts = scratch.materialize(link_counts)
    edges = link_counts.filter(F.col("node") != F.col("root"))
    edges = edges.select(F.col("node").alias("high"), F.col("root").alias("low"))
    roots = contract_edges(edges, scratch).withColumnRenamed("high", "node")
    linked_nodes = (
        link_counts.unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("low").alias("low"))
    )
    # Materialize so that the join reads plain shuffles, whose skewed partitions Spark can split.
    class_id = F.coalesce("low", "node")
    return items.join(scratch.materialize(linked_nodes), "node", "left").select(
        "id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        class_id.alias("class_id"),
        (class_id == F.col("id")).alias("kept"),
    )
