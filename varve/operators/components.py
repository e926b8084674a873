"""Connected components of members linked, directly or transitively, by shared values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.joins import with_group_totals
from varve.sources.workspace import Scratch, materialize


def find_connected_components(
    df: DataFrame, member_col: str, shared_col: str
) -> DataFrame:
    """Return one row per member, with the smallest member of its component as its ``group``.

    Members are connected when they have the same non-null ``shared_col`` value. ``group_members``
    and ``group_shared`` count the component's distinct members and shared values.

    Each row links its member only to the smallest member with the same shared value, so the edge
    count never exceeds the input row count, however skewed the values are.
    """
    with Scratch(df.sparkSession) as scratch:
        pairs = (
            df.select(member_col, shared_col)
            .filter(F.col(member_col).isNotNull())
            .distinct()
        )
        anchor_agg = {
            "anchor": (F.min, F.when(F.col(shared_col).isNotNull(), F.col(member_col)))
        }
        anchored = scratch.materialize(
            with_group_totals(pairs, [shared_col], anchor_agg, member_col)
        )

        edges = anchored.filter(F.col(member_col) > F.col("anchor"))
        edges = edges.select(
            F.col(member_col).alias("high"), F.col("anchor").alias("low")
        )
        roots = contract_edges(edges, scratch).withColumnRenamed("high", member_col)

        members = (
            anchored.groupBy(member_col)
            .agg(F.count_if(F.col(member_col) == F.col("anchor")).alias("anchors"))
            .join(roots, member_col, "left")
            .select(member_col, "anchors", F.coalesce("low", member_col).alias("group"))
        )
        size_aggs = {
            "group_members": (F.sum, F.lit(1)),
            "group_shared": (F.sum, F.col("anchors")),
        }
        return materialize(
            with_group_totals(members, ["group"], size_aggs, member_col).drop("anchors")
        )


def contract_edges(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Contract ``(high, low)`` edges until each node points directly to its component's minimum.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never grows, and a chain of n nodes converges
    in about log n iterations.
    """
    while True:
        edges = scratch.materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    both_directions = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("neighbour")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("neighbour")),
    )
    min_agg = {"low": (F.min, F.least("node", "neighbour"))}
    return (
        with_group_totals(
            edges.select(F.inline(both_directions)), ["node"], min_agg, "neighbour"
        )
        .filter(F.col("neighbour") > F.col("node"))
        .select(F.col("neighbour").alias("high"), "low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min = with_group_totals(
        edges, ["high"], {"smallest": (F.min, F.col("low"))}, "low"
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_min.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node on the ``high`` end of an edge has degree 1."""
    return (
        edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.min("end").alias("end"))
        .filter((F.col("end") == 0) & (F.col("links") > 1))
        .isEmpty()
    )
