"""Pairwise audience overlap between groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.operators.joins import with_group_totals
from varve.sources.workspace import materialize


def compute_audience_overlap(
    masks: DataFrame, group: str, member: str, tile_size: int = 256
) -> DataFrame:
    """Return one row per pair of groups, ``<group>_a`` < ``<group>_b``, that share a member.

    ``masks`` has one activity ``mask`` per group, member and ``month``, and is evaluated once.
    ``shared`` counts the common members, ``same_day`` counts those active in both groups on the
    same day, and ``jaccard`` is ``shared`` divided by the size of the union of both audiences.

    Groups are joined only through common members, so the cost is proportional to the sum of
    ``shared``. Like the output size, it is quadratic in the maximum number of groups per member.
    To avoid task skew, each member's groups are hashed into tiles of about ``tile_size``, and
    each pair of tiles gets its own join key.
    """
    masks_by_month = F.map_from_entries(F.collect_list(F.struct("month", "mask")))
    members = materialize(
        masks.groupBy(group, member).agg(masks_by_month.alias("masks"))
    )
    with_reach = with_group_totals(
        members, [member], {"reach": (F.sum, F.lit(1))}, spread_by=group
    )
    num_tiles = F.ceil(F.col("reach") / tile_size)
    tile = F.pmod(F.xxhash64(group), num_tiles)

    def build_join_side(
        alias: str, tile_col: str, pair_col: str, first: Column, last: Column
    ) -> DataFrame:
        paired_tiles = F.explode(F.sequence(first, last)).alias(pair_col)
        return with_reach.select(
            member, group, "masks", tile.alias(tile_col), paired_tiles
        ).alias(alias)

    left = build_join_side("left", "low_tile", "high_tile", tile, num_tiles - 1)
    right = build_join_side("right", "high_tile", "low_tile", F.lit(0), tile)
    left_group = F.col(f"left.{group}")
    right_group = F.col(f"right.{group}")
    same_day = F.exists(
        F.map_entries("left.masks"),
        lambda entry: entry.value.bitwiseAND(F.try_element_at("right.masks", entry.key))
        != 0,
    )
    group_a, group_b = f"{group}_a", f"{group}_b"
    overlap = (
        left.join(right, [member, "low_tile", "high_tile"])
        .filter((F.col("low_tile") < F.col("high_tile")) | (left_group < right_group))
        .groupBy(
            F.least(left_group, right_group).alias(group_a),
            F.greatest(left_group, right_group).alias(group_b),
        )
        .agg(F.count("*").alias("shared"), F.count_if(same_day).alias("same_day"))
    )

    group_sizes = members.groupBy(group).count()
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (
        overlap.join(group_sizes.toDF(group_a, "size_a"), group_a)
        .join(group_sizes.toDF(group_b, "size_b"), group_b)
        .select(
            group_a,
            group_b,
            "shared",
            "same_day",
            (F.col("shared") / union_size).alias("jaccard"),
        )
    )
