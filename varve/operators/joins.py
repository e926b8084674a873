"""Join helpers shared by the other operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.keys import null_safe_join_condition
from varve.session import get_shuffle_partitions


def full_outer_join_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, packing the non-key columns into ``old`` and ``new`` structs.

    Keys must be unique on each side; a duplicate fails the job. The join is implemented as a union
    and aggregation, which leaves the result partitioned by key. A native full outer join would
    force the next keyed operation to shuffle the whole snapshot again.
    """

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        return df.select(*keys, F.struct(*value_cols).alias(side))

    return (
        pack_values(old_df, "old")
        .unionByName(pack_values(new_df, "new"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.first("old", ignorenulls=True).alias("old"),
            F.first("new", ignorenulls=True).alias("new"),
            F.greatest(F.count("old"), F.count("new")).alias("copies"),
        )
        .filter(
            F.assert_true(
                F.col("copies") == 1, f"repeated key ({', '.join(keys)})"
            ).isNull()
        )
        .drop("copies")
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
    spread_by: str,
    salts: int | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, using salting to spread skewed groups across tasks.

    ``aggregates`` maps each new column to ``(F.sum | F.min | F.max, value)``. Each group is split
    by the hash of ``spread_by`` into at most ``salts`` buckets, by default one per shuffle
    partition. Only the partial aggregates are combined in a single task. The totals are joined
    back on key and salt, so small groups are never replicated.
    """
    salts = salts or get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)))
    subtotals = salted.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    group_totals = subtotals.withColumns(
        {
            name: agg_func(F.col(name)).over(window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return (
        salted.alias("row")
        .join(
            group_totals.alias("slice"),
            null_safe_join_condition("row", "slice", [*keys, "_salt"]),
        )
        .select("row.*", *(f"slice.{name}" for name in aggregates))
        .drop("_salt")
    )
