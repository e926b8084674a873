"""Deduplication by business key and reporting of key constraint violations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.keys import all_not_null


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in the new column ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per
    input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def dedupe(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """Deduplicate to one whole row per key, treating null key values as equal.

    Keeps the first row by ``order_by``. The default ordering, all non-key columns ascending, makes
    the result deterministic across runs and retries.
    """
    order_by = order_by or [name for name in df.columns if name not in keys] or keys
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key that is duplicated or contains a null.

    ``row_count`` is the number of rows with that key, ``variants`` is the number of distinct rows
    among them, and ``has_null`` indicates whether any key column is null.
    """
    return (
        df.groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("variants"))
        .withColumn("has_null", ~all_not_null(keys))
        .filter((F.col("row_count") > 1) | F.col("has_null"))
    )
