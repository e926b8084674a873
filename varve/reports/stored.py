"""Summary and reconciliation reports for the stored tables. No raw sources are read."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.keys import encode_composite_key
from varve.functions.periods import is_in_periods, month_start, period_range
from varve.operators.fan_out import repartition_for_window
from varve.operators.joins import full_outer_join_by_key
from varve.operators.reduced import explode_monthly_arrays
from varve.operators.scd import SCD2Spec
from varve.operators.spans import ordered_window
from varve.plans import actors, players, tables
from varve.plans.traffic import BROWSER_LISTS, HOST_ARRAYS, HOST_LISTS
from varve.sources.table import Table, TableSpec


def compute_activity_totals(
    spark: SparkSession,
    target_dir: str,
    start: date,
    end: date,
    previous_totals: DataFrame | None = None,
    unchanged_days: Sequence[date] = (),
) -> DataFrame:
    """Compute daily row and date list entry counts for both snapshots, plus array metric totals.

    ``array_rows`` counts the hosts that have arrays for the day's month. Snapshot counts for
    ``unchanged_days`` are reused from ``previous_totals`` instead of being recomputed.
    """
    days = period_range(start, end)

    def aggregate_snapshots(spec: TableSpec, dates: str, name: str) -> DataFrame:
        return (
            Table(spark, target_dir, spec)
            .read(set(days) - set(unchanged_days))
            .groupBy(F.col("date").alias("day"))
            .agg(
                F.count("*").alias(f"{name}_rows"),
                F.sum(F.size(dates)).alias(f"{name}_entries"),
            )
        )

    daily_metrics = _slots(
        Table(spark, target_dir, tables.HOST_ACTIVITY_REDUCED), start, end
    )
    metrics = _union_by_name(
        spark.range(1).select(F.explode(F.lit(days)).alias("day")),
        aggregate_snapshots(
            tables.USER_DEVICES_CUMULATED, BROWSER_LISTS.dates, "browser"
        ),
        aggregate_snapshots(tables.HOSTS_CUMULATED, HOST_LISTS.dates, "host"),
        daily_metrics.selectExpr(
            "day", "hits", "visitors as host_visitors", "1 as array_rows"
        ),
    )
    if unchanged_days:
        columns = ("browser_rows", "browser_entries", "host_rows", "host_entries")
        reused = previous_totals.filter(is_in_periods("day", unchanged_days)).select(
            "day", *columns
        )
        metrics = _union_by_name(metrics, reused)
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:])
    return metrics.groupBy("day").agg(*sums)


def get_snapshot_versions(
    spark: SparkSession, target_dir: str, start: date, end: date
) -> dict[date, list[str | None]]:
    """Return each day's two snapshot versions. A version changes when its snapshot is rewritten."""
    specs = tables.USER_DEVICES_CUMULATED, tables.HOSTS_CUMULATED
    list_tables = [Table(spark, target_dir, spec) for spec in specs]
    return {
        day: [table.version(day) for table in list_tables]
        for day in period_range(start, end)
    }


def reconcile_visitors(
    list_table: Table, array_table: Table, start: date, end: date
) -> DataFrame:
    """Compare each host's daily visitor counts from date lists and arrays, flagging the lower one.

    Each day is read from its own snapshot, so an error in any single snapshot is detected.
    """
    list_visits = (
        list_table.read(period_range(start, end))
        .filter(F.array_contains(HOST_LISTS.dates, F.col("date")))
        .select("host", F.col("date").alias("day"), F.lit(True).alias("listed"))
    )
    list_count = F.col("list_visitors")
    array_count = F.col("array_visitors")
    status = F.when(list_count < array_count, "lists_short").when(
        list_count > array_count, "arrays_short"
    )
    return (
        _union_by_name(
            list_visits, _slots(array_table, start, end).filter(F.col("visitors") > 0)
        )
        .groupBy("host", "day")
        .agg(
            F.count("listed").alias("list_visitors"),
            F.zeroifnull(F.sum("visitors")).alias("array_visitors"),
        )
        .withColumn("status", status.otherwise("match"))
    )


def get_year_changes(spark: SparkSession, target_dir: str, year: int) -> DataFrame:
    """Classify each player and actor as new, changed or extended in ``year``, with their state."""

    def get_dimension_changes(
        spec: TableSpec, history_column: str, scd_table: TableSpec, scd: SCD2Spec
    ) -> DataFrame:
        (key,), (class_column, _) = scd.keys, scd.tracked
        snapshots = Table(spark, target_dir, spec)
        state = F.struct(*scd.tracked)
        previous_state = snapshots.read([year - 1]).select(key, state.alias("before"))
        intervals = _summarize_intervals(
            Table(spark, target_dir, scd_table).read([year]), scd
        )
        action = F.when(F.col("before").isNull(), "new").when(
            F.col("before") == state, "extended"
        )
        return (
            snapshots.read([year])
            .withColumn("history_entries", F.size(history_column))
            .join(previous_state, key, "left")
            .join(intervals, key, "left")
            .select(
                F.lit(spec.name).alias("dimension"),
                F.col(key).alias("entity"),
                action.otherwise("changed").alias("action"),
                "history_entries",
                "intervals",
                F.col(class_column).alias("current_class"),
                "is_active",
                "current_start",
            )
        )

    # Select one small nested field so the Parquet scan prunes the rest of the history.
    return _union_by_name(
        get_dimension_changes(
            tables.PLAYERS, "seasons.season", tables.PLAYERS_SCD, players.STATE_HISTORY
        ),
        get_dimension_changes(
            tables.ACTORS,
            "films.rating",
            tables.ACTORS_HISTORY_SCD,
            actors.STATE_HISTORY_WITH_NAME,
        ),
    )


def get_corrected_players(
    before: DataFrame, after: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return player snapshots inserted or updated by a correction, with that season's SCD stats."""
    key = list(tables.PLAYERS.key)
    old = F.col("old")
    new = F.col("new")
    value_columns = ("seasons", "scoring_class", "years_since_last_active", "is_active")
    return (
        full_outer_join_by_key(before, after, key)
        .filter(new.isNotNull() & ~old.eqNullSafe(new))
        .join(
            _summarize_intervals(versions, players.STATE_HISTORY, "current_season"),
            key,
            "left",
        )
        .select(
            *key,
            *(new[name].alias(name) for name in value_columns),
            "intervals",
            "current_start",
            F.when(old.isNull(), "inserted").otherwise("updated").alias("action"),
        )
    )


def compute_season_totals(table: Table) -> DataFrame:
    """Compute the per-season counts that differ between the two load methods of ``players``."""
    # The lag window shuffles every snapshot, so project only the columns needed for comparison.
    snapshots = table.read().select(
        "player_name",
        "current_season",
        "is_active",
        F.isnull("years_since_last_active").alias("has_no_recency"),
        F.size("seasons.season").alias("seasons"),
        encode_composite_key(players.DESCRIPTIVE_COLUMNS).alias("profile"),
    )
    previous_profile = F.lag("profile").over(
        ordered_window(["player_name"], "current_season")
    )
    return (
        repartition_for_window(snapshots, ["player_name"])
        .withColumn("is_changed", previous_profile != F.col("profile"))
        .groupBy(F.lit(table.method()).alias("method"), "current_season")
        .agg(
            F.count("*").alias("snapshot_rows"),
            F.count_if("is_active").alias("active_rows"),
            F.count_if("has_no_recency").alias("no_recency_rows"),
            F.sum("seasons").alias("history_entries"),
            F.count_if("is_changed").alias("profile_changes"),
        )
    )


def _summarize_intervals(
    intervals: DataFrame, scd: SCD2Spec, *version_columns: str
) -> DataFrame:
    return intervals.groupBy(*scd.keys, *version_columns).agg(
        F.count("*").cast("int").alias("intervals"),
        F.max(scd.start).alias("current_start"),
    )


def _slots(array_table: Table, start: date, end: date) -> DataFrame:
    arrays = array_table.read_existing(map(month_start, period_range(start, end)))
    return explode_monthly_arrays(arrays, HOST_ARRAYS).filter(
        F.col("day").between(start, end)
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
