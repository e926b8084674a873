"""Host traffic reports built from monthly arrays, daily metrics and activity bitmasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.operators.reduced import explode_monthly_arrays
from varve.operators.spans import ordered_window
from varve.plans.traffic import HOST_ARRAYS


def summarize_host_months(arrays: DataFrame, masks: DataFrame) -> DataFrame:
    """Compute monthly traffic metrics for each host.

    Daily unique visitor counts are not additive, so monthly counts come from per-user ``masks``.
    """

    def array_sum(column: str) -> Column:
        return F.aggregate(column, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    peak_hits = F.array_max("hit_array")
    peak_position = F.array_position("hit_array", peak_hits).cast("int")
    monthly_metrics = arrays.select(
        *HOST_ARRAYS.grain,
        array_sum("hit_array").alias("hits"),
        F.size(F.array_remove("hit_array", 0)).alias("active_days"),
        F.date_add("month", peak_position - 1).alias("peak_day"),
        peak_hits.alias("peak_hits"),
        array_sum("unique_visitors").alias("visitor_days"),
    )
    visitors = masks.groupBy(HOST_ARRAYS.grain).agg(
        F.count("*").alias("monthly_visitors")
    )
    host_window = ordered_window(HOST_ARRAYS.keys, "month")
    is_consecutive = F.lag("month").over(host_window) == F.add_months("month", -1)
    prev_hits = F.when(is_consecutive, F.lag("hits").over(host_window)).otherwise(0)
    return monthly_metrics.join(visitors, HOST_ARRAYS.grain).withColumn(
        "previous_hits", prev_hits
    )


def aggregate_network_daily(arrays: DataFrame) -> DataFrame:
    """Compute totals across all hosts, and the top host by hits, for each day in the arrays."""
    is_active = F.col("hits") > 0
    top_host = F.min(
        F.when(is_active, F.struct((-F.col("hits")).alias("rank"), "host"))
    ).host
    return (
        explode_monthly_arrays(arrays, HOST_ARRAYS)
        .groupBy("day")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("visitors").alias("host_visitors"),
            F.count_if(is_active).alias("active_hosts"),
            F.count_if(~is_active).alias("idle_hosts"),
            top_host.alias("top_host"),
        )
    )


def compute_visit_frequency(masks: DataFrame) -> DataFrame:
    """Count the users active on exactly N days and on at least N days, per host and month."""
    frequency_window = Window.partitionBy("host", "month").orderBy(
        F.desc("days_active")
    )
    return (
        masks.groupBy("host", "month", F.bit_count("mask").alias("days_active"))
        .agg(F.count("*").alias("users"))
        .withColumn("users_at_least", F.sum("users").over(frequency_window))
    )


def detect_traffic_spikes(
    daily_metrics: DataFrame,
    baseline_days: int = 7,
    factor: int = 3,
    min_hits: int = 20,
) -> DataFrame:
    """Return days when a host's hits reach ``min_hits`` and exceed ``factor`` times its baseline.

    The baseline is the mean of the previous ``baseline_days`` days. Days without traffic and days
    before the start of ``daily_metrics`` count as 0.
    """
    baseline_window = (
        Window.partitionBy("host")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    hits = F.col("hits")
    earlier_hits = F.col("earlier_hits")
    return (
        daily_metrics.withColumn(
            "earlier_hits", F.zeroifnull(F.sum(hits).over(baseline_window))
        )
        .filter((hits >= min_hits) & (hits * baseline_days > earlier_hits * factor))
        .select(
            "host",
            "day",
            hits,
            F.col("visitors").alias("unique_visitors"),
            (earlier_hits / baseline_days).alias("baseline"),
        )
    )
