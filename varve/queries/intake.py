"""Ingestion queries: data quality checks, raw event landing and dimension loads."""

from pyspark.sql import DataFrame, SparkSession

from varve.jobs.landing import land_raw_events
from varve.jobs.yearly import build_dimension_report, load_dimension_tables
from varve.plans.traffic import dedupe_hits
from varve.reports.quality import (
    BUSINESS_KEYS,
    compute_arrival_lag,
    build_business_key_report,
    count_excluded_hits,
)
from varve.sources.raw import read_source
from varve.sources.workspace import new_scratch_path


def source_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report source business keys that are duplicated or contain a null."""
    sources = {table: read_source(spark, source_dir, table) for table in BUSINESS_KEYS}
    return build_business_key_report(sources)


def web_events_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate hits, keeping the earliest arrival of each and its delivery count."""
    return dedupe_hits(read_source(spark, source_dir, "web_events"))


def web_events_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the daily arrival lag distribution, which determines the repair lookback window."""
    return compute_arrival_lag(read_source(spark, source_dir, "web_events"))


def web_events_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land raw hits partitioned by day and count those that the daily loads will exclude."""
    hits = read_source(spark, source_dir, "web_events")
    devices = read_source(spark, source_dir, "devices")
    dated_table, undated_table = land_raw_events(hits, new_scratch_path(spark))
    return count_excluded_hits(
        dated_table.read().drop("day").unionByName(undated_table.read()), devices
    )


def dimension_load_entry(
    spark: SparkSession, source_dir: str, as_of: int = 2021
) -> DataFrame:
    """Load both cumulative dimensions and their SCD histories, and return a load report."""
    target_dir = new_scratch_path(spark)
    load_dimension_tables(spark, source_dir, target_dir, as_of)
    return build_dimension_report(spark, target_dir, as_of)
