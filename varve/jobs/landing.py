"""Partition raw hits by day so that a daily load scans one partition instead of the full log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.periods import is_in_periods, start_of_day, month_start
from varve.plans import tables
from varve.sources.table import Table


def land_raw_events(
    hits: DataFrame, target_dir: str, received_from: date | None = None
) -> tuple[Table, Table]:
    """Write raw ``hits`` partitioned by day, routing undated rows to a separate table.

    Day partitions are overwritten in full, so reruns are idempotent. If ``received_from`` is set,
    only days with hits received on or after that date are rewritten.
    """
    dated = hits.withColumn("day", F.col("event_time").cast("date")).filter(
        "event_time is not null"
    )
    undated = hits.filter("event_time is null")
    if received_from:
        affected_days = dated.filter(
            F.col("received_at") >= start_of_day(received_from)
        ).select("day")
        dated = dated.filter(
            is_in_periods("day", [day for (day,) in affected_days.distinct().collect()])
        )
        undated = undated.filter(
            F.col("received_at") >= start_of_day(month_start(received_from))
        )

    dated_table = Table(hits.sparkSession, target_dir, tables.WEB_EVENTS_BY_DAY)
    undated_table = Table(hits.sparkSession, target_dir, tables.WEB_EVENTS_UNDATED)
    dated_table.replace(dated)
    undated_table.replace(undated)
    return dated_table, undated_table
