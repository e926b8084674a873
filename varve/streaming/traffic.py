"""Activity tables updated incrementally from a stream of hits.

Each batch appends one layer to its table (see ``sources.ledger``), so cost scales with batch size
and replays are idempotent. Active days are merged on read. Distinct visitor counts are not
additive, so they are recomputed from a visit journal for the hosts and days in each batch. Late
hits have no watermark cutoff, except in ``start_closed_days``, which uses one to keep its output
rows immutable.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from varve.functions.keys import all_not_null
from varve.operators.reduced import aggregate_daily_metrics, build_monthly_arrays
from varve.plans import tables, traffic
from varve.sources.ledger import Ledger
from varve.sources.table import Table
from varve.streaming.runner import start_foreach_batch, get_stream_dir

_HOST_HIT_COLUMNS = ("host", "user_id", "event_time")
# Watermarks are stored as days since the Unix epoch. Before the first batch, all dates are open.
_MIN_EPOCH_DAY = (date.min - date(1970, 1, 1)).days


def start_browser_lists(
    hits: DataFrame, devices: DataFrame, target_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Keep ``user_devices_current``: every active day of each user and browser."""
    table = Ledger(hits.sparkSession, target_dir, tables.USER_DEVICES_CURRENT)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(traffic.build_browser_datelists(batch_df, devices), batch_id)

    projected_df = hits.select("user_id", "device_id", "event_time")
    return start_foreach_batch(
        projected_df, target_dir, table.spec.name, process_batch, interval
    )


def start_host_masks(
    hits: DataFrame, target_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``host_user_masks``: a 32-bit activity mask per host, user and month."""
    table = Ledger(hits.sparkSession, target_dir, tables.HOST_USER_MASKS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            traffic.format_masks_for_storage(traffic.build_host_masks(batch_df)),
            batch_id,
        )

    return start_foreach_batch(
        hits.select(*_HOST_HIT_COLUMNS),
        target_dir,
        table.spec.name,
        process_batch,
        interval,
    )


def start_host_arrays(
    hits: DataFrame, target_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``host_activity_reduced``, with one array element for each day of the month.

    The daily batch loads write a table with the same name but a different layout; the stream and
    the batch loads each reject the other's table.
    """
    table = Ledger(hits.sparkSession, target_dir, tables.HOST_ACTIVITY_STREAMED)
    journal = _get_visit_journal(hits.sparkSession, target_dir, table.spec.name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = _recompute_metrics(batch_df, batch_id, journal)
        table.append(build_monthly_arrays(daily_df, traffic.HOST_ARRAYS), batch_id)

    return start_foreach_batch(
        hits.select(*_HOST_HIT_COLUMNS),
        target_dir,
        table.spec.name,
        process_batch,
        interval,
    )


def start_host_metrics(
    hits: DataFrame, target_dir: str, lateness: timedelta, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``host_daily_metrics`` from hits received within ``lateness`` of their event time.

    Hits outside that range are quarantined in ``web_events_mistimed``. Each hit is checked against
    its own timestamps rather than a watermark, so clock skew in one hit does not affect others.
    """
    table = Ledger(hits.sparkSession, target_dir, tables.HOST_DAILY_METRICS)
    journal = _get_visit_journal(hits.sparkSession, target_dir, table.spec.name)
    quarantine_table = Table(hits.sparkSession, target_dir, tables.WEB_EVENTS_MISTIMED)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        non_null_df = batch_df.filter(all_not_null(_HOST_HIT_COLUMNS))
        is_on_time = _is_within_lateness(lateness)
        quarantine_table.replace(
            non_null_df.filter(~is_on_time).withColumn("batch", F.lit(batch_id)),
            [batch_id],
        )
        daily_df = _recompute_metrics(non_null_df.filter(is_on_time), batch_id, journal)
        table.append(daily_df.withColumnsRenamed(traffic.DAILY_METRIC_NAMES), batch_id)

    return start_foreach_batch(
        hits, target_dir, table.spec.name, process_batch, interval
    )


def start_closed_days(
    hits: DataFrame, target_dir: str, lateness: timedelta, interval: str | None = None
) -> StreamingQuery:
    """Append each host's final daily metrics to ``host_closed_days`` once the day closes.

    A day closes when an on-time hit has an event time at least twice ``lateness`` past the end of
    that day, so no on-time hits are lost if the input is ordered by ``received_at``. Hits that are
    mistimed or belong to a closed day are quarantined in ``web_events_uncounted`` with a
    ``reason``. Spark's built-in watermark would drop them silently, so the stream tracks its own.
    Use ``get_open_day_metrics`` for metrics that are not yet final.
    """
    spark = hits.sparkSession
    table = Ledger(spark, target_dir, tables.HOST_CLOSED_DAYS)
    quarantine_table = Table(spark, target_dir, tables.WEB_EVENTS_UNCOUNTED)
    journal = _get_visit_journal(spark, target_dir, table.spec.name)
    watermarks = _get_watermark_table(spark, target_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_watermark = _get_first_open_day(watermarks, batch_id - 1)
        batch_col = F.lit(batch_id).alias("batch")
        reason = F.when(~_is_within_lateness(lateness), "mistimed").when(
            F.col("event_time").cast("date") < prev_watermark, "day closed"
        )
        classified_df = batch_df.filter(all_not_null(_HOST_HIT_COLUMNS)).select(
            "*", reason.alias("reason"), batch_col
        )
        quarantine_table.replace(classified_df.filter("reason is not null"), [batch_id])
        valid_df = classified_df.filter("reason is null")
        journal.append(traffic.aggregate_host_visits(valid_df), batch_id)

        new_watermark = F.greatest(
            (F.max("event_time") - 2 * lateness).cast("date"), prev_watermark
        )
        watermarks.replace(
            valid_df.agg(F.unix_date(new_watermark).alias("first_open"), batch_col),
            [batch_id],
        )
        is_newly_closed = (F.col("day") >= prev_watermark) & (
            F.col("day") < _get_first_open_day(watermarks, batch_id)
        )
        table.append(
            _compute_daily_metrics(journal.read().filter(is_newly_closed)), batch_id
        )

    return start_foreach_batch(
        hits, target_dir, table.spec.name, process_batch, interval
    )


def get_open_day_metrics(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return provisional metrics for days that ``start_closed_days`` has not yet published."""
    closed_days_table = Ledger(spark, target_dir, tables.HOST_CLOSED_DAYS)
    first_open_day = _get_first_open_day(
        _get_watermark_table(spark, target_dir), closed_days_table.version() - 1
    )
    visits_df = _get_visit_journal(
        spark, target_dir, closed_days_table.spec.name
    ).read()
    return _compute_daily_metrics(visits_df.filter(F.col("day") >= first_open_day))


def _is_within_lateness(lateness: timedelta) -> Column:
    received_at = F.col("received_at")
    return F.col("event_time").between(received_at - lateness, received_at + lateness)


def _get_visit_journal(
    spark: SparkSession, target_dir: str, stream_name: str
) -> Ledger:
    return Ledger(spark, get_stream_dir(target_dir, stream_name), tables.VISIT_JOURNAL)


def _recompute_metrics(
    batch_df: DataFrame, batch_id: int, journal: Ledger
) -> DataFrame:
    """Journal the batch's visits and recompute metrics for its hosts and days over all batches."""
    journal.append(traffic.aggregate_host_visits(batch_df), batch_id)
    visits_df = journal.look_up(
        traffic.select_host_hits(batch_df).select("day", "host")
    )
    return aggregate_daily_metrics(visits_df, ["host"], "user_id", weight="hits")


def _compute_daily_metrics(visits_df: DataFrame) -> DataFrame:
    daily_df = aggregate_daily_metrics(visits_df, ["host"], "user_id", weight="hits")
    return daily_df.withColumnsRenamed(traffic.DAILY_METRIC_NAMES)


def _get_watermark_table(spark: SparkSession, target_dir: str) -> Table:
    return Table(
        spark,
        get_stream_dir(target_dir, tables.HOST_CLOSED_DAYS.name),
        tables.WATERMARKS,
    )


def _get_first_open_day(watermarks: Table, batch_id: int) -> Column:
    """Return the earliest day that was still open after the given batch."""
    epoch_day = (
        watermarks.read([batch_id]).first().first_open
        if batch_id >= 0
        else _MIN_EPOCH_DAY
    )
    return F.date_from_unix_date(F.lit(epoch_day))
