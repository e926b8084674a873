"""Test that streams match batch results across micro-batch boundaries, restarts and replays."""

import os
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, collect_sorted_rows, run_sql
from varve.errors import SchemaMismatchError
from varve.jobs.host_activity import HostActivityLoader
from varve.plans import tables
from varve.plans.traffic_sql import HOST_HITS
from varve.queries import streams, streams_sql
from varve.sources.ledger import Ledger
from varve.sources.raw import read_source, stream_source
from varve.sources.table import Table
from varve.streaming import traffic
from varve.streaming.actors import start_actor_states
from varve.streaming.box_scores import start_first_lines

ONE_DAY = timedelta(days=1)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, target_dir):
    """Return a function that streams an empty file and three source chunks, one per micro-batch.

    The stream stops before the last chunk and its latest checkpoint commit is deleted, so on
    restart it first replays a batch that it has already applied.
    """

    def run_stream(source_name: str, start_query, order_by: str | None = None) -> None:
        source = pq.read_table(f"{awkward_dir}/{source_name}.parquet")
        source = source.sort_by(order_by) if order_by else source
        chunk_size = len(source) // 3
        chunks = [
            source[:0],
            source[:chunk_size],
            source[chunk_size : 2 * chunk_size],
            source[2 * chunk_size :],
        ]
        input_dir = tmp_path / f"{source_name}.parquet"
        input_dir.mkdir()

        def process_chunks(indices) -> list[int]:
            for index in indices:
                pq.write_table(chunks[index], input_dir / f"{index}.parquet")
                os.utime(input_dir / f"{index}.parquet", (1e9 + index, 1e9 + index))
            stream_df = stream_source(
                spark, str(tmp_path), source_name, files_per_batch=1
            )
            query = start_query(stream_df, target_dir=target_dir)
            query.awaitTermination()
            return [progress.batchId for progress in query.recentProgress]

        last_batch_id = process_chunks([0, 1, 2])[-1]
        for commit_file in Path(target_dir).glob(
            f"streams/*/checkpoint/commits/*{last_batch_id}*"
        ):
            commit_file.unlink()
        assert process_chunks([3])[0] == last_batch_id

    return run_stream


def test_browser_lists(spark, feed, awkward_dir, target_dir):
    devices_df = read_source(spark, awkward_dir, "devices")
    feed("web_events", partial(traffic.start_browser_lists, devices=devices_df))
    stored_df = Ledger(spark, target_dir, tables.USER_DEVICES_CURRENT).read()
    assert_matches_sql(stored_df, streams_sql.BROWSER_LISTS, awkward_dir)


def test_host_masks(spark, feed, awkward_dir, target_dir):
    feed("web_events", traffic.start_host_masks)
    stored_df = Ledger(spark, target_dir, tables.HOST_USER_MASKS).read()
    assert_matches_sql(stored_df, streams_sql.HOST_USER_MASKS, awkward_dir)


def test_host_arrays(spark, feed, awkward_dir, target_dir):
    feed("web_events", traffic.start_host_arrays)
    stored_df = Ledger(spark, target_dir, tables.HOST_ACTIVITY_STREAMED).read()
    assert_matches_sql(stored_df, streams_sql.MONTHLY_ARRAYS, awkward_dir)
    with pytest.raises(SchemaMismatchError):
        HostActivityLoader(read_source(spark, awkward_dir, "web_events"), target_dir)


def test_host_metrics_and_quarantined_events(spark, feed, awkward_dir, target_dir):
    feed("web_events", partial(traffic.start_host_metrics, lateness=ONE_DAY))
    stored_df = Ledger(spark, target_dir, tables.HOST_DAILY_METRICS).read()
    assert_matches_sql(stored_df, streams_sql.TIMELY_DAILY_METRICS, awkward_dir)
    quarantined_df = (
        Table(spark, target_dir, tables.WEB_EVENTS_MISTIMED).read().drop("batch")
    )
    assert_matches_sql(quarantined_df, streams_sql.MISTIMED_HITS, awkward_dir)


def test_closed_days_count_all_on_time_events_from_ordered_input(
    spark, feed, awkward_dir, target_dir
):
    feed(
        "web_events",
        partial(traffic.start_closed_days, lateness=ONE_DAY),
        "received_at",
    )
    stored_df = Ledger(spark, target_dir, tables.HOST_CLOSED_DAYS).read()
    assert_matches_sql(stored_df, streams_sql.CLOSED_DAILY_METRICS, awkward_dir)


def test_closed_days_account_for_all_events_from_overlapping_files(
    spark, feed, awkward_dir, target_dir
):
    feed("web_events", partial(traffic.start_closed_days, lateness=ONE_DAY))
    closed_day_rows = (
        Ledger(spark, target_dir, tables.HOST_CLOSED_DAYS).read().collect()
    )
    open_day_rows = traffic.get_open_day_metrics(spark, target_dir).collect()
    quarantined_rows = (
        Table(spark, target_dir, tables.WEB_EVENTS_UNCOUNTED).read().collect()
    )
    assert {row.reason for row in quarantined_rows} == {"mistimed", "day closed"}
    assert max(row.day for row in closed_day_rows) < min(
        row.day for row in open_day_rows
    )
    hit_count = sum(row.daily_hits for row in (*closed_day_rows, *open_day_rows))
    assert hit_count + len(quarantined_rows) == len(
        run_sql(f"FROM {HOST_HITS}", awkward_dir)
    )


def test_stream_fails_on_file_with_missing_column(
    spark, awkward_dir, tmp_path, target_dir
):
    events = pq.read_table(f"{awkward_dir}/web_events.parquet")
    input_dir = tmp_path / "web_events.parquet"
    input_dir.mkdir()
    pq.write_table(events, input_dir / "whole.parquet")
    stream_df = stream_source(spark, str(tmp_path), "web_events")
    pq.write_table(events.drop_columns("user_id"), input_dir / "drifted.parquet")
    with pytest.raises(
        StreamingQueryException, match="drifted.parquet: user_id is missing"
    ):
        traffic.start_host_masks(stream_df, target_dir).awaitTermination()
    assert Ledger(spark, target_dir, tables.HOST_USER_MASKS).version() == 0


def test_actor_states(spark, feed, awkward_dir, target_dir):
    feed("actor_films", partial(start_actor_states, as_of=2021))
    stored_df = Ledger(spark, target_dir, tables.ACTOR_STATES).read()
    assert_matches_sql(stored_df, streams_sql.ACTOR_STATES, awkward_dir)


def assert_one_source_row_per_key(df, source_dir):
    keys_sql = "SELECT DISTINCT game_id, team_id, player_id FROM game_details"
    assert_matches_sql(
        df.select("game_id", "team_id", "player_id"), keys_sql, source_dir
    )
    source_rows = run_sql(
        "SELECT * EXCLUDE (received_at) FROM game_details", source_dir
    )
    assert set(collect_sorted_rows(df)) <= set(collect_sorted_rows(source_rows))


def test_deduplicates_game_details_across_batches(spark, feed, awkward_dir, target_dir):
    feed("game_details", start_first_lines)
    stored_df = Ledger(spark, target_dir, tables.GAME_DETAILS_FIRST).read()
    assert_one_source_row_per_key(stored_df.drop("received_at"), awkward_dir)


def test_deduplicates_game_details_within_single_file(spark, source_dir):
    assert_one_source_row_per_key(
        streams.stream_game_details_dedupe(spark, source_dir), source_dir
    )
