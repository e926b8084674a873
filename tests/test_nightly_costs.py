"""Test that a nightly run scans its input batch once and recounts only changed snapshots."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    list_data_files,
    make_web_event,
    jan,
    collect_sorted_rows,
    make_source_df,
    write_sources,
)
from varve.jobs import nightly
from varve.plans import tables
from varve.queries import activity
from varve.sources.table import Table

WEB_EVENTS = [
    make_web_event(1, "a", jan(2)),
    make_web_event(1, "a", jan(2)),
    make_web_event(None, None, jan(1)),
    {"user_id": 2},
]


@pytest.fixture
def filed(spark, target_dir):
    return Table(spark, target_dir, tables.WEB_EVENTS_DELIVERED)


@pytest.mark.parametrize("visits", [WEB_EVENTS, []], ids=["odd", "empty"])
def test_batch_is_scanned_once_and_staged_by_checksum(spark, filed, visits):
    rows_read = spark.sparkContext.accumulator(0)
    count_read_udf = F.udf(lambda _: rows_read.add(1) is None, "boolean")
    batch_df = make_source_df(spark, "web_events", visits)
    checksum = nightly._stage_batch(batch_df.filter(count_read_udf("host")), filed)
    assert rows_read.value == len(visits)

    columns = filed.schema.names[:-1]
    hashes = (
        filed.read().select(F.xxhash64(*columns, *map(F.isnull, columns))).collect()
    )
    assert (
        filed.partitions()
        == [checksum]
        == [sum(value for (value,) in hashes) % (1 << 62)]
    )
    assert collect_sorted_rows(
        filed.read().select(batch_df.columns)
    ) == collect_sorted_rows(batch_df)

    files_before = list_data_files(filed.folder.path)
    assert nightly._stage_batch(batch_df.repartition(3), filed) == checksum
    assert list_data_files(filed.folder.path) == files_before


def test_retry_after_interruption_stages_full_batch_exactly_once(
    spark, filed, monkeypatch
):
    def fail_commit(_):
        raise InterruptedError

    batch_df = make_source_df(spark, "web_events", WEB_EVENTS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filed._finished, "add", fail_commit)
        nightly._stage_batch(batch_df, filed)
    assert not filed.partitions()
    nightly._stage_batch(batch_df, filed)
    assert collect_sorted_rows(
        filed.read().select(batch_df.columns)
    ) == collect_sorted_rows(batch_df)


def test_subsequent_runs_recount_only_rewritten_snapshots(spark, tmp_path, monkeypatch):
    # The late event has an unknown device, so it changes only one of the two date list tables.
    events = [
        make_web_event(1, "a", jan(1)),
        make_web_event(2, "a", jan(3), device=9, days_late=3),
        *WEB_EVENTS,
    ]
    source_dir = write_sources(tmp_path / "raw", web_events=events, devices=[(1, "A")])
    days_read = []
    original_materialize = activity.materialize

    def spy_materialize(df):
        partition_dirs = {Path(file).parent.name for file in df.inputFiles()}
        days_read.append(
            sorted(
                int(name[-2:]) for name in partition_dirs if name.startswith("date=")
            )
        )
        return original_materialize(df)

    monkeypatch.setattr(activity, "materialize", spy_materialize)
    report_df = activity.activity_nightly_run(
        spark, source_dir, stored=jan(3), last=jan(4)
    )
    assert days_read == [[1, 2, 3, 4], [3, 4]]
    assert collect_sorted_rows(report_df) == [
        (1, jan(1), 1, 1, 1, 1, 1, 1),
        (1, jan(2), 1, 2, 1, 2, 2, 1),
        (1, jan(3), 1, 2, 1, 2, 0, 0),
        (1, jan(4), 1, 2, 1, 2, 0, 0),
        (2, jan(1), 1, 1, 1, 1, 1, 1),
        (2, jan(2), 1, 2, 1, 2, 2, 1),
        (2, jan(3), 1, 2, 2, 3, 1, 1),
        (2, jan(4), 1, 2, 2, 3, 0, 0),
    ]
