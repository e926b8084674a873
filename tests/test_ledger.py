"""Test that merge-on-read tables match an upsert, at a cost proportional to the changes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    list_data_files,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)
from varve.errors import ConstraintViolationError, InvalidPeriod
from varve.sources.files import PeriodLog
from varve.sources.ledger import Ledger, LedgerSpec, keep_latest_by_key

SCHEMA = "id bigint, value int"
LATEST_SPEC = LedgerSpec("latest", SCHEMA, key=("id",), fold=keep_latest_by_key("id"))


@pytest.fixture
def ledger(spark, target_dir):
    return Ledger(spark, target_dir, LATEST_SPEC)


def count_parquet_rows(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_small_batches_on_large_table_have_low_write_amplification(
    spark, ledger, target_dir, tmp_path
):
    ledger.append(spark.range(100_000).withColumn("value", F.lit(0)))
    initial_files = list_data_files(target_dir)
    expected = {}
    for batch_id in range(1, 21):
        changes = [(key, batch_id) for key in (7, batch_id * 1000, -batch_id)]
        ledger.append(make_df(spark, SCHEMA, changes), batch_id)
        expected.update(changes)
    assert count_parquet_rows(list_data_files(target_dir) - initial_files) <= 2 * 20 * 3

    for index, folder in enumerate(ledger.superseded()):
        Path(folder).rename(tmp_path / f"retired{index}")
    assert len({Path(file).parent for file in ledger.read().inputFiles()}) == 7
    assert ledger.read().count() == 100_020
    assert dict(collect_sorted_rows(ledger.read().filter("value > 0"))) == expected

    matched_df = ledger.look_up(make_df(spark, "id bigint", [(7,), (8,), (8,)]))
    assert collect_sorted_rows(matched_df) == [(7, 20), (8, 0)]
    assert "PushedFilters: [In(id," in get_physical_plan(matched_df)


def test_append_skips_replayed_batch_and_rejects_out_of_order_batch(
    spark, ledger, target_dir
):
    batch_df = make_df(spark, SCHEMA, [(1, 1)])
    for batch_id in (0, 1):
        ledger.append(batch_df, batch_id)
    files_before = list_data_files(target_dir)
    ledger.append(batch_df, batch_id=1)
    for batch_id in (0, 3):
        with pytest.raises(InvalidPeriod):
            ledger.append(batch_df, batch_id)
    assert list_data_files(target_dir) == files_before


def test_failed_append_leaves_rows_unchanged(spark, ledger, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    ledger.append(make_df(spark, SCHEMA, [(1, 1)]))
    with pytest.raises(ConstraintViolationError):
        ledger.append(make_df(spark, SCHEMA, [(2, 1), (2, 2)]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PeriodLog, "add", fail_commit)
        ledger.append(make_df(spark, SCHEMA, [(1, 2), (3, 2)]))
    assert collect_sorted_rows(ledger.read()) == [(1, 1)]

    ledger.append(make_df(spark, SCHEMA, [(1, 3)]))
    assert collect_sorted_rows(ledger.read()) == [(1, 3)]
