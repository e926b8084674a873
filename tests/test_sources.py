"""Tests for raw sources, stored tables and scratch space."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    list_data_files,
    make_df,
    collect_sorted_rows,
)
from varve.errors import (
    ConstraintViolationError,
    LoadError,
    MissingPeriod,
    SchemaMismatchError,
)
from varve.sources.files import Location
from varve.sources.raw import read_source, stream_source
from varve.sources.table import Table, TableSpec
from varve.sources.workspace import Scratch, materialize, get_shared_dir

SCHEMA = "id string, tier string, year int"
YEARLY_SPEC = TableSpec(
    "yearly", SCHEMA, "year", key=("id", "year"), labels={"tier": ("low", "high")}
)
BUCKET_EXPR = "cast(pmod(xxhash64(id), 4) as int)"
BUCKETED_SPEC = TableSpec(
    "bucketed", SCHEMA, "bucket", BUCKET_EXPR, ("id",), null_keys=True
)
EXISTING_ROWS = [("a", "low", 1), ("a", "low", 2), ("b", "high", 2)]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def table(spark, target_dir, rows):
    table = Table(spark, target_dir, YEARLY_SPEC)
    assert table.replace(rows(*EXISTING_ROWS)) == [1, 2]
    return table


@pytest.mark.parametrize("read", [read_source, stream_source])
@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("device_id bigint", "browser_type is missing"),
        (
            "device_id string, browser_type string",
            "device_id is string, expected bigint",
        ),
    ],
)
def test_rejects_source_with_mismatched_schema(
    spark, tmp_path, read, columns, complaint
):
    pq.write_table(make_arrow_table(columns, []), tmp_path / "devices.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        read(spark, str(tmp_path), "devices")


@pytest.mark.parametrize("read", [read_source, stream_source])
def test_detects_missing_column_in_one_of_many_files(spark, tmp_path, read):
    devices_dir = tmp_path / "raw 100%" / "devices.parquet"
    devices_dir.mkdir(parents=True)
    devices = make_arrow_table("device_id bigint, browser_type string", [(1, None)])
    for name in ("a", "b", "d"):
        pq.write_table(devices, devices_dir / f"{name}.parquet")
    read(spark, str(devices_dir.parent), "devices")
    pq.write_table(devices.select(["device_id"]), devices_dir / "c.parquet")
    with pytest.raises(SchemaMismatchError, match="c.parquet: browser_type is missing"):
        read(spark, str(devices_dir.parent), "devices")


def test_missing_source_raises_load_error(spark, tmp_path):
    with pytest.raises(LoadError, match="cannot read games"):
        read_source(spark, str(tmp_path), "games")


def test_reads_source_columns_by_name_and_ignores_extra_columns(spark, tmp_path):
    devices = make_arrow_table(
        "os string, browser_type string, device_id bigint", [("x", "A", 1)]
    )
    pq.write_table(devices, tmp_path / "devices.parquet")
    assert collect_sorted_rows(read_source(spark, str(tmp_path), "devices")) == [
        (1, "A")
    ]


def test_new_table_is_empty_with_declared_schema(spark, target_dir):
    empty_df = Table(spark, target_dir, YEARLY_SPEC).read()
    assert empty_df.dtypes == [("id", "string"), ("tier", "string"), ("year", "int")]
    assert empty_df.isEmpty()


def test_table_is_stored_as_plain_partitioned_parquet(spark, table):
    assert collect_sorted_rows(spark.read.parquet(table.folder.path)) == EXISTING_ROWS
    assert all("year=2" in path for path in table.read([2]).inputFiles())


def test_overwriting_partition_from_itself_preserves_other_partitions(table):
    files_before = list_data_files(table.partition_path(1))
    table.replace(table.read([2]).filter("id = 'b'"), [2])
    assert collect_sorted_rows(table.read()) == [("a", "low", 1), ("b", "high", 2)]
    assert list_data_files(table.partition_path(1)) == files_before


def test_partition_with_no_rows_is_committed_as_empty(spark, table, rows):
    table.replace(rows(), [2, 3])
    assert table.partitions() == [1, 2, 3]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(table.folder.path))
        == EXISTING_ROWS[:1]
    )


@pytest.mark.parametrize(
    ("bad_row", "complaint"),
    [
        (("c", "high", 2), 'repeated key at {"year":2,"id":"c"}'),
        ((None, "low", 2), "null key"),
        (("d", "low", None), "null key"),
        (("d", "middling", 2), "bad tier"),
        (("d", None, 2), "bad tier"),
        (("d", "low", 1), "foreign partition"),
    ],
)
def test_constraint_violation_leaves_table_unchanged(table, rows, bad_row, complaint):
    files_before = list_data_files(table.folder.path)
    with pytest.raises(ConstraintViolationError, match=complaint):
        table.replace(rows(("c", "low", 2), ("c", "low", 3), bad_row), [2, 3])
    assert table.partitions() == [1, 2]
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS
    assert files_before <= list_data_files(table.folder.path)


def test_replace_rejects_mismatched_column_types(table):
    with pytest.raises(SchemaMismatchError):
        table.replace(table.read().selectExpr("1 as id", "tier", "year"))


def test_partially_written_partition_is_never_read(table, rows):
    rows(("half", "low", 3)).drop("year").write.parquet(table.partition_path(3))
    assert table.replace(rows(("c", "low", 4))) == [4]
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS, ("c", "low", 4)]
    with pytest.raises(MissingPeriod):
        table.read([3])
    table.replace(rows(("whole", "low", 3)), [3])
    assert collect_sorted_rows(table.read([3])) == [("whole", "low", 3)]


@pytest.mark.parametrize(
    "step", ["marking", "staging", "removing", "swapping", "committing"]
)
def test_upsert_failure_at_any_step_preserves_existing_data_until_retry(
    spark, table, rows, target_dir, tmp_path, monkeypatch, step
):
    updates = [("a", "high", 1), ("c", "low", 2), ("d", "low", 3)]
    original_write = Table._write

    def raise_os_error(*_):
        raise OSError("stopped")

    def simulate_failed_write(table, df):
        if step != "staging":
            original_write(table, df.filter("year != 2"))
        if step == "removing":
            Path(table.partition_path(2)).rename(tmp_path / "staged")
        raise_os_error()

    faults = {
        "marking": (Location, "create", raise_os_error),
        "committing": (Location, "rename", raise_os_error),
    }
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(*faults.get(step, (Table, "_write", simulate_failed_write)))
        table.upsert(rows(*updates))

    reopened_table = Table(spark, target_dir, YEARLY_SPEC)
    assert (
        reopened_table.partitions() == [1, 2]
        and collect_sorted_rows(reopened_table.read()) == EXISTING_ROWS
    )
    reopened_table.upsert(rows(*updates))
    expected = sorted([*EXISTING_ROWS[1:], *updates])
    assert (
        collect_sorted_rows(reopened_table.read())
        == collect_sorted_rows(spark.read.parquet(table.folder.path))
        == expected
    )


def test_committed_write_removes_backup_files(table, rows):
    table.upsert(rows(("c", "low", 2)))
    assert not list_data_files(f"{table.folder.path}/_undo")


def test_externally_removed_partition_raises_until_replaced(table, rows, tmp_path):
    Path(table.partition_path(2)).rename(tmp_path / "staged")
    with pytest.raises(MissingPeriod, match="is gone"):
        table.upsert(rows(("c", "low", 2)))
    table.replace(rows(*EXISTING_ROWS[1:]), [2])
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


def test_rejects_existing_directory_without_matching_table_definition(
    spark, table, target_dir
):
    with pytest.raises(SchemaMismatchError, match="differs"):
        Table(spark, target_dir, replace(YEARLY_SPEC, key=("year",)))
    Path(target_dir, "notes").mkdir()
    Path(target_dir, "notes", "keep.txt").touch()
    with pytest.raises(SchemaMismatchError, match="no table definition"):
        Table(spark, target_dir, replace(YEARLY_SPEC, name="notes"))


def test_upsert_matches_null_keys_and_rewrites_only_affected_buckets(
    spark, target_dir, rows
):
    table = Table(spark, target_dir, BUCKETED_SPEC)
    unchanged_rows = [(f"id{i:02}", "low", 1) for i in range(20)]
    table.upsert(rows((None, "low", 1), *unchanged_rows))
    files_before = list_data_files(table.folder.path)

    for _ in range(2):
        table.upsert(rows((None, "high", 2), ("new", None, 2)))
        assert collect_sorted_rows(table.read()) == [
            (None, "high", 2),
            *unchanged_rows,
            ("new", None, 2),
        ]
    assert (
        len({file.parent for file in files_before & list_data_files(table.folder.path)})
        >= 2
    )

    with pytest.raises(ConstraintViolationError):
        table.upsert(rows(("new", "low", 3), ("new", "high", 3)))
    assert collect_sorted_rows(table.read()) == [
        (None, "high", 2),
        *unchanged_rows,
        ("new", None, 2),
    ]


def test_intermediate_results_are_materialized_in_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    assert all(shared_dir in path for path in materialized_df.inputFiles())
    files_before = list_data_files(shared_dir)
    with Scratch(spark) as scratch:
        assert scratch.materialize(materialized_df).count() == 3
        assert list_data_files(shared_dir) > files_before
    assert list_data_files(shared_dir) == files_before


def test_cluster_without_shared_dir_raises_load_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LoadError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
