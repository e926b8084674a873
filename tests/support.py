"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from varve.session import build_session
from varve.sources.raw import SOURCE_SCHEMAS


def start_test_session(checkpoint_dir: Path) -> SparkSession:
    """Start a small local session in a time zone far from UTC, since no result may depend on it."""
    return build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
            ),
            "spark.log.level": "FATAL",
        },
    )


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the samples in {scale}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def jan(day: int) -> date:
    return date(2023, 1, day)


def feb(day: int) -> date:
    return date(2023, 2, day)


def make_web_event(
    user_id: int | None,
    host: str | None,
    day: date,
    device: int = 1,
    days_late: int = 0,
):
    """Build a ``web_events`` row with an event time of noon on ``day``."""
    event_time = datetime.combine(day, time(12))
    return user_id, device, host, event_time, event_time + timedelta(days=days_late)


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_source_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return make_df(spark, SOURCE_SCHEMAS[table_name], rows)


def write_sources(source_dir: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all source tables to ``source_dir``. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with the source tables as views."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first. Structs are also converted to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = []
    for column in table.columns:
        values = column.to_pylist()
        if pa.types.is_map(column.type):
            values = [sorted(entries) for entries in values]
        columns.append(
            map(_normalize_value, values) if pa.types.is_nested(column.type) else values
        )
    return sorted(zip(*columns), key=_nulls_first_key)


def assert_matches_sql(result_df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, within float tolerance."""
    expected = run_sql(sql, source_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = collect_sorted_rows(result_df)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(directory: str) -> set[Path]:
    """Recursively list the Parquet files in ``directory``. Every write generates new file names."""
    return set(Path(directory).rglob("*.parquet"))


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _nulls_first_key(value):
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_nulls_first_key, value))
    return (0,) if value is None else (1, value)


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return actual == wanted
