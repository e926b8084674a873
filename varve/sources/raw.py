"""Readers for the raw source tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.errors import LoadError, SchemaMismatchError
from varve.sources.files import Location

FOOTERS_PER_TASK = 500

SOURCE_SCHEMAS = {
    "web_events": """
        user_id decimal(38,0), device_id bigint, host string,
        event_time timestamp_ntz, received_at timestamp_ntz
    """,
    "devices": "device_id bigint, browser_type string",
    "actor_films": """
        actorid string, actor string, film string, filmid string,
        year int, votes int, rating float, received_at timestamp_ntz
    """,
    "player_seasons": """
        player_name string, height string, college string, country string,
        draft_year string, draft_round string, draft_number string,
        season int, gp float, pts float, reb float, ast float
    """,
    "game_details": """
        game_id bigint, team_id bigint, team_abbreviation string, team_city string,
        player_id bigint, player_name string, nickname string,
        start_position string, comment string, min string,
        fgm float, fga float, fg_pct float, fg3m float, fg3a float, fg3_pct float,
        ftm float, fta float, ft_pct float, oreb float, dreb float, reb float,
        ast float, stl float, blk float, turnovers float, pf float, pts float, plus_minus float,
        received_at timestamp_ntz
    """,
    "games": "game_id bigint, game_date date, season int",
}


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``table`` with its declared schema, ignoring extra columns in the files.

    Raises ``SchemaMismatchError`` if a declared column is missing or has a different type in any
    file, since Spark would otherwise read a missing column as nulls.
    """
    path = _source_path(source_dir, table)
    return spark.read.schema(_get_validated_schema(spark, path, table)).parquet(path)


def stream_source(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream ``table``, oldest files first, with the same schema validation as ``read_source``."""
    path = _source_path(source_dir, table)
    reader = spark.readStream.schema(_get_validated_schema(spark, path, table))
    if Location(spark, path).is_file():
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = _source_path(source_dir, f"{{{table}}}")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def validate_file_schemas(
    spark: SparkSession, files: Sequence[str], schema: StructType
) -> None:
    """Raise ``SchemaMismatchError`` unless the Parquet file at each URI has the declared columns."""
    for file in map(
        unquote, _pick_file_per_schema(spark, files) if len(files) > 1 else files
    ):
        actual_types = _column_types(spark.read.parquet(file).schema)
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
            for name, expected_type in _column_types(schema).items()
            if actual_types.get(name) != expected_type
            and f"/{name}=" not in file.lower()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{file}: " + "; ".join(mismatches))


def _pick_file_per_schema(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Return one file per distinct schema. Executors read only the Parquet footers."""

    def read_file_schema(file: str) -> str:
        try:
            fs, path = FileSystem.from_uri(file)
            return str(pq.read_schema(path, filesystem=fs).remove_metadata())
        except (OSError, pa.ArrowException):
            # If PyArrow cannot open the file, group it by URI so Spark validates it individually.
            return file

    def add_schema_column(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = pa.array(
                map(read_file_schema, batch["file"].to_pylist()), pa.string()
            )
            yield batch.append_column("layout", schemas)

    sample_files = (
        spark.createDataFrame(pa.table({"file": files}))
        .repartition(1 + len(files) // FOOTERS_PER_TASK, "file")
        .mapInArrow(add_schema_column, "file string, layout string")
        .groupBy("layout")
        .agg(F.min("file"))
    )
    return sorted(file for _, file in sample_files.collect())


def _source_path(source_dir: str, table: str) -> str:
    return f"{source_dir}/{table}.parquet"


def _get_validated_schema(spark: SparkSession, path: str, table: str) -> StructType:
    schema = StructType.fromDDL(SOURCE_SCHEMAS[table])
    try:
        files = spark.read.schema(schema).parquet(path).inputFiles()
    except AnalysisException as error:
        raise LoadError(f"cannot read {table}: {error.getMessage()}") from error
    if not files:
        raise LoadError(f"cannot read {table}: {path} holds no file")
    validate_file_schemas(spark, files, schema)
    return schema


def _column_types(schema: StructType) -> dict[str, str]:
    # All sources use UTC, so timestamp and timestamp_ntz hold the same values.
    return {
        field.name.lower(): field.dataType.simpleString().removesuffix("_ntz")
        for field in schema
    }
