"""Helpers for running NumPy code in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.sources.files import Location
from varve.sources.workspace import new_scratch_path

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, pa.Array | np.ndarray | list]

LIBRARY_ARCHIVE = "varve-workers.zip"
# Intermediate arrays are much larger than the input text and are fastest if they fit in CPU cache.
SLICE_BYTES = 1 << 19
MAX_BUFFERED_BATCHES = 256


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the session's Python workers, wherever it was loaded from."""
    sc = spark.sparkContext
    if any(name.endswith(LIBRARY_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Loaded from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    archive_location = Location(spark, new_scratch_path(spark)) / LIBRARY_ARCHIVE
    archive_location.create(buffer.getvalue())
    sc.addPyFile(archive_location.path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of column name to array or list."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Coalesce small batches, since each transfer to the JVM has a fixed overhead.
        buffer, buffered_bytes = [], 0
        for columns in func(batches):
            buffer.append(pa.RecordBatch.from_pydict(columns, arrow_schema))
            buffered_bytes += buffer[-1].get_total_buffer_size()
            if buffered_bytes >= SLICE_BYTES or len(buffer) == MAX_BUFFERED_BATCHES:
                yield buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return df.mapInArrow(process_partition, spark_schema)


def to_utf8_bytes(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name), F.lit("")).cast("binary")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, binary ``text`` and a ``variant`` hash to disambiguate duplicate ids."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(to_utf8_bytes("text")).alias("variant"),
        to_utf8_bytes("text").alias("text"),
    )


def iter_text_slices(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield batch slices with about ``slice_bytes`` of ``text`` each, along with their texts."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        for start, end in iter_slice_bounds(texts, slice_bytes):
            yield batch.slice(start, end - start), texts[start:end]


def iter_slice_bounds(
    texts: Sequence[bytes], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for slices that exceed ``slice_bytes`` by at most their last text."""
    start = total_bytes = 0
    for end, text in enumerate(texts, 1):
        total_bytes += len(text)
        if total_bytes >= slice_bytes or end == len(texts):
            yield start, end
            start, total_bytes = end, 0


def iter_sorted_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. Rows must be sorted by the non-null integer ``keys``."""
    buffer: list[pa.RecordBatch] = []
    current_key = None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            key = key_values[start].tolist()
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)
