"""Helpers for starting streaming queries that checkpoint alongside their target tables."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from varve.sources.raw import validate_file_schemas

_SOURCE_FILE_COLUMN = "_source_file"


def get_stream_dir(target_dir: str, stream_name: str) -> str:
    """Return the directory for a stream's checkpoint and journal, valid only with its table."""
    return f"{target_dir}/streams/{stream_name}"


def start_foreach_batch(
    stream_df: DataFrame,
    target_dir: str,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` for each micro-batch.

    An incomplete batch is replayed on restart. If a source file is missing one of the stream's
    columns, the query fails before processing that batch.
    """

    def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        files = [
            file
            for (file,) in batch_df.select(_SOURCE_FILE_COLUMN)
            .dropna()
            .distinct()
            .collect()
        ]
        validate_file_schemas(batch_df.sparkSession, files, stream_df.schema)
        process_batch(batch_df.drop(_SOURCE_FILE_COLUMN), batch_id)

    try:
        with_source_df = stream_df.withColumn(
            _SOURCE_FILE_COLUMN, F.col("_metadata.file_path")
        )
    except AnalysisException:
        with_source_df = stream_df.withColumn(
            _SOURCE_FILE_COLUMN, F.lit(None).cast("string")
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = f"{get_stream_dir(target_dir, stream_name)}/checkpoint"
    writer = with_source_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).trigger(**trigger)
    return writer.foreachBatch(validate_and_process).start()
