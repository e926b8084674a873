"""Merge-on-read tables for frequent small writes, whose cost scales with batch, not table, size.

Each batch is written atomically as a new partition, called a *layer*, and readers merge the layers
into one row per key. The first layer, usually a bulk load, is never compacted. After that, every
eighth layer compacts the previous seven, every 64th the previous 63, and so on. After ``n`` batches
a row has been rewritten about log n times, and a read opens only a few layers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.errors import InvalidPeriod
from varve.functions.keys import null_safe_join_condition
from varve.functions.periods import is_in_periods
from varve.sources.table import Table, TableSpec

LAYER = "layer"
LAYERS_PER_COMPACTION = 8
# Maximum number of distinct values per key column that a lookup pushes down to the scan.
MAX_IN_FILTER_VALUES = 1000

MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LedgerSpec(TableSpec):
    """A table definition with a merge function, ``fold``, that combines any number of layers.

    The function's input includes the ``layer`` column, and it may be reapplied to its own output.
    Without a merge function, the table is append-only.
    """

    partition: str = LAYER
    fold: MergeFunction | None = None


def keep_latest_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that keeps all of a key's rows from the latest layer with that key."""

    def merge(df: DataFrame) -> DataFrame:
        layer_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(LAYER)))
        return df.withColumn("_age", layer_rank).filter(F.col("_age") == 1)

    return merge


class Ledger:
    """A merge-on-read table in ``target_dir``, created empty if it does not exist."""

    def __init__(self, spark: SparkSession, target_dir: str, spec: LedgerSpec) -> None:
        self.spec = spec
        layered_spec = replace(spec, columns=f"{spec.columns}, {LAYER} int")
        self.layers = Table(spark, target_dir, layered_spec)
        self._columns = self.layers.schema.names[:-1]

    def version(self) -> int:
        """Return the number of committed batches."""
        return max(self.layers.partitions(), default=0)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch with at most one row per key.

        Streaming callers pass ``batch_id`` so that replaying the last batch is a no-op. Raises
        ``InvalidPeriod`` if the stream's checkpoint does not match the table version.
        """
        new_version = self.version() + 1
        if batch_id == new_version - 2:
            return
        if batch_id not in (None, new_version - 1):
            raise InvalidPeriod(
                f"{self.spec.name} expects batch {new_version - 1}, not {batch_id}"
            )
        df = df.select(*self._columns, F.lit(new_version).alias(LAYER))
        to_compact = set(_get_live_layers(new_version - 1)) - set(
            _get_live_layers(new_version)
        )
        if to_compact:
            df = self._folded(df.unionByName(self.layers.read(to_compact)))
        self.layers.replace(df.withColumn(LAYER, F.lit(new_version)), [new_version])

    def read(self) -> DataFrame:
        """Return the current rows, merged across live layers."""
        return self._current(lambda df: df)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, whose columns are a subset of the table's key.

        Files are sorted by key, so a lookup of a few keys skips most Parquet pages.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            for column in keys.columns:
                df = df.filter(_build_pushdown_filter(keys, column))
            condition = null_safe_join_condition("stored", "wanted", keys.columns)
            return df.alias("stored").join(
                keys.distinct().alias("wanted"), condition, "left_semi"
            )

        return self._current(filter_by_keys) if self.version() else self.read()

    def superseded(self) -> list[str]:
        """Return the paths of layers superseded by compaction. A retention job may delete them."""
        obsolete_layers = set(self.layers.partitions()) - set(
            _get_live_layers(self.version())
        )
        return [self.layers.partition_path(layer) for layer in sorted(obsolete_layers)]

    def _current(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        live_layers = _get_live_layers(self.version())
        df = filter_fn(self.layers.read(live_layers))
        return self._folded(df) if len(live_layers) > 1 else df.drop(LAYER)

    def _folded(self, df: DataFrame) -> DataFrame:
        return (self.spec.fold(df) if self.spec.fold else df).select(self._columns)


def _get_live_layers(version: int) -> Sequence[int]:
    """Return the layers that together cover each of the first ``version`` batches exactly once."""
    layers, span = [], 1
    while version > 1:
        while (version - 1) % (span * LAYERS_PER_COMPACTION) == 0:
            span *= LAYERS_PER_COMPACTION
        layers.append(version)
        version -= span
    return [*layers, 1] if version else []


def _build_pushdown_filter(keys: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that matches at least the values of ``column`` in ``keys``."""
    values = [
        row[0] for row in keys.select(column).distinct().take(MAX_IN_FILTER_VALUES + 1)
    ]
    if len(values) > MAX_IN_FILTER_VALUES or None in values:
        return F.lit(True)
    is_string = dict(keys.dtypes)[column] == "string"
    return F.col(column).isin(values) if is_string else is_in_periods(column, values)
