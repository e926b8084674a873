"""Partitioned Parquet tables with a declared schema, key and allowed label values.

Rows are replaced with a single dynamic partition overwrite. Spark stages the new files and swaps in
whole partition directories only after all tasks succeed, so a job can read the partition it
overwrites. A partition is committed once it is logged after that swap; readers see only committed
partitions.

The swap runs one partition at a time and can be interrupted. A write that replaces committed
partitions therefore backs them up first and creates a marker file. While the marker exists, readers
use the backup, and a single rename of the marker commits the whole write atomically. After an
interrupted write, the next writer restores the backup. This requires atomic file renames and a
single writer per table.
"""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.errors import (
    ConstraintViolationError,
    MethodConflictError,
    MissingPeriod,
    SchemaMismatchError,
)
from varve.functions.keys import all_not_null, null_safe_join_condition
from varve.functions.periods import Period, is_in_periods, parse_period
from varve.sources.files import Location, PeriodLog
from varve.sources.workspace import Scratch, splitting_files

_DEFINITION_FILE = "_table.json"
_REJECTED_ROW_PREFIX = "refused row: "
# Maximum number of entity keys (about 50 bytes each) to broadcast when applying a correction.
MOST_BROADCAST_KEYS = 2_000_000
# Keep splits small: each task sorts the rows it rewrites, which take many times their on-disk size.
REWRITE_SPLIT_BYTES = 32 << 20
# Optional input column that must be equal for all rows with the same key. Input partitioned by
# this column and a subset of the key is validated without another shuffle.
SHARD_COLUMN = "_share"
# Optional input column holding the row number within each key, computed before each row was
# exploded into distinct partitions. This avoids sorting the much larger exploded data by key.
COPY_COLUMN = "_copy"


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table.

    Attributes:
        name: the table's directory name under the target directory.
        columns: the schema, as DDL.
        partition: the integer or date partition column. Partitions can be read and replaced
            independently.
        derive: SQL expression that computes ``partition`` when it is not one of ``columns``.
        key: columns that uniquely identify a row. Duplicate keys are rejected.
        null_keys: whether key columns are nullable, in which case nulls compare as equal.
        labels: the allowed values for each categorical column.
        order_by: columns to sort by on write, ascending with nulls last.
        compression: the compression codec, if different from the session default.
        options: additional Parquet writer options.
    """

    name: str
    columns: str
    partition: str
    derive: str | None = None
    key: tuple[str, ...] = ()
    null_keys: bool = False
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    order_by: tuple[str, ...] = ()
    compression: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def identity(self) -> list[str]:
        """The partition column, then the other key columns: the default sort order in a file."""
        return list(dict.fromkeys([self.partition, *self.key]))


@dataclass(frozen=True)
class _Undo:
    """Rollback metadata stored in the marker file.

    Attributes:
        written: the partitions being written.
        saved: the partitions that were backed up.
        copies: the name of the backup directory.
    """

    written: list[Period]
    saved: list[Period]
    copies: str

    def __str__(self) -> str:
        lines = (" ".join(map(str, values)) for values in (self.written, self.saved))
        return "\n".join([*lines, self.copies])

    @classmethod
    def parse(cls, text: str) -> "_Undo":
        *lines, backup_name = text.split("\n")
        return cls(
            *(list(map(parse_period, line.split())) for line in lines), backup_name
        )


def table_exists(spark: SparkSession, target_dir: str, spec: TableSpec) -> bool:
    """Return whether the table has been created."""
    return Location(spark, f"{target_dir}/{spec.name}/{_DEFINITION_FILE}").exists()


class Table:
    """A partitioned Parquet table in ``target_dir``, created empty if it does not exist."""

    def __init__(self, spark: SparkSession, target_dir: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.schema = StructType.fromDDL(spec.columns)
        self.folder = Location(spark, f"{target_dir}/{spec.name}")
        self._finished = PeriodLog(self.folder / "_finished")
        self._marker = self.folder / "_replacing"
        self._create_or_verify()

    def method(self) -> str | None:
        """Return the table's registered load method, if any."""
        method_file = self.folder / "_method"
        return method_file.read_text() if method_file.exists() else None

    def claim(self, method: str) -> None:
        """Register the load ``method``, or raise ``MethodConflictError`` if another is set."""
        existing_method = self.method()
        if existing_method is None:
            (self.folder / "_method").create_text(method)
        elif existing_method != method:
            raise MethodConflictError(
                f"{self.spec.name} is filled by {existing_method}, not by {method}"
            )

    def partitions(self) -> list[Period]:
        """Return the committed partitions in ascending order, including empty ones."""
        return self._finished.periods()

    def version(self, partition: Period) -> str | None:
        """Return the path of one of the partition's files, if any, as a version token.

        File names change on every write.
        """
        file = self._location(partition).any_entry()
        return file.path if file else None

    def read(self, partitions: Iterable[Period] | None = None) -> DataFrame:
        """Read the given partitions, which must be committed, or all committed ones by default."""
        committed = set(self.partitions())
        requested = committed if partitions is None else set(partitions)
        if requested - committed:
            raise MissingPeriod(
                f"{self.spec.name} has no finished {self.spec.partition} {min(requested - committed)}"
            )
        undo = self._pending()
        backed_up = requested.intersection(undo.saved if undo else ())
        if missing := requested - backed_up - self._folders():
            raise MissingPeriod(
                f"{self.partition_path(min(missing))} was finished but is gone"
            )
        rows = self._scan(self.folder.path, requested - backed_up)
        return (
            rows.unionByName(self._scan(self._copies(undo), backed_up))
            if backed_up
            else rows
        )

    def read_existing(self, partitions: Iterable[Period]) -> DataFrame:
        """Read the given partitions, skipping any that are not committed."""
        return self.read(set(partitions) & set(self.partitions()))

    def replace(
        self,
        rows: DataFrame,
        partitions: Sequence[Period] | None = None,
        regroup: bool = True,
        atomic: bool = True,
    ) -> list[Period]:
        """Overwrite ``partitions`` with ``rows``, leaving other partitions untouched.

        A listed partition that receives no rows is committed as empty. If ``partitions`` is
        omitted, those present in ``rows`` are overwritten. Returns the overwritten partitions.

        Multi-partition writes are rebalanced to produce a few large files per partition. Disable
        ``regroup`` if every task already has enough rows for a file in each partition. Disable
        ``atomic`` to skip backing up the existing rows, if a rerun does not need them.
        """
        if partitions is None and self.partitions():
            partitions = self._partitions_of(rows)
        rows = self._checked(rows, partitions)
        if regroup and (partitions is None or len(partitions) > 1):
            rows = rows.hint("rebalance", self.spec.partition)
            rows = rows.sortWithinPartitions(self.spec.identity)
        return self._commit(rows, partitions, atomic)

    def add(self, rows: DataFrame, name: Callable[[], int]) -> int:
        """Write ``rows`` as a new partition, calling ``name()`` for its value after the write.

        The rows are staged and then moved into place. If the partition is already committed, it is
        left unchanged.
        """
        partition_col = self.spec.partition

        def with_partition_value(rows: DataFrame, value: int) -> DataFrame:
            return rows.withColumn(
                partition_col, F.lit(value).cast(self.schema[partition_col].dataType)
            )

        rows = self._checked(with_partition_value(rows, 0), None).drop(partition_col)
        with Scratch(self.spark, parent=f"{self.folder.path}/_staged") as scratch:
            staging_dir = Location(self.spark, f"{scratch.folder}/rows")
            self._writer(rows).partitionBy([]).parquet(staging_dir.path)
            value = name()
            if value in self.partitions():
                return value
            if self._location(value).exists():
                # An interrupted write left this directory, so it may be incomplete.
                staged_df = self.spark.read.schema(rows.schema).parquet(
                    staging_dir.path
                )
                self.replace(with_partition_value(staged_df, value), [value])
            else:
                staging_dir.rename(self._location(value))
                self._finished.add([value])
        return value

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing existing rows with the same key.

        Affected partitions are rewritten in full, so prefer a ``Ledger`` for frequent small
        updates. ``rows`` is materialized first so the planner knows its size; if it is small, the
        unchanged rows are rewritten without a shuffle.
        """
        if not self.partitions():
            self.replace(rows)
            return
        join_condition = null_safe_join_condition("stored", "incoming", self.spec.key)
        with Scratch(self.spark) as scratch:
            incoming_df = scratch.materialize(self._declared_columns(rows))
            affected_partitions = self._partitions_of(incoming_df)
            if not affected_partitions:
                return
            stored_df = self.read_existing(affected_partitions).alias("stored")
            unchanged_df = stored_df.join(
                incoming_df.alias("incoming"), join_condition, "left_anti"
            )
            merged_df = self._checked(incoming_df, affected_partitions).unionByName(
                self._with_partition(unchanged_df)
            )
            self._commit(merged_df, affected_partitions, atomic=True)

    def upsert_from(self, rows: DataFrame, start_keys: DataFrame) -> None:
        """Replace each entity's rows in all committed partitions from its start partition onward.

        ``start_keys`` holds the key of the first row to replace for each entity; input rows outside
        those ranges are ignored. The keys are broadcast to avoid shuffling the rows, unless they
        exceed the broadcast limit.
        """
        partition_col, *entity_cols = self.spec.identity
        min_partition, entity_count = start_keys.agg(
            F.min(partition_col), F.count("*")
        ).first()
        affected_partitions = [
            value
            for value in self.partitions()
            if entity_count and value >= min_partition
        ]
        if not affected_partitions:
            return
        start_keys = (
            F.broadcast(start_keys)
            if entity_count <= MOST_BROADCAST_KEYS
            else start_keys
        ).alias("start")
        is_in_range = F.col(f"row.{partition_col}") >= F.col(f"start.{partition_col}")
        join_condition = [
            *(F.col(f"row.{name}") == F.col(f"start.{name}") for name in entity_cols),
            is_in_range,
        ]
        incoming_df = rows.filter(
            is_in_periods(partition_col, affected_partitions)
        ).alias("row")
        incoming_df = self._checked(
            incoming_df.join(start_keys, join_condition, "left_semi"),
            affected_partitions,
        )
        unchanged_df = (
            self.read(affected_partitions)
            .alias("row")
            .join(start_keys, join_condition, "left_anti")
        )
        with splitting_files(self.spark, REWRITE_SPLIT_BYTES):
            self._commit(
                incoming_df.unionByName(unchanged_df), affected_partitions, atomic=True
            )

    def partition_path(self, partition: Period) -> str:
        """Return a partition's directory path, for readers outside this library."""
        return f"{self.folder.path}/{self.spec.partition}={partition}"

    def _create_or_verify(self) -> None:
        definition = {
            "columns": self.schema.simpleString(),
            "partition": self.spec.derive or self.spec.partition,
            "key": list(self.spec.key),
        }
        definition_file = self.folder / _DEFINITION_FILE
        if definition_file.exists():
            if json.loads(definition_file.read_text()) != definition:
                raise SchemaMismatchError(
                    f"{definition_file.path} differs from the declared {definition}"
                )
        elif any(not name.startswith(_DEFINITION_FILE) for name in self.folder.names()):
            raise SchemaMismatchError(
                f"{self.folder.path} holds files, but no table definition"
            )
        else:
            definition_file.create_text(json.dumps(definition, indent=2))

    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"cast(null as {f.dataType.simpleString()}) as `{f.name}`"
            for f in self.schema
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _declared_columns(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        if self.spec.derive:
            return rows.withColumn(self.spec.partition, F.expr(self.spec.derive))
        return rows

    def _partitions_of(self, rows: DataFrame) -> list[Period]:
        partitions_df = (
            self._with_partition(rows).select(self.spec.partition).distinct()
        )
        return [value for (value,) in partitions_df.collect() if value is not None]

    def _checked(
        self, rows: DataFrame, partitions: Sequence[Period] | None
    ) -> DataFrame:
        """Validate the schema and add constraint assertions that run in the same pass as the write.

        Input already partitioned by the key, or a subset of it, is not shuffled again.
        """
        spec = self.spec
        input_schema = self._declared_columns(rows).schema.simpleString()
        if input_schema != self.schema.simpleString():
            raise SchemaMismatchError(f"{spec.name} cannot take {input_schema}")
        shard_cols = [SHARD_COLUMN] if SHARD_COLUMN in rows.columns else []
        if COPY_COLUMN in rows.columns:
            rows = self._with_partition(rows.select(*self.schema.names, COPY_COLUMN))
        else:
            key_window = Window.partitionBy(*spec.identity, *shard_cols).orderBy(
                spec.partition
            )
            rows = self._with_partition(rows.select(*self.schema.names, *shard_cols))
            rows = rows.withColumn(
                COPY_COLUMN, F.row_number().over(key_window) if spec.key else F.lit(1)
            )

        violation = self._problem(partitions)
        key_json = F.to_json(F.struct(spec.identity), {"ignoreNullFields": "false"})
        message = F.concat(
            F.lit(_REJECTED_ROW_PREFIX), violation, F.lit(" at "), key_json
        )
        return rows.filter(F.assert_true(violation.isNull(), message).isNull()).drop(
            COPY_COLUMN, SHARD_COLUMN
        )

    def _problem(self, partitions: Sequence[Period] | None) -> Column:
        """Return a column describing each row's first constraint violation, or null if valid."""
        spec = self.spec
        required_cols = [spec.partition, *(() if spec.null_keys else spec.key)]
        violation = F.when(~all_not_null(required_cols), "null key")
        violation = violation.when(F.col(COPY_COLUMN) > 1, "repeated key")
        for column, labels in spec.labels.items():
            violation = violation.when(
                ~F.col(column).isin(*labels).eqNullSafe(True), f"bad {column}"
            )
        if partitions is not None:
            violation = violation.when(
                ~is_in_periods(spec.partition, partitions), "foreign partition"
            )
        return violation

    def _commit(
        self, rows: DataFrame, partitions: Sequence[Period] | None, atomic: bool
    ) -> list[Period]:
        self._roll_back()
        existing_partitions = self._folders().intersection(
            self.partitions(), partitions or ()
        )
        if not atomic or not existing_partitions:
            replaced = self._overwrite(rows, partitions)
            self._finished.add(replaced)
            return replaced

        backup = Scratch(self.spark, parent=f"{self.folder.path}/_undo")
        undo = _Undo(
            sorted(partitions),
            sorted(existing_partitions),
            backup.folder.rpartition("/")[2],
        )
        existing_df = self._with_partition(self.read(existing_partitions))
        self._writer(existing_df).parquet(backup.folder)
        for value in existing_partitions:
            Location(
                self.spark, f"{backup.folder}/{self.spec.partition}={value}"
            ).make_folder()
        self._marker.create_text(str(undo))
        try:
            self._overwrite(rows, partitions)
        except ConstraintViolationError:
            # Validation fails before any partition is swapped, so there is nothing to restore.
            self._withdraw(undo)
            backup.close()
            raise
        if existing_partitions == set(partitions):
            self._withdraw(undo)
        else:
            self._finished.adopt(self._marker)
        backup.close()
        return undo.written

    def _roll_back(self) -> None:
        """Restore the partitions backed up by an interrupted write.

        The backup is kept because the rows about to be written may be derived from it.
        """
        if undo := self._pending():
            backup_df = self._scan(self._copies(undo), undo.saved)
            self._overwrite(self._with_partition(backup_df), undo.saved)
            self._withdraw(undo)

    def _pending(self) -> _Undo | None:
        return _Undo.parse(self._marker.read_text()) if self._marker.exists() else None

    def _withdraw(self, undo: _Undo) -> None:
        self._marker.rename(Location(self.spark, f"{self._copies(undo)}/_marker"))

    def _copies(self, undo: _Undo) -> str:
        return f"{self.folder.path}/_undo/{undo.copies}"

    def _scan(self, base_path: str, partitions: Iterable[Period]) -> DataFrame:
        paths = [
            f"{base_path}/{self.spec.partition}={value}" for value in sorted(partitions)
        ]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return self._declared_columns(reader.parquet(*paths))

    def _overwrite(
        self, rows: DataFrame, partitions: Sequence[Period] | None
    ) -> list[Period]:
        existing_partitions = (
            self._folders() if partitions is None else self._folders() & set(partitions)
        )
        old_files = {
            value: self._location(value).any_entry() for value in existing_partitions
        }
        self._write(rows)

        # Dynamic overwrite skips partitions that received no rows, leaving their old files.
        skipped = {value for value, file in old_files.items() if file and file.exists()}
        partitions_on_disk = self._folders()
        replaced = (
            partitions_on_disk - skipped if partitions is None else set(partitions)
        )
        for value in replaced & skipped:
            empty_df = self._no_rows().drop(self.spec.partition)
            empty_df.write.mode("overwrite").parquet(self.partition_path(value))
        for value in replaced - partitions_on_disk:
            self._location(value).make_folder()
        return sorted(replaced)

    def _write(self, rows: DataFrame) -> None:
        spec = self.spec
        if spec.order_by:
            rows = rows.orderBy(spec.partition, *map(F.asc_nulls_last, spec.order_by))
        writer = (
            self._writer(rows)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        try:
            writer.parquet(self.folder.path)
        except (PySparkException, Py4JJavaError) as error:
            violation_match = re.search(f"{_REJECTED_ROW_PREFIX}(.*}})", str(error))
            if violation_match:
                raise ConstraintViolationError(
                    f"{spec.name}: {violation_match[1]}"
                ) from error
            raise

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        spec = self.spec
        writer = rows.write.partitionBy(spec.partition).options(**spec.options)
        return (
            writer.option("compression", spec.compression)
            if spec.compression
            else writer
        )

    def _location(self, partition: Period) -> Location:
        return Location(self.spark, self.partition_path(partition))

    def _folders(self) -> set[Period]:
        """Return the partitions that have a directory, whether committed or not."""
        prefix = f"{self.spec.partition}="
        names = (name for name in self.folder.names() if name.startswith(prefix))
        return {parse_period(name.removeprefix(prefix)) for name in names}
