"""File operations missing from the DataFrame API, for any file system Spark supports."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from varve.functions.periods import (
    Period,
    parse_period,
    period_range,
    find_contiguous_ranges,
)


class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def any_entry(self) -> "Location | None":
        """Return an arbitrary entry without listing the whole directory, or None if it is empty."""
        entries = self._system.listStatusIterator(self._path)
        return self / entries.next().getPath().getName() if entries.hasNext() else None

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        self._system.createNewFile(self._path)

    def rename(self, target: "Location") -> None:
        """Atomically move this file to ``target``."""
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self.path}")


class PeriodLog:
    """A durable set of completed periods, stored as empty marker files named ``start..end``.

    Any other file is a manifest added by ``adopt``, which lists periods on its first line.
    """

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def add(self, periods: Iterable[Period]) -> None:
        for start, end in find_contiguous_ranges(periods):
            (self._folder / f"{start}..{end}").touch()

    def adopt(self, manifest: Location) -> None:
        """Move ``manifest`` into the log, atomically adding all of its periods."""
        manifest.rename(self._folder / uuid.uuid4().hex)

    def periods(self) -> list[Period]:
        """Return all logged periods in ascending order."""
        return sorted(
            {period for name in self._folder.names() for period in self._entry(name)}
        )

    def _entry(self, name: str) -> Iterable[Period]:
        if ".." in name:
            return period_range(*map(parse_period, name.split("..")))
        return map(
            parse_period, (self._folder / name).read_text().split("\n")[0].split()
        )
