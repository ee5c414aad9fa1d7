"""File system operations for Parquet tables on any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Self

from pyspark.sql import SparkSession


class Folder:
    """A path on shared storage. Like Spark's streaming checkpoints, it requires atomic renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._location).getLength()

    def row_count(self) -> int:
        """Return the row count from this Parquet file's footer."""
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        with closing(
            reader_class.open(self.spark._jsc.hadoopConfiguration(), self._location)
        ) as reader:
            return reader.getRecordCount()

    def create(self) -> Self:
        if not self.exists():
            self._file_system.mkdirs(self._location)
        return self

    def write_bytes(self, content: bytes) -> Self:
        """Write a small file at this path, failing if it already exists."""
        with closing(self._file_system.create(self._location, False)) as file:
            file.write(content)
        return self

    def read_bytes(self) -> bytes:
        with closing(self._file_system.open(self._location)) as file:
            return bytes(file.readAllBytes())

    def set_modified(self, epoch_millis: int) -> None:
        self._file_system.setTimes(self._location, epoch_millis, -1)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of direct children that start with ``prefix``."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"{prefix}*"
        )
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location, glob_filter)
        )

    def values(self, key: str) -> list[str]:
        """Return the sorted values of direct children named ``key=value``."""
        return [name.removeprefix(f"{key}=") for name in self.names(f"{key}=")]

    def ranges(self, key: str) -> list[range]:
        """Parse the ``key=<start>-<stop>`` entries into ranges."""
        return [range(*map(int, value.split("-"))) for value in self.values(key)]

    def outermost_ranges(self, key: str) -> list[range]:
        """Return the :meth:`ranges` not contained in another range, sorted by start."""
        outermost = []
        for candidate in sorted(self.ranges(key), key=lambda r: (r.start, -r.stop)):
            if not outermost or candidate.start >= outermost[-1].stop:
                outermost.append(candidate)
        return outermost

    def remember(self, key: str, default_factory: Callable[[], str]) -> str:
        """Return the value persisted under ``key``, calling ``default_factory`` to initialize it only if missing."""
        if not self.values(key):
            (self / f"{key}={default_factory()}").create()
        return self.values(key)[0]

    def move_to(self, target: Folder) -> Self:
        """Rename this folder to ``target``. The target must not exist, but its parent must."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(
                f"Could not move {self.path} to {target.path}; is another job writing there?"
            )
        return type(self)(self.spark, target.path)


class OwnedFolder(Folder):
    """A folder created by the current run. The library only deletes folders of this type."""

    @classmethod
    def fresh(cls, parent: Folder, prefix: str) -> Self:
        """Return a unique path under ``parent``, named ``prefix`` plus a random suffix."""
        return cls(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def delete(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def delete_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


@contextmanager
def staging(parent: Folder) -> Iterator[OwnedFolder]:
    """Yield a staging folder under ``parent`` that readers ignore, and delete any remaining contents on exit."""
    folder = OwnedFolder.fresh(parent, "_staging")
    try:
        yield folder
    finally:
        folder.delete()
