"""Directory operations that Spark's writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_STAGED, _REPLACED = "-staged", "-replaced"


class Folder:
    """A directory on a Hadoop file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def qualified_path(self) -> str:
        """The absolute path including its scheme, suitable for comparing paths."""
        return self._files.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def names(self) -> Iterator[str]:
        """Lazily yield the names of the directory's direct children."""
        if self.exists():
            statuses = self._files.listStatusIterator(self._handle)
            while statuses.hasNext():
                yield statuses.next().getPath().getName()

    def is_written(self) -> bool:
        """Return whether a write has committed. A failed first write leaves an empty directory."""
        return (self / "_SUCCESS").exists() or any(
            name[0] not in "_." for name in self.names()
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file. Creation is atomic, so it can record a step's completion."""
        self._files.create((self / name)._handle, True).close()

    def put(self, name: str, content: bytes) -> str:
        """Write one small file and return its qualified path."""
        stream = self._files.create((self / name)._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return (self / name).qualified_path

    def move_to(self, destination: Folder) -> None:
        """Rename the directory. The destination must not exist."""
        if destination.exists() or not self._files.rename(
            self._handle, destination._handle
        ):
            raise OSError(f"could not rename {self.path} to {destination.path}")

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path, then replace this directory with its output.

        Staging finishes before the old files move, so ``write_fn`` can read this directory and
        can fail safely. Nothing is deleted: the old files stay in ``<path>.versions`` for rollback
        until the storage retention policy expires them. Concurrent writers are not supported.
        """
        version_id = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        staging_dir = self.versions / (version_id + _STAGED)
        write_fn(staging_dir.path)
        if self.exists():
            self.move_to(self.versions / (version_id + _REPLACED))
        try:
            staging_dir.move_to(self)
        finally:
            self.recover()
            self.spark.catalog.refreshByPath(self.path)

    def recover(self) -> None:
        """Restore the previous version if ``replace`` was interrupted between its two renames."""
        if self.exists():
            return
        versions = set(self.versions.names())
        latest_backup = max(
            (name for name in versions if name.endswith(_REPLACED)), default=""
        )
        if latest_backup.replace(_REPLACED, _STAGED) in versions:
            (self.versions / latest_backup).move_to(self)

    def new_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(temp_dir._handle)
        self._files.deleteOnExit(temp_dir._handle)
        return temp_dir

    @property
    def versions(self) -> Folder:
        """The sibling directory of previous versions. For a partition, it is hidden from readers."""
        parent, slash, name = self.path.rpartition("/")
        return Folder(
            self.spark, f"{parent}{slash}{'.' if '=' in name else ''}{name}.versions"
        )
