"""Helpers for small files, such as markers, locks and one-page reports, on any Hadoop-compatible file system."""

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

LOCK_FOLDER = "_lock"
LOCK_LEASE_SECONDS = 120


class FolderLockedError(RuntimeError):
    """Raised when another run holds the folder's write lock."""


class Folder:
    """A folder accessed through the session's Hadoop configuration. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = self._new_path(path)
        self._file_system = unqualified_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri: str = self._file_system.makeQualified(unqualified_path).toString()

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._new_path(self.uri))
        return self

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def read_text(self, name: str) -> str | None:
        """Return the contents of a UTF-8 file, or None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a UTF-8 file, overwriting it if it exists."""
        stream = self._file_system.create(self._child(name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, skipping hidden entries as Spark does."""
        child_names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._new_path(self.uri))
        )
        return sorted(name for name in child_names if not name.startswith(("_", ".")))

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry in ``names``. Subfolders are measured recursively."""
        return {
            name: self._file_system.getContentSummary(self._child(name)).getLength()
            for name in self.names()
        }

    def file_count(self) -> int:
        """Count the folder's files recursively, without loading their names into Python."""
        return self._file_system.getContentSummary(
            self._new_path(self.uri)
        ).getFileCount()

    @contextmanager
    def temporary(self, label: str) -> Iterator["Folder"]:
        """Create a uniquely named temporary subfolder and delete it when the context exits."""
        name = f"{label}_{uuid.uuid4().hex}"
        temp_folder = Folder(self._spark, self.path(name)).create()
        try:
            yield temp_folder
        finally:
            self._file_system.delete(self._child(name), True)

    @contextmanager
    def locked(self, lease_seconds: float = LOCK_LEASE_SECONDS) -> Iterator[None]:
        """Hold an exclusive lock until the context exits, or raise ``FolderLockedError`` if it is already held.

        The holder renews a numbered lock file with a heartbeat and deletes it on exit. If a run is killed,
        its lock goes stale once the lease expires, and the next run tries to acquire the next number.
        """
        lock_folder = Folder(self._spark, self.path(LOCK_FOLDER)).create()
        existing_locks = lock_folder.names()
        lock_name = f"{int(existing_locks[-1]) + 1 if existing_locks else 0:06d}"
        if any(
            lock_folder._age_seconds(name) < lease_seconds for name in existing_locks
        ) or not lock_folder._create_if_absent(lock_name):
            raise FolderLockedError(
                f"another run is writing to {self.uri}, or died less than {lease_seconds} s ago"
            )

        stop_event = threading.Event()

        def renew_lease() -> None:
            while not stop_event.wait(lease_seconds / 4):
                lock_folder.write_text(lock_name)

        heartbeat = threading.Thread(target=renew_lease, daemon=True)
        heartbeat.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.join()
            self._file_system.delete(lock_folder._child(lock_name), False)

    def _child(self, name: str) -> JavaObject:
        return self._new_path(self.path(name))

    def _age_seconds(self, name: str) -> float:
        return (
            time.time()
            - self._file_system.getFileStatus(self._child(name)).getModificationTime()
            / 1000
        )

    def _create_if_absent(self, name: str) -> bool:
        # Hadoop's check-then-create is not atomic on a local file system; java.io.File.createNewFile is.
        if self.uri.startswith("file:"):
            return self._spark._jvm.java.io.File(
                self._child(name).toUri()
            ).createNewFile()
        return self._file_system.createNewFile(self._child(name))
