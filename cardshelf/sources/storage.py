"""Small control files, such as checkpoints and locks, on any Hadoop-compatible file system."""

import json
import threading
import uuid
from datetime import timedelta
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on cluster storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        if self._files.getUri().getScheme() == "file":
            # Bypass local checksum files, which would make a partially written file unreadable.
            self._files = self._files.getRawFileSystem()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def entries(self) -> dict[str, int]:
        """Map each entry's name to its modification time in milliseconds."""
        if not self._files.exists(self._path):
            return {}
        return {
            entry.getPath().getName(): entry.getModificationTime()
            for entry in self._files.listStatus(self._path)
        }

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        stream = self._files.create(self._child(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another folder on the same file system."""
        if not self._files.rename(self._child(name), target._child(name)):
            raise OSError(f"Could not move {name} from {self._path} to {target._path}")

    def _child(self, name: str) -> JavaObject:
        return self._path_class(self._path, name)


class ProgressCheckpoint:
    """A small, crash-safe JSON checkpoint.

    Writes alternate between two files, so a partial write leaves the previous checkpoint readable.
    """

    _FILES = ("even.json", "odd.json")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def load(self) -> dict[str, Any]:
        """Return the last successfully saved state, or an empty dict if there is none."""
        return self._latest()["state"]

    def save(self, state: dict[str, Any]) -> None:
        """Save ``state`` as the latest checkpoint."""
        version = self._latest()["number"] + 1
        self._folder.write(
            self._FILES[version % 2],
            json.dumps({"number": version, "state": state}).encode(),
        )

    def _latest(self) -> dict[str, Any]:
        checkpoints = [{"number": 0, "state": {}}]
        for name in self._folder.entries().keys() & self._FILES:
            try:
                checkpoints.append(json.loads(self._folder.read(name)))
            except json.JSONDecodeError:
                continue
        return max(checkpoints, key=lambda checkpoint: checkpoint["number"])


class AlreadyRunningError(RuntimeError):
    """Another run holds the lock."""


class RunLock(Folder):
    """A lease-based lock, used as a context manager, that prevents concurrent runs.

    A run writes its own lock file and then checks for others, so two simultaneous runs may both
    fail but can never both acquire the lock. A background thread renews the lease while the run is
    active. A lock file left by a crashed run expires after ``lease``.
    """

    def __init__(
        self, spark: SparkSession, path: str, lease: timedelta = timedelta(minutes=5)
    ) -> None:
        super().__init__(spark, path)
        self._lease = lease
        self._claim = uuid.uuid4().hex
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._renew, daemon=True)

    def __enter__(self) -> "RunLock":
        self.write(self._claim, b"")
        self._renewer.start()
        try:
            self.confirm()
        except AlreadyRunningError:
            self._release()
            raise
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._release()

    def confirm(self) -> None:
        """Raise if another run has an active lease. Expiry uses the storage clock, not the local one."""
        heartbeats = self.entries()
        cutoff = heartbeats.pop(self._claim) - self._lease / timedelta(milliseconds=1)
        if any(renewed_at > cutoff for renewed_at in heartbeats.values()):
            raise AlreadyRunningError(
                f"Another run holds {self._path}; a crashed one frees it after {self._lease}"
            )

    def _renew(self) -> None:
        while not self._released.wait(self._lease.total_seconds() / 3):
            self.write(self._claim, b"")

    def _release(self) -> None:
        self._released.set()
        self._renewer.join()
        self._files.delete(self._child(self._claim), False)
