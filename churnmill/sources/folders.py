"""Atomic commits of numbered directories on any Hadoop-compatible file system.

A job writes to a hidden staging directory and renames it into place. Like Spark's own streaming
checkpoints, this requires atomic renames and a single writer application per table.
The store is append-only: nothing is deleted or overwritten.
"""

import hashlib
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_RENAME_LOCK = threading.Lock()


class Folder:
    """A path with the Hadoop FileSystem operations needed for commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def is_file(self) -> bool:
        return self._files.isFile(self._at())

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def depth(self) -> int:
        """Return the number of segments in the absolute path."""
        return self._files.makeQualified(self._at()).depth()

    def is_same(self, path: str) -> bool:
        """Return whether ``path`` refers to this directory, ignoring the URI scheme and authority."""
        other_path = self._hadoop_path(path).toUri().getPath()
        return other_path == self._files.makeQualified(self._at()).toUri().getPath()

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern relative to this directory."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._at(pattern)) or []
        ]

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._files.rename(
            self._at(source), self._at(target)
        ):
            raise OSError(
                f"Could not commit {self.path}/{target}; is another job writing there?"
            )


class CommitStore:
    """A store of commits in ``<column>=<number>`` subdirectories, one per request ID.

    The subdirectories use Hive-style partition names, so any Parquet reader can open them.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        self.folder = Folder(spark, path)
        self.column = partition_col
        self._listing: list[tuple[int, str]] | None = None

    def name(self, commit_id: int) -> str:
        return f"{self.column}={commit_id}"

    def path(self, commit_id: int) -> str:
        return f"{self.folder.path}/{self.name(commit_id)}"

    def is_commit(self, path: str) -> bool:
        """Return whether ``path`` is a commit directory of this store."""
        parent, separator, _ = path.rpartition(f"/{self.column}=")
        return bool(separator) and self.folder.is_same(parent)

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the file listing within this context. Only this instance may publish while it is cached."""
        self._listing = self._files("_*")
        try:
            yield
        finally:
            self._listing = None

    def numbers(self, required_file: str = "") -> list[int]:
        """Return the sorted commit IDs, optionally limited to commits that contain ``required_file``."""
        return sorted({commit_id for commit_id, _ in self._files(required_file)})

    def notes(self, prefix: str) -> dict[int, str]:
        """Map each commit that has a file starting with ``prefix`` to the rest of that file's name."""
        return {
            commit_id: name.removeprefix(prefix)
            for commit_id, name in self._files(f"{prefix}*")
        }

    def _files(self, pattern: str) -> list[tuple[int, str]]:
        """List ``(commit_id, file_name)`` pairs matching a name or ``prefix*``. An empty pattern lists all commits."""
        if (listing := self._listing) is not None:
            return [
                (commit_id, name)
                for commit_id, name in listing
                if name.startswith(pattern.rstrip("*"))
            ]
        return self._glob(f"{self.column}=*/{pattern}".rstrip("/"))

    def _glob(self, pattern: str) -> list[tuple[int, str]]:
        path_parts = (
            path.rpartition(f"/{self.column}=")[2].partition("/")
            for path in self.folder.glob(pattern)
        )
        return [(int(commit_id), name) for commit_id, _, name in path_parts]

    def find(self, request_id: str) -> int | None:
        """Return the commit ID for ``request_id``, or None if it has not been committed."""
        return next(iter(self.numbers(_request_marker_name(request_id))), None)

    def commit(self, request_id: str, write_fn: Callable[[Folder], None]) -> int:
        """Run ``write_fn`` on a new staging directory and publish it. Idempotent per ``request_id``."""
        existing_commit_id = self.find(request_id)
        if existing_commit_id is not None:
            return existing_commit_id
        staging_dir = self.stage()
        write_fn(staging_dir)
        return self.publish(staging_dir, request_id)

    def stage(self) -> Folder:
        """Return a unique staging directory that is hidden from readers."""
        return Folder(
            self.folder.spark, f"{self.folder.path}/_staging/{uuid.uuid4().hex}"
        )

    def publish(
        self, staging_dir: Folder, request_id: str, commit_id: int | None = None
    ) -> int:
        """Atomically rename a completed staging directory into place, using the next commit ID by default."""
        staging_dir.write_text(_request_marker_name(request_id), request_id)
        with _RENAME_LOCK:
            if commit_id is None:
                commit_id = max(self.numbers(), default=-1) + 1
            self.folder.rename(
                staging_dir.path.removeprefix(f"{self.folder.path}/"),
                self.name(commit_id),
            )
            if self._listing is not None:
                self._listing += self._glob(f"{self.name(commit_id)}/_*")
        return commit_id


def _request_marker_name(request_id: str) -> str:
    return f"_request-{hashlib.sha256(request_id.encode()).hexdigest()[:32]}"
