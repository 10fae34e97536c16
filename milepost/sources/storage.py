"""File operations not covered by DataFrame readers and writers, for any Hadoop-compatible file system."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop FileSystem for `root`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    @property
    def is_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List a directory's entry names in sorted order, skipping those hidden to Spark. Empty if it is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def set_modified(self, path: str, epoch_ms: int) -> None:
        self._files.setTimes(self._path(path), epoch_ms, -1)

    def make_folder(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def require_absent(self, *paths: str) -> None:
        existing_paths = [path for path in paths if self.exists(path)]
        if existing_paths:
            raise FileExistsError(f"refusing to overwrite {', '.join(existing_paths)}")

    def rename(self, source: str, target: str) -> None:
        """Move a fully written file or directory to `target`, which must not already exist."""
        self.require_absent(target)
        self._files.mkdirs(self._files.makeQualified(self._path(target)).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        staging_path = make_staging_path(path)
        stream = self._files.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(staging_path, path)

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def draft_folder(self, path: str) -> Iterator[str]:
        """Yield a unique path for a hidden staging directory next to `path`, and delete the directory on exit."""
        staging_dir = make_staging_path(path)
        try:
            yield staging_dir
        finally:
            self.remove_own(staging_dir)

    def remove_own(self, directory: str) -> None:
        """Recursively delete a directory. The caller must have created it under a unique name during this run."""
        self._files.delete(self._path(directory), True)


def make_staging_path(path: str) -> str:
    """Return a unique staging path next to `path` that Spark readers ignore."""
    return posixpath.join(posixpath.dirname(path.rstrip("/")), f"_draft-{uuid4().hex}")
