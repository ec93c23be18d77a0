"""File and directory operations for the tables, on any file system that Spark supports."""

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def any_matches(self, pattern: str) -> bool:
        """Return whether any file or directory matches a glob pattern."""
        return bool(self._system.globStatus(self._path(pattern)))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file rather than a directory."""
        return self._system.isFile(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def labels(self, directory: str, key: str) -> list[str]:
        """List the values of ``key=value`` subdirectories; empty if ``directory`` is missing."""
        if not self.exists(directory):
            return []
        paths = self._hadoop.FileUtil.stat2Paths(
            self._system.listStatus(self._path(directory))
        )
        # Fetch the listing as one string to avoid a JVM round trip per path.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        children = (
            path.rpartition("/")[2].partition("=") for path in listing.splitlines()
        )
        return [value for prefix, _, value in children if prefix == key]

    def rename(self, source: str, target: str) -> None:
        """Rename a directory, failing if ``target`` already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories written by this run."""
        self._system.delete(self._path(path), True)
