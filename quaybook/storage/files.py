"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Callable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a local or remote file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def matching_names(self) -> Iterator[str]:
        """Expand this path as a glob and return the names of the matching files and folders."""
        return (
            status.getPath().getName()
            for status in self._file_system.globStatus(self._path) or ()
        )

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_temporary(self) -> Callable[[], object]:
        """Create a new folder that is deleted on application exit, and return a callback to delete it earlier."""
        if self.exists():
            raise FileExistsError(self.qualified())
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
        return lambda: self._file_system.delete(self._path, True)
