"""File operations on any storage that Spark can access, using the Hadoop FileSystem API."""

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or folder, identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._files.isFile(self._path)

    def holds_at_most(self, max_bytes: int) -> bool:
        """Return whether the total file size is within `max_bytes`. Listing stops once exceeded."""
        pending = [self._files.getFileStatus(self._path)]
        while pending and max_bytes >= 0:
            entry = pending.pop()
            if entry.isDirectory():
                pending.extend(self._files.listStatus(entry.getPath()))
            else:
                max_bytes -= entry.getLen()
        return max_bytes >= 0

    def children(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def touch(self) -> None:
        """Create an empty file."""
        self._files.create(self._path).close()

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a file containing `text`."""
        with closing(self._files.create(self._path)) as stream:
            stream.write(text.encode())

    def delete(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def rename_to(self, target: "Location") -> None:
        """Rename the file or folder to `target`, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri()} to {target.uri()}")

    def copy_to(self, target: "Location") -> None:
        """Copy the folder to `target`, which must not exist."""
        copy = self._hadoop.FileUtil.copy
        hadoop_conf = self._files.getConf()
        copy(self._files, self._path, target._files, target._path, False, hadoop_conf)
