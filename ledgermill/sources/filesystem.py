"""Hadoop FileSystem wrapper for file operations that the DataFrame API does not provide."""

from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object store path, resolved the same way as in Spark reads and writes."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def last_child(self, pattern: str) -> str | None:
        """Return the lexicographically last child name matching a glob pattern, or None."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_bytes(self) -> bytes:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, content: bytes) -> None:
        """Write a new file, raising FileExistsError if the path already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        # Skip the local .crc checksum, which would make the file unreadable after an external edit.
        fs = self._files.getRawFileSystem() if self._is_local() else self._files
        with closing(fs.create(self._path, False)) as stream:
            stream.write(content)

    def rename(self, target: "SharedPath") -> None:
        """Rename this file to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target._path.toString())

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def _is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"
