"""Small-file I/O and folder listings using Spark's Hadoop FileSystem API."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self, name: str) -> str:
        """Return the fully qualified path, including the scheme, which is valid in any session."""
        return self._fs.makeQualified(self._hadoop_path(self / name)).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def has_file(self, name: str) -> bool:
        """Return whether the name exists and is a file."""
        return self._fs.isFile(self._hadoop_path(self / name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching a glob, in order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob."""
        depth = pattern.count("/") + 1
        full_paths = (status.getPath().toString() for status in self._glob(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in full_paths)

    def last_name(self, pattern: str) -> str | None:
        """Return the last of ``names(pattern)``, if any, without fetching the rest from the JVM."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 text file using ``create_bytes``."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Write a small file under a temporary name, then rename it to avoid partial reads.

        Raises ``FileExistsError`` instead of overwriting an existing file.
        """
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source_name: str, name: str) -> None:
        """Rename a file or folder to ``name``. Raises ``FileExistsError`` if it already exists."""
        paths = self._hadoop_path(self / source_name), self._hadoop_path(self / name)
        if "/" in name:
            self._fs.mkdirs(paths[1].getParent())
        if self.has(name) or not self._fs.rename(*paths):
            raise FileExistsError(self / name)

    def delete(self, name: str) -> None:
        """Recursively delete a file or folder. Callers pass only names they created in this run."""
        self._fs.delete(self._hadoop_path(self / name), True)

    def temporary_child(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_dir = self / f"work-{uuid4().hex}"
        self._fs.mkdirs(self._hadoop_path(temp_dir))
        self._fs.deleteOnExit(self._hadoop_path(temp_dir))
        return temp_dir

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(self / pattern)) or []
