"""Hadoop file system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path. It need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def stamp(self) -> tuple[int, int, int]:
        """Return the modification time, size in bytes and file count of an existing path."""
        summary = self._files.getContentSummary(self._path)
        modified_at = self._files.getFileStatus(self._path).getModificationTime()
        return modified_at, summary.getLength(), summary.getFileCount()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def add_marker(self, name: str) -> None:
        """Create an empty marker file in the directory; fail if it already exists."""
        self._files.create(self._hadoop_path(self._path, name), False).close()


class TemporaryFolder(Folder):
    """A uniquely named directory created under `parent` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/mendwork-{uuid4().hex}"
        super().__init__(spark, self.path)
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
