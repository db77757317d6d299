"""Path utilities for any file system that Spark is configured to use."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Marker file that Spark creates in an output directory once the write completes.
SUCCESS_MARKER = "_SUCCESS"


class SharedPath:
    """A file or directory, accessed through Hadoop so that HDFS and object stores work alike."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return _call_filesystem(self, "exists")

    def children(self) -> list["SharedPath"]:
        """List this directory's entries, or return an empty list if it does not exist."""
        statuses = _call_filesystem(self, "listStatus") if self.exists() else []
        return [self / status.getPath().getName() for status in statuses]

    def size(self) -> int:
        """Return the file size in bytes."""
        return _call_filesystem(self, "getFileStatus").getLen()

    def rename(self, new_name: str) -> None:
        """Rename this file within its directory."""
        new_path = SharedPath(self.spark, self._text.rpartition("/")[0]) / new_name
        if not _call_filesystem(self, "rename", _hadoop_path(new_path)):
            raise OSError(f"could not rename {self} to {new_name}")

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = _call_filesystem(self, "open")
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, overwriting any existing file."""
        stream = _call_filesystem(self, "create", True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        _call_filesystem(self, "create", True).close()


class TempFolder(SharedPath):
    """A uniquely named temporary directory. This is the only path type that can be deleted."""

    def __init__(self, parent: SharedPath, label: str):
        super().__init__(parent.spark, f"{parent}/{label}.{uuid4().hex}")

    def create_for_session(self) -> None:
        """Create the directory and register it for deletion when the Spark application exits."""
        _call_filesystem(self, "mkdirs")
        _call_filesystem(self, "deleteOnExit")

    def remove(self) -> None:
        """Delete the directory, success marker first, so a partial delete never looks complete."""
        _call_filesystem(self / SUCCESS_MARKER, "delete", False)
        _call_filesystem(self, "delete", True)
        _call_filesystem(self, "cancelDeleteOnExit")


def _hadoop_path(path: SharedPath):
    return getattr(path.spark._jvm, "org.apache.hadoop.fs.Path")(str(path))


def _call_filesystem(path: SharedPath, method_name: str, *args):
    """Call a method of Hadoop's `FileSystem` on a path."""
    hadoop_path = _hadoop_path(path)
    file_system = hadoop_path.getFileSystem(path.spark._jsc.hadoopConfiguration())
    return getattr(file_system, method_name)(hadoop_path, *args)
