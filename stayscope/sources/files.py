"""Folder and small marker file operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class SharedPath:
    """A path on shared cluster storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: str):
        self._uri = uri
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the full URI, since the catalog resolves relative paths against its own folder."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self._uri} to {target._uri}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class ManagedFolder(SharedPath):
    """A folder created and owned by this object. Only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark, uri)
        if self.exists():
            raise FileExistsError(uri)
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
