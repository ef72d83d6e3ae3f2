"""Directory listing and small marker file I/O for any file system that Spark supports."""

from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @staticmethod
    def of_uri(spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded URI, as Spark reports for input files."""
        return Location(spark, unquote(uri))

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def n_bytes(self) -> int:
        """Return the size of the file, or the total size of the directory's contents."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def subfolders(self) -> list[str]:
        entries = self._system.listStatus(self._path)
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def stamps(self) -> list[tuple[str, int, int]]:
        """Return the name, size and modification time of the file, or of each directory entry."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        return sorted(
            (entry.getPath().getName(), entry.getLen(), entry.getModificationTime())
            for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def opening(self, n_bytes: int) -> bytes:
        """Read the first `n_bytes`, decompressing the file if its extension matches a codec."""
        factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = factory(self._system.getConf()).getCodec(self._path)
        stream = self._system.open(self._path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        temp_file.write_text(text)
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"{target.path} was written by another job")


class ManagedDirectory(Location):
    """A new directory owned by this process. No other directories are ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
