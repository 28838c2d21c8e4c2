"""Hadoop file system operations that Spark's reader and writer do not provide."""

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A local or remote file or directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def subfolders(self) -> list[str]:
        entries = self._files.listStatus(self._path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def files(self) -> list[str]:
        entries = self._files.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries if entry.isFile())

    def stamp(self) -> str:
        """Return the total size and modification time, used to detect rewritten files."""
        size = self._files.getContentSummary(self._path).getLength()
        return f"{size}@{self._files.getFileStatus(self._path).getModificationTime()}"

    def read_text(self) -> str:
        return self.read().decode()

    def read(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically; fail if it already exists."""
        temp_file = HadoopPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self._text)

    def move_to(self, path: str) -> None:
        """Rename the file or directory; fail if the destination already exists."""
        target = HadoopPath(self._spark, path)
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"another writer created {path} first")

    def remove(self) -> None:
        self._files.delete(self._path, True)
