"""File operations for publishing tables on any file system that Spark can write to."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def _path(self, location: str) -> JavaObject:
        return self._path_class(location)

    def qualified(self, location: str) -> str:
        """Return the fully qualified path of `location`, including its scheme."""
        return self._fs.makeQualified(self._path(location)).toString()

    def exists(self, location: str) -> bool:
        return self._fs.exists(self._path(location))

    def is_file(self, location: str) -> bool:
        return self._fs.isFile(self._path(location))

    def bytes_in(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def names_in(self, folder: str) -> list[str]:
        """Return the entry names in `folder`, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        ]

    def read_text(self, location: str) -> str:
        stream = self._fs.open(self._path(location))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._path(f"{location}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(location) or not self._fs.rename(
            temp_path, self._path(location)
        ):
            self._fs.delete(temp_path, False)
            raise FileExistsError(location)

    def new_folder(self, parent: str) -> "OwnFolder":
        """Return a handle to a unique folder path under `parent`, without creating it."""
        return OwnFolder(self._fs, self._path(f"{parent}/{uuid4().hex}"))


class OwnFolder:
    """A folder owned by the current run. The library never deletes any other folder."""

    def __init__(self, fs: JavaObject, path: JavaObject) -> None:
        self._fs = fs
        self._path = path
        self.location: str = path.toString()

    def discard(self) -> None:
        self._fs.delete(self._path, True)
