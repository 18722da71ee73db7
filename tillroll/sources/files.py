"""Directory listings and small JSON metadata files on any file system that Spark supports."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop("Path")(path)
        self._files = self._path.getFileSystem(self._settings)

    def _hadoop(self, class_name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")

    def _child(self, name: str):
        return self._hadoop("Path")(self._path, name)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in the directory matches the glob pattern."""
        return bool(self._files.globStatus(self._child(pattern)))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match the glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or ()
        ]

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in the directory. `new_name` must not already exist."""
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"{name} in {self._path} could not be renamed to {new_name}.")

    def read_note(self, name: str) -> dict:
        """Read a JSON metadata file, returning an empty dict if it does not exist."""
        if not self._files.exists(self._child(name)):
            return {}
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, content: dict) -> None:
        """Write a JSON metadata file atomically, so readers never see a partial write."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        rename_enum = self._hadoop("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(temp_path, self._child(name), options)

    def remove(self) -> None:
        """Delete the directory recursively. Use only for this run's scratch directories."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. Use only for this run's scratch directories."""
        self._files.deleteOnExit(self._path)
