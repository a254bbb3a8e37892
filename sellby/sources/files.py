"""I/O for small control files (markers, commit records, headers) on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class ControlFiles:
    """Read and write small text files through the Hadoop FileSystem API. Not used for table data."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def is_file(self, path: str) -> bool:
        file_system, hadoop_path = self._locate(path)
        return (
            file_system.exists(hadoop_path)
            and file_system.getFileStatus(hadoop_path).isFile()
        )

    def stamp(self, path: str) -> tuple[int, int]:
        """Return the file's size and modification time."""
        file_system, hadoop_path = self._locate(path)
        status = file_system.getFileStatus(hadoop_path)
        return status.getLen(), status.getModificationTime()

    def make_folder(self, path: str) -> None:
        file_system, hadoop_path = self._locate(path)
        file_system.mkdirs(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        file_system, hadoop_path = self._locate(directory)
        if not file_system.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )

    def read(self, path: str) -> str | None:
        """Return the file's contents, or None if it does not exist."""
        file_system, hadoop_path = self._locate(path)
        if not file_system.exists(hadoop_path):
            return None
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, path: str, text: str) -> None:
        file_system, hadoop_path = self._locate(path)
        stream = file_system.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write(temp_path, text)
        file_system, hadoop_path = self._locate(path)
        if file_system.exists(hadoop_path) or not file_system.rename(
            self._path(temp_path), hadoop_path
        ):
            raise FileExistsError(f"{path} was written by another run")
