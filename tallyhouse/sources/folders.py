"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = path.rstrip("/")
        self._own: set[str] = set()

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches the glob ``pattern``."""
        return self.last(pattern) is not None

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching the glob ``pattern``, or None if nothing matches."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching the glob ``pattern``, keyed by file name."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return {match.getPath().getName(): match.getLen() for match in matches}

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, draft_name: str) -> None:
        """Create a file atomically by writing to ``draft_name`` and renaming it. Raise if ``name`` already exists."""
        temp_path = self._child(draft_name)
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())
        self._own.add(name)

    def write_parquet(self, name: str, df: DataFrame) -> dict[str, int]:
        """Write ``df`` to a new subdirectory and return file sizes in bytes by relative path. Raise if it exists."""
        df.write.parquet(f"{self._location}/{name}")
        self._own.add(name)
        return {
            f"{name}/{file}": size
            for file, size in self.sizes(f"{name}/*.parquet").items()
        }

    def remove_own(self, name: str) -> None:
        """Delete an entry created by this instance, or a file inside one. Raise ``PermissionError`` otherwise."""
        if name.partition("/")[0] not in self._own or ".." in name:
            raise PermissionError(f"{name} was not made by this job")
        self._files.delete(self._child(name), True)
        self._own.discard(name)

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, name)


class TempFolder(Folder):
    """A uniquely named temporary directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        if self._files.exists(self._path) or not self._files.mkdirs(self._path):
            raise OSError(f"cannot create the new folder {self.path}")
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
