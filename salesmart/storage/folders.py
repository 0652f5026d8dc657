"""Folder and small-file operations using the Hadoop FileSystem API."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return each input file's URL-encoded path as ``address``, keeping the listing in the JVM."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    paths = jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toVector()
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    paths_ds = spark._jsparkSession.createDataset(paths, encoder)
    return DataFrame(paths_ds.toDF(), spark).toDF("address")


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path_class = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(location)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing if the target already exists."""
        target = self._child(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(target.toString())

    def _child(self, name: str):
        return self._path_class(self._path, name)


class TemporaryFolder(Folder):
    """A uniquely named temporary folder, deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
