"""Helpers for listing files and writing marker files on any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace


def list_input_files(source: DataFrame) -> DataFrame:
    """List a freshly read source's input files in ``_metadata.file_path`` format; the list stays in the JVM."""
    spark = source.sparkSession
    paths = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        source._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).select(
        regexp_replace("value", r"^(\w+):///", "$1:/")
    )


class FileTree:
    """A Hadoop FileSystem wrapper rooted at a path. It never deletes or moves files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the root path, or the named entry under it, exists."""
        return self._system.exists(self._below(name))

    def is_file(self) -> bool:
        """Return whether the root path is a single file."""
        return self._system.isFile(self._below(""))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to the root path."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._below(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file. This is atomic even on object stores."""
        self._system.create(self._below(name)).close()

    def _below(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
