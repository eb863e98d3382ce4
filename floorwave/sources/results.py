"""Output writers. Each result is written to its own directory, which is overwritten on rerun."""

import logging
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import xxhash64

from floorwave.runtime import materialize, spread
from floorwave.settings import Keys
from floorwave.sources.files import FileTree
from floorwave.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

# RFC 4180 quoting, preserving leading and trailing whitespace. Names may contain newlines, which makes the files
# non-splittable (one task reads a whole file), so the number of records per file is capped.
CSV_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "maxRecordsPerFile": 500_000,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# For outputs with many small files. The v2 committer lets tasks commit their own files, which is safe if a retried
# task writes the same files. On local or mounted disks, skipping checksum files avoids doubling the file count.
SMALL_FILE_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": 2,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Keys = (), **options: object
) -> DataFrame:
    """Write a Parquet table with any extra writer options, and return it read back from storage."""
    _overwrite_writer(rows).options(**options).partitionBy(*partition_by).parquet(
        f"{folder}/{name}"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def write_csv(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write CSV files with headers and return the rows read back from storage.

    Reading the files in file name order preserves row order. An empty DataFrame produces one header-only file.
    """
    _overwrite_writer(rows).options(**CSV_WRITE_OPTIONS).csv(f"{folder}/{name}")
    return (
        rows.sparkSession.read.schema(rows.schema)
        .options(**CSV_WRITE_OPTIONS)
        .csv(f"{folder}/{name}")
    )


def write_texts(
    texts_df: DataFrame, folder: str, name: str, partition_by: Keys
) -> None:
    """Write each row's ``text`` as a UTF-8 file, partitioned by the ``partition_by`` columns."""
    writer = _overwrite_writer(
        spread(texts_df.select(*partition_by, "text"), xxhash64(*partition_by))
    ).options(**SMALL_FILE_WRITE_OPTIONS)
    writer.partitionBy(*partition_by).text(f"{folder}/{name}")


class SampleTable:
    """A Parquet table with idempotent appends: each ``key`` is appended once, even across failures and reruns.

    A visit may be only partially uploaded when its samples are appended. Samples later recomputed from more
    scans are upserted into the ``_revised`` subdirectory and override the originals in :meth:`read`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Keys):
        self._spark = spark
        self._files = FileTree(spark, path)
        self._schema = schema
        self._key = list(key)

    def append(self, samples_df: DataFrame) -> DataFrame:
        """Write new and revised rows from the full sample set, creating the table if needed; return :meth:`read`."""
        if self._files.exists():
            existing_df = self.read().selectExpr(
                *self._key, "scan_count AS stored_scans", "true AS is_stored"
            )
            joined_df = samples_df.join(existing_df, self._key, "left")
            changes_df = materialize(
                joined_df.where("is_stored IS NULL OR scan_count > stored_scans")
            )
            if revised_count := changes_df.where("is_stored").count():
                log.info(
                    "%d stored samples have more scans now; see %s/_revised",
                    revised_count,
                    self._files.path,
                )
                self._revised().commit(uuid.uuid4().hex, changes_df.where("is_stored"))
            samples_df = changes_df.where("is_stored IS NULL").select(
                *samples_df.columns
            )
        samples_df.write.mode("append").parquet(self._files.path)
        return self.read()

    def read(self) -> DataFrame:
        """Return one row per key, with revisions applied."""
        if not self._files.exists():
            return self._spark.createDataFrame([], self._schema)
        appended_df = self._spark.read.schema(self._schema).parquet(self._files.path)
        if not self._files.exists("_revised"):
            return appended_df
        revised_df = self._revised().read()
        return revised_df.unionByName(
            appended_df.join(revised_df, self._key, "left_anti")
        )

    def _revised(self) -> KeyedTable:
        return KeyedTable(
            self._spark, f"{self._files.path}/_revised", self._schema, self._key
        )


def _overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
