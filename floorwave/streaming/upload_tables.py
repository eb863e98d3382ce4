"""Keep a sample table in sync with CSV logs that are re-uploaded as they grow."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from floorwave.operators.log_records import (
    explode_upload_lines,
    summarize_uploads_by_path,
)
from floorwave.runtime import materialize, alias_columns
from floorwave.sources.keyed_table import KeyedTable
from floorwave.sources.sample_logs import parse_logs, warn_unreadable
from floorwave.sources.tables import LOG_SCHEMA

_PATH_KEY = ["site_id", "file_path"]


class SyncedLogs:
    """``samples`` holds the records of each path's latest readable upload; ``uploads`` lists every upload and its layout."""

    def __init__(self, spark: SparkSession, output_dir: str):
        upload_schema = "site_id long, file_path string, file_id long"
        upload_key = [*_PATH_KEY, "file_id"]
        self.uploads = KeyedTable(
            spark,
            f"{output_dir}/uploads",
            f"{upload_schema}, received_at timestamp, layout string, width int",
            upload_key,
        )
        self.samples = KeyedTable(
            spark,
            f"{output_dir}/samples",
            f"{upload_schema}, line_no int, {LOG_SCHEMA}",
            [*upload_key, "line_no"],
        )

    def pending(self, files: DataFrame) -> DataFrame:
        """Return the files that have not been merged yet."""
        return files.join(self.uploads.read(), "file_id", "left_anti")

    def apply(self, files: DataFrame) -> None:
        """Merge a batch of uploads. ``uploads`` is committed last, so an interrupted batch stays pending."""
        logs = parse_logs(
            files.select(*_PATH_KEY, "file_id", "received_at"),
            explode_upload_lines(files),
        )
        warn_unreadable(logs.unreadable(), "file_path")
        new_uploads = logs.files.select(*self.uploads.columns)
        latest_uploads = materialize(
            summarize_uploads_by_path(
                new_uploads.unionByName(self.uploads.lookup(new_uploads, _PATH_KEY))
            )
        )
        stale_samples = self.samples.lookup(new_uploads, _PATH_KEY).join(
            latest_uploads, "file_id", "left_anti"
        )
        # The merge is idempotent, so the batch id does not need to be stable across retries.
        batch_id = uuid.uuid4().hex
        self.samples.commit(
            batch_id,
            logs.samples.join(latest_uploads, "file_id"),
            deletes=stale_samples,
        )
        self.uploads.commit(batch_id, new_uploads)

    def summary(self) -> DataFrame:
        """Return each path's upload count, current upload, stored row count and mean signal."""
        sample_stats = (
            self.samples.read()
            .groupBy(*_PATH_KEY)
            .agg(*alias_columns(stored_rows="count(*)", avg_signal="avg(signal_avg)"))
        )
        return (
            summarize_uploads_by_path(self.uploads.read())
            .join(sample_stats, _PATH_KEY, "left")
            .fillna(0, ["stored_rows"])
        )
