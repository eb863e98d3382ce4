"""Tables updated incrementally from incoming scan dumps and scan records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from floorwave.functions.times import arrived_late
from floorwave.operators.dumps import (
    count_records,
    parse_dump_readings,
    aggregate_dump_readings,
)
from floorwave.operators.scans import get_valid_records
from floorwave.runtime import join_hot, alias_columns, repartition_if_small
from floorwave.settings import ACCESS_POINT_KEY, SAMPLE_KEY
from floorwave.sources.keyed_table import KeyedTable
from floorwave.sources.tables import VISIT_SAMPLE_SCHEMA
from floorwave.streaming.merging import merge_aggregates, process_unseen_rows


class VisitSamples:
    """One sample per visit and access point. A visit is re-aggregated from its readings when more dumps arrive."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = KeyedTable(
            spark, f"{output_dir}/samples", VISIT_SAMPLE_SCHEMA, SAMPLE_KEY
        )
        self._readings = KeyedTable(
            spark,
            f"{output_dir}/readings",
            "site_id long, visit_id long, x double, y double, dump_id long, entry_no int, "
            "ssid string, bssid string, signal double, channel string, radio_type string",
            ["visit_id", "dump_id", "entry_no"],
        )

    def apply(self, dumps_df: DataFrame, batch_id: str) -> None:
        """Merge a batch of scan dumps."""
        readings_df = parse_dump_readings(dumps_df).where("signal IS NOT NULL")
        upserted_df = self._readings.commit(batch_id, readings_df)
        self.table.commit(
            batch_id,
            aggregate_dump_readings(self._readings.lookup(upserted_df, ["visit_id"])),
        )


class CaptureCounts:
    """Counts of scans, empty scans, records and late uploads per site and tumbling window of capture time."""

    COUNTS = ("scans", "empty_scans", "record_count", "late_scans")

    def __init__(
        self, spark: SparkSession, output_dir: str, window: str = "10 minutes"
    ):
        schema = "site_id long, window_start timestamp, " + ", ".join(
            f"{name} long" for name in self.COUNTS
        )
        self.table = KeyedTable(
            spark, f"{output_dir}/counts", schema, ["window_start", "site_id"]
        )
        self._seen = _open_seen_ids_table(spark, output_dir, "dump_id")
        self._window = window

    def apply(self, dumps_df: DataFrame, batch_id: str) -> None:
        """Merge a batch of scan dumps. Records are counted before deduplication, which shuffles counts, not text."""
        count_cols = alias_columns(
            record_count=count_records(col("dump_text")),
            late_scans=arrived_late().cast("long"),
        )
        scans_df = (
            repartition_if_small(dumps_df, "dump_id")
            .select("dump_id", "site_id", "captured_at", *count_cols)
            .distinct()
        )
        process_unseen_rows(
            self._seen,
            batch_id,
            scans_df,
            lambda unseen_df: self._add(unseen_df, batch_id),
        )

    def _add(self, scans_df: DataFrame, batch_id: str) -> None:
        window_start = F.window("captured_at", self._window)["start"]
        windowed_df = scans_df.select(
            "*",
            *alias_columns(
                window_start=window_start,
                scans="1L",
                empty_scans="bigint(record_count = 0)",
            ),
        )
        merge_aggregates(
            self.table,
            batch_id,
            windowed_df,
            **{name: F.sum(name) for name in self.COUNTS},
        )


class RunProgress:
    """The progress of each survey run against its plan in ``runs_df``."""

    def __init__(self, spark: SparkSession, output_dir: str, runs_df: DataFrame):
        self.table = KeyedTable(
            spark,
            f"{output_dir}/runs",
            "run_id long, scans long, visits long, complete_visits long, planned_visits int, finished boolean, "
            "last_at timestamp, last_x double, last_y double",
            ["run_id"],
        )
        self._scans = KeyedTable(
            spark,
            f"{output_dir}/scans",
            "run_id long, dump_id long, visit_id long, scan_no int, captured_at timestamp, x double, y double",
            ["run_id", "dump_id"],
        )
        self._plans = runs_df.select(
            "run_id", "repeat_scans", *alias_columns(planned_visits="num_samples")
        )

    def apply(self, dumps_df: DataFrame, batch_id: str) -> None:
        """Merge a batch of scan dumps."""
        upserted_df = self._scans.commit(
            batch_id, dumps_df.select(*self._scans.columns).distinct()
        )
        progress_df = (
            self._scans.lookup(upserted_df, ["run_id"])
            .groupBy("run_id", "visit_id")
            .agg(
                *alias_columns(
                    dumps="count(*)",
                    scan_nos="count(DISTINCT scan_no)",
                    last="max((captured_at, dump_id, x, y))",
                )
            )
            .transform(join_hot, self._plans, ["run_id"], "left")
            .groupBy("run_id", "planned_visits")
            .agg(
                *alias_columns(
                    scans="sum(dumps)",
                    visits="count(*)",
                    complete_visits="sum(int(scan_nos >= repeat_scans))",
                    finished="count(*) >= planned_visits",
                    last_at="max(last).captured_at",
                    last_x="max(last).x",
                    last_y="max(last).y",
                )
            )
        )
        self.table.commit(batch_id, progress_df)


class SignalWindows:
    """Raw signal statistics per access point over sliding windows of capture time."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        window: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        self.table = KeyedTable(
            spark,
            f"{output_dir}/windows",
            "site_id long, ssid string, bssid string, window_start timestamp, "
            "record_count long, signal_avg double, signal_min double, signal_max double",
            ["window_start", *ACCESS_POINT_KEY],
        )
        self._seen = _open_seen_ids_table(spark, output_dir, "record_id")
        self._window, self._slide = window, slide

    def apply(self, records_df: DataFrame, batch_id: str) -> None:
        """Merge a batch of scan records."""
        valid_df = get_valid_records(records_df, "site_id", "captured_at")
        process_unseen_rows(
            self._seen,
            batch_id,
            valid_df,
            lambda unseen_df: self._add(unseen_df, batch_id),
        )

    def _add(self, records_df: DataFrame, batch_id: str) -> None:
        window_start = F.window("captured_at", self._window, self._slide)["start"]
        partial_agg_cols = alias_columns(
            record_count="1L",
            signal_avg="signal",
            signal_min="signal",
            signal_max="signal",
        )
        merge_aggregates(
            self.table,
            batch_id,
            records_df.select(
                *ACCESS_POINT_KEY, window_start.alias("window_start"), *partial_agg_cols
            ),
            record_count="sum(record_count)",
            signal_avg="sum(signal_avg * record_count) / sum(record_count)",
            signal_min="min(signal_min)",
            signal_max="max(signal_max)",
        )


def _open_seen_ids_table(
    spark: SparkSession, output_dir: str, id_column: str
) -> KeyedTable:
    """Open the table of processed IDs used for deduplication across batches.

    Duplicates share the same capture time, so each batch only needs to be checked against its own time range.
    """
    return KeyedTable(
        spark,
        f"{output_dir}/seen",
        f"captured_at timestamp, {id_column} long",
        ["captured_at", id_column],
    )
