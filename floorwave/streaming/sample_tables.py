"""Tables updated incrementally from the sample log. Input must already be filtered to usable samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from floorwave.algorithms.ordering import OrderedGroups
from floorwave.functions.coverage import NORMAL, area_type, is_unstable
from floorwave.runtime import alias_columns
from floorwave.settings import (
    ACCESS_POINT_KEY,
    DEFAULT_THRESHOLDS,
    POINT_KEY,
    AP_POINT_KEY,
    Thresholds,
)
from floorwave.sources.keyed_table import KeyedTable
from floorwave.streaming.merging import merge_aggregates, process_unseen_rows

_POINT_SCHEMA = "site_id long, ssid string, x double, y double"


class CurrentSamples:
    """The latest sample per access point and location, by ``logged_at`` with ``sample_id`` as the tiebreaker."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = KeyedTable(
            spark,
            f"{output_dir}/newest",
            "site_id long, x double, y double, ssid string, bssid string, sample_id long, run_id long, "
            "logged_at timestamp, signal_avg double, signal_std double, channel string",
            AP_POINT_KEY,
        )

    def apply(self, samples_df: DataFrame, batch_id: str) -> None:
        """Upsert a batch. A newer sample overwrites every column, even with nulls; an older one is ignored."""
        value_cols = [name for name in self.table.columns if name not in AP_POINT_KEY]
        latest_sample = max_by(struct(*value_cols), struct("logged_at", "sample_id"))
        merge_aggregates(
            self.table,
            batch_id,
            samples_df,
            **{name: latest_sample[name] for name in value_cols},
        )


class ApSummaries:
    """Running aggregates per access point. ``std_count`` is stored so ``avg_std`` can be updated incrementally."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = KeyedTable(
            spark,
            f"{output_dir}/figures",
            "site_id long, ssid string, bssid string, point_count long, avg_signal double, min_signal double, "
            "max_signal double, avg_std double, total_scan_count long, first_seen timestamp, last_seen timestamp, "
            "std_count long",
            ACCESS_POINT_KEY,
        )

    def apply(self, samples_df: DataFrame, batch_id: str) -> None:
        """Merge a batch without rereading earlier samples. Already committed batch IDs are skipped."""
        partial_agg_cols = alias_columns(
            point_count="1L",
            avg_signal="signal_avg",
            min_signal="signal_avg",
            max_signal="signal_avg",
            avg_std="signal_std",
            std_count="bigint(signal_std IS NOT NULL)",
            total_scan_count="coalesce(scan_count, 0)",
            first_seen="logged_at",
            last_seen="logged_at",
        )
        merge_aggregates(
            self.table,
            batch_id,
            samples_df.select(*ACCESS_POINT_KEY, *partial_agg_cols),
            point_count="sum(point_count)",
            avg_signal="sum(avg_signal * point_count) / sum(point_count)",
            min_signal="min(min_signal)",
            max_signal="max(max_signal)",
            avg_std="try_divide(sum(avg_std * std_count), sum(std_count))",
            std_count="sum(std_count)",
            total_scan_count="sum(total_scan_count)",
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
        )


class PointStatus:
    """The current coverage status of every point.

    State holds per-point aggregates and the access points seen at each point, so it does not grow with revisits.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        metrics_schema = "best_signal double, mean_std double, ap_count long, last_at timestamp, std_count long"
        self.table = KeyedTable(
            spark,
            f"{output_dir}/points",
            f"{_POINT_SCHEMA}, {metrics_schema}",
            POINT_KEY,
        )
        self._spots = KeyedTable(
            spark, f"{output_dir}/spots", f"{_POINT_SCHEMA}, bssid string", AP_POINT_KEY
        )
        self._thresholds = thresholds

    def apply(self, samples_df: DataFrame, batch_id: str) -> None:
        """Merge a batch. Distinct counts are not additive, so an access point is counted when first seen at a point."""
        partial_agg_cols = alias_columns(
            best_signal="signal_avg",
            mean_std="signal_std",
            std_count="bigint(signal_std IS NOT NULL)",
            last_at="logged_at",
        )

        def merge_point_aggregates(new_ap_points_df: DataFrame) -> None:
            ap_increments_df = new_ap_points_df.select(
                *POINT_KEY, *alias_columns(ap_count="1L")
            )
            merge_aggregates(
                self.table,
                batch_id,
                samples_df.select(*POINT_KEY, *partial_agg_cols).unionByName(
                    ap_increments_df, allowMissingColumns=True
                ),
                best_signal="max(best_signal)",
                mean_std="try_divide(sum(mean_std * std_count), sum(std_count))",
                std_count="sum(std_count)",
                ap_count="sum(ap_count)",
                last_at="max(last_at)",
            )

        process_unseen_rows(
            self._spots,
            batch_id,
            samples_df.select(*AP_POINT_KEY).distinct(),
            merge_point_aggregates,
        )

    def read(self) -> DataFrame:
        """Return each point's aggregates with its ``area_type`` and ``is_unstable`` flag."""
        area_type_col = area_type(col("best_signal"), self._thresholds)
        is_unstable_col = is_unstable("mean_std", self._thresholds)
        return (
            self.table.read()
            .drop("std_count")
            .withColumns({"area_type": area_type_col, "is_unstable": is_unstable_col})
        )


class CoverageAlerts:
    """One alert per reading that changes a point's area type. Every point's initial type is normal."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        reading_schema = f"{_POINT_SCHEMA}, logged_at timestamp, best_signal double"
        key_cols = [*POINT_KEY, "logged_at"]
        self.table = KeyedTable(
            spark,
            f"{output_dir}/alerts",
            f"{reading_schema}, area_type string, previous_type string",
            key_cols,
        )
        self._readings = KeyedTable(
            spark, f"{output_dir}/readings", reading_schema, key_cols
        )
        self._thresholds = thresholds

    def apply(self, samples_df: DataFrame, batch_id: str) -> None:
        """Merge a batch and recompute alerts for the affected points, since a late reading can retract an alert."""
        signals_df = samples_df.withColumnRenamed("signal_avg", "best_signal")
        changed_readings_df = merge_aggregates(
            self._readings, batch_id, signals_df, best_signal="max(best_signal)"
        )
        history_df = self._readings.lookup(changed_readings_df, POINT_KEY)
        alerts_df = (
            OrderedGroups.of(
                history_df.withColumn(
                    "area_type", area_type(col("best_signal"), self._thresholds)
                ),
                POINT_KEY,
                ["logged_at"],
            )
            .with_previous(previous_type="area_type")
            .rows()
            .fillna(NORMAL, ["previous_type"])
            .where("area_type != previous_type")
        )
        existing_alerts_df = self.table.lookup(changed_readings_df, POINT_KEY)
        upserts_df = alerts_df.join(existing_alerts_df, self.table.columns, "left_anti")
        self.table.commit(
            batch_id,
            upserts_df,
            deletes=existing_alerts_df.join(alerts_df, self.table.key, "left_anti"),
        )
