"""Sessionize streaming scan records that have no visit ids: an inactivity gap closes a session.

The stream appends each session once the watermark guarantees that no more records can belong to it. Only new
data advances the watermark. Each batch advances it first, so sessions that start and close within a backlog
cost one shuffle and are never written to state. The state passed to the next batch holds only the records
after the watermark (roughly the last hour) and one row for each session that spans it.
Open sessions are computed on demand from the latest records.
"""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnull,
    lag,
    last,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from floorwave.functions.numbers import round_two_decimals
from floorwave.functions.times import arrived_late, exceeds_time_gap
from floorwave.operators.scans import STOP_KEY, validate_records
from floorwave.runtime import (
    HASH_COLUMN,
    materialize,
    alias_columns,
    release_staged_tables,
    scratch,
    repartition_by_hash,
    stage_table,
)
from floorwave.settings import LATE_AFTER_SECONDS, VISIT_GAP_SECONDS
from floorwave.sources.files import FileTree
from floorwave.sources.tables import SCHEMAS
from floorwave.streaming.feeds import AVAILABLE_NOW, TriggerConfig, start

log = logging.getLogger(__name__)

_OUT_OF_ORDER_MARKER = "_OUT_OF_ORDER"
_MICROS_PER_SECOND = 1_000_000

_SESSION_KEY = (*STOP_KEY, "ssid", "bssid")
_SIGNAL_COLUMNS = ("signal_avg", "signal_min", "signal_max", "signal_std")
_SESSION_SCHEMA = (
    "site_id bigint, run_id bigint, x double, y double, ssid string, bssid string, first_at timestamp, "
    "last_at timestamp, signal_avg double, signal_min double, signal_max double, signal_std double, "
    "scan_count bigint, channel string, radio_type string"
)
# Publish each task's output on task commit, so a killed job leaves no pending files for the next job to commit unnoticed.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class _Commit(NamedTuple):
    """A committed batch: its id, the name of its state directory, and its watermark in microseconds."""

    batch: int = -1
    state: str | None = None
    watermark: int = -(2**63)


def aggregate_session_samples(
    records: DataFrame, gap_seconds: int, late_seconds: int
) -> DataFrame:
    """Return one sample per session of an access point at a stop. For streaming input, see :class:`SessionLog`."""
    return _round_signals(
        _sessionize(records.where(~arrived_late(late_seconds)), gap_seconds)
    )


class SessionLog:
    """Two append-only tables in one directory: the closed ``sessions`` and the ``late_records`` excluded from them."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap_seconds: int = VISIT_GAP_SECONDS,
        late_seconds: int = LATE_AFTER_SECONDS,
    ):
        self._spark = spark
        self._folder = output_dir
        self._files = FileTree(spark, output_dir)
        self._gap_seconds = gap_seconds
        self._late_seconds = late_seconds
        self._own_state: list[DataFrame] = []

    def follow(
        self, records: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> DataFrame:
        """Stream scan records into both tables and return the sessions stored so far."""

        def configure_sessions_sink(writer: DataStreamWriter) -> DataStreamWriter:
            return writer.foreachBatch(self._apply)

        def configure_late_records_sink(writer: DataStreamWriter) -> DataStreamWriter:
            return writer.format("parquet").option(
                "path", f"{self._folder}/late_records"
            )

        if self._files.exists("sessions/_spark_metadata"):
            raise ValueError(
                f"{self._folder} holds its open sessions in an older form; start a new output folder."
            )
        self._files.mark("sessions/_BEGUN")
        is_late = arrived_late(self._late_seconds)
        checkpoint_dir = f"{self._folder}/checkpoints"
        queries = [
            start(
                records.where(~is_late).drop("visit_id", "scan_no"),
                configure_sessions_sink,
                f"{checkpoint_dir}/sessions",
                trigger,
            ),
            start(
                records.where(is_late),
                configure_late_records_sink,
                f"{checkpoint_dir}/late_records",
                trigger,
            ),
        ]
        try:
            # Poll both queries so that a failure in either is raised even while the other is still running.
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(5)
                ]
        finally:
            for query in queries:
                query.stop()
        if late_count := self.late_records().count():
            log.warning(
                "%d records came too late for their sessions; see %s/late_records",
                late_count,
                self._folder,
            )
        return self.closed()

    def closed(self) -> DataFrame:
        """Return the committed sessions, excluding any written by a running or interrupted batch."""
        return self._stored().where(self._closed_by(self._last_commit().watermark))

    def with_open(self, closed_sessions: DataFrame, records: DataFrame) -> DataFrame:
        """Union the ``closed_sessions`` returned by :meth:`follow` with the sessions still open in ``records``.

        Sessions close in order of end time, so the open ones are those that end after the last closed one.
        Records are read only far enough back to cover the start of every open session. If a file has ever
        arrived after its sessions were closed, all sessions are recomputed from the records instead.
        """
        closed_until = closed_sessions.agg(unix_micros(F.max("last_at"))).first()[0]
        if closed_until is None or self._files.exists(_OUT_OF_ORDER_MARKER):
            return aggregate_session_samples(
                records, self._gap_seconds, self._late_seconds
            )
        lookback_micros = (self._late_seconds + self._gap_seconds) * _MICROS_PER_SECOND
        while True:
            cutoff = closed_until - lookback_micros
            recent_records = records.where(
                col("captured_at") >= timestamp_micros(lit(cutoff))
            )
            sessions = aggregate_session_samples(
                recent_records, self._gap_seconds, self._late_seconds
            )
            open_sessions = materialize(
                sessions.where(unix_micros("last_at") > closed_until)
            )
            if open_sessions.where(
                unix_micros("first_at")
                <= cutoff + self._gap_seconds * _MICROS_PER_SECOND
            ).isEmpty():
                return closed_sessions.unionByName(open_sessions)
            lookback_micros *= 8

    def late_records(self) -> DataFrame:
        """Return the deduplicated records that were received too long after capture."""
        return (
            self._spark.read.schema(SCHEMAS["scan_records"])
            .parquet(f"{self._folder}/late_records")
            .distinct()
        )

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_SESSION_SCHEMA).parquet(
            f"{self._folder}/sessions"
        )

    def _closed_by(self, watermark: int) -> Column:
        return (
            unix_micros("last_at") + self._gap_seconds * _MICROS_PER_SECOND <= watermark
        )

    def _last_commit(self) -> _Commit:
        name_parts = (
            name.removeprefix("commits/").split("_")
            for name in self._files.find("commits/[0-9]*")
        )
        return max(
            (
                _Commit(int(batch_id), state_id, int(watermark))
                for batch_id, state_id, watermark in name_parts
            ),
            default=_Commit(),
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the sessions closed by a micro-batch of on-time records and save the state for the next batch."""
        last_commit = self._last_commit()
        if batch_id <= last_commit.batch:
            return
        records, open_sessions = batch_df, None
        if last_commit.state:
            state_dir = f"{self._folder}/state/{last_commit.state}"
            records = batch_df.unionByName(
                self._spark.read.schema(batch_df.schema).parquet(
                    f"{state_dir}/waiting/*"
                )
            )
            open_sessions = self._spark.read.schema(_SESSION_SCHEMA).parquet(
                f"{state_dir}/begun/*"
            )
        watermark, is_out_of_order = self._advance(last_commit.watermark, records)
        if is_out_of_order:
            self._note_disorder()
        captured_micros = unix_micros("captured_at")
        is_closed = self._closed_by(watermark)
        state_id = uuid.uuid4().hex
        ready_records = records.where(
            (captured_micros > last_commit.watermark) & (captured_micros <= watermark)
        )
        with scratch() as persist:
            sessions = persist(
                _sessionize(ready_records, self._gap_seconds, open_sessions)
            )
            self._append(
                _round_signals(sessions.where(is_closed)),
                batch_id,
                last_commit.watermark,
            )
            state_tables = [
                stage_table(
                    records.where(captured_micros > watermark).distinct(),
                    within=f"{self._folder}/state/{state_id}/waiting",
                ),
                stage_table(
                    sessions.where(~is_closed),
                    within=f"{self._folder}/state/{state_id}/begun",
                ),
            ]
        self._files.mark(f"commits/{batch_id}_{state_id}_{watermark}")
        release_staged_tables(*self._own_state)
        self._own_state = state_tables

    def _advance(self, watermark: int, records: DataFrame) -> tuple[int, bool]:
        """Return the next watermark and whether any buffered or new ``records`` are at or before the current one.

        The watermark tracks the earlier of the latest capture time and the latest arrival time, so a scanner
        whose clock runs ahead cannot close other scanners' sessions. The records with the latest of either
        timestamp always stay buffered, so the watermark never moves backwards.
        """
        latest_micros = unix_micros(least(F.max("captured_at"), F.max("received_at")))
        next_watermark = greatest(
            latest_micros - (self._late_seconds + 1) * _MICROS_PER_SECOND,
            lit(watermark),
        )
        return records.agg(
            next_watermark, count_if(unix_micros("captured_at") <= watermark) > 0
        ).first()

    def _append(
        self, closed_sessions: DataFrame, batch_id: int, previous_watermark: int
    ) -> None:
        """Append a batch's sessions idempotently: a retry skips those that an earlier attempt already wrote."""
        if self._files.exists(f"appends/{batch_id}"):
            existing_sessions = self._stored().where(
                ~self._closed_by(previous_watermark)
            )
            join_condition = [
                closed_sessions[name].eqNullSafe(existing_sessions[name])
                for name in (*_SESSION_KEY, "first_at")
            ]
            closed_sessions = closed_sessions.join(
                existing_sessions, join_condition, "left_anti"
            )
        else:
            self._files.mark(f"appends/{batch_id}")
        closed_sessions.write.options(**_TASK_COMMIT_OPTIONS).parquet(
            f"{self._folder}/sessions", mode="append"
        )

    def _note_disorder(self) -> None:
        if not self._files.exists(_OUT_OF_ORDER_MARKER):
            self._files.mark(_OUT_OF_ORDER_MARKER)
            log.warning(
                "A file landed after others that were received over an hour later, so %s/sessions lacks its "
                "records. Results now come from all records; start a new output folder to rebuild the table.",
                self._folder,
            )


def _sessionize(
    records: DataFrame, gap_seconds: int, open_sessions: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``records`` into unrounded sessions, extending any ``open_sessions``, which must precede all records.

    Duplicate records belong to the same session, so one sort serves both deduplication and gap detection.
    """
    valid_records = validate_records(records).where("status = 'valid'")
    readings = valid_records.select(
        *_SESSION_KEY, "captured_at", "record_id", "signal", "channel", "radio_type"
    )
    if open_sessions is not None:
        record_columns = alias_columns(
            captured_at="last_at",
            signal="signal_avg",
            so_far=struct("scan_count", *_SIGNAL_COLUMNS),
        )
        state_rows = open_sessions.select(
            *_SESSION_KEY, "first_at", "channel", "radio_type", *record_columns
        )
        readings = readings.unionByName(state_rows, allowMissingColumns=True)
    first_at = (
        "captured_at" if open_sessions is None else "coalesce(first_at, captured_at)"
    )
    window_spec = Window.partitionBy(HASH_COLUMN, *_SESSION_KEY).orderBy(
        "captured_at", "record_id"
    )
    is_session_start = isnull("previous_at") | exceeds_time_gap(
        "previous_at", "captured_at", gap_seconds
    )
    session_start = when(
        is_session_start,
        struct(*alias_columns(first_at=first_at), "channel", "radio_type"),
    )
    agg_exprs = _session_agg_exprs(continued=open_sessions is not None)
    return (
        repartition_by_hash(readings, _SESSION_KEY)
        .withColumns(
            {
                "previous_at": lag("captured_at").over(window_spec),
                "previous": lag("record_id").over(window_spec),
            }
        )
        .where("NOT (captured_at <=> previous_at AND record_id <=> previous)")
        .withColumn(
            "opening",
            last(session_start, True).over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(
            HASH_COLUMN,
            *_SESSION_KEY,
            "opening.first_at",
            "opening.channel",
            "opening.radio_type",
        )
        .agg(*alias_columns(last_at="max(captured_at)", **agg_exprs))
        .select(
            *_SESSION_KEY, "first_at", "last_at", *agg_exprs, "channel", "radio_type"
        )
    )


def _session_agg_exprs(continued: bool) -> dict[str, str]:
    """Return the SQL aggregate expressions for a session.

    In a ``continued`` session, one row represents all earlier records: its ``signal`` is their mean and
    ``so_far`` holds their statistics.
    """
    base_exprs = {
        "signal_avg": "avg(signal)",
        "signal_min": "min(signal)",
        "signal_max": "max(signal)",
        "signal_std": "stddev_pop(signal)",
        "scan_count": "count(*)",
    }
    if not continued:
        return base_exprs
    extra_count = "(max(so_far.scan_count) - 1)"
    mean_delta = "(max(so_far.signal_avg) - avg(signal))"
    total_count = f"(count(*) + {extra_count})"
    within_sum_sq = "count(*) * var_pop(signal) + max(so_far.scan_count * pow(so_far.signal_std, 2))"
    between_sum_sq = f"pow({mean_delta}, 2) * count(*) * {extra_count} / {total_count}"
    pooled_exprs = {
        "signal_avg": f"avg(signal) + {mean_delta} * {extra_count} / {total_count}",
        "signal_min": "min(coalesce(so_far.signal_min, signal))",
        "signal_max": "max(coalesce(so_far.signal_max, signal))",
        "signal_std": f"sqrt(({within_sum_sq} + {between_sum_sq}) / {total_count})",
        "scan_count": total_count,
    }
    return {
        name: f"coalesce({pooled_exprs[name]}, {base_exprs[name]})"
        for name in base_exprs
    }


def _round_signals(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {name: round_two_decimals(name) for name in _SIGNAL_COLUMNS}
    )
