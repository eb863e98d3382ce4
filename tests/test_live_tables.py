"""Tests that incrementally maintained tables stay correct under any batching, ordering, replay or interruption."""

import os
import random
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from floorwave.plans import live
from floorwave.sources.files import FileTree
from floorwave.sources.keyed_table import KeyedTable
from floorwave.streaming.sample_tables import (
    ApSummaries,
    CoverageAlerts,
    CurrentSamples,
)
from floorwave.streaming.upload_tables import SyncedLogs
from tests.odd_tables import HEADER
from tests.support import (
    timestamp_after,
    append_table_file,
    make_df,
    sum_plan_metric,
    query,
    collect_sorted,
    make_samples_df,
)

STREAM_SOURCES = {
    "survey_ingest_stream": "scan_dumps",
    "stream_capture_log": "scan_dumps",
    "stream_run_progress": "scan_dumps",
    "stream_ap_signal_windows": "scan_records",
    "stream_point_status": "survey_samples",
    "stream_coverage_alerts": "survey_samples",
    "current_samples_upsert": "survey_samples",
    "ap_summary_incremental": "survey_samples",
}


def split_into_thirds(table: pa.Table) -> list[pa.Table]:
    chunk_size = len(table) // 3 + 1
    return [table.slice(index * chunk_size, chunk_size) for index in range(3)]


def inject_commit_failure(
    monkeypatch: pytest.MonkeyPatch, commits_allowed: int
) -> None:
    """Make a job fail after it has written a batch's files but before it commits them."""
    original_mark = FileTree.mark
    remaining_commits = iter(range(commits_allowed))

    def failing_mark(files: FileTree, name: str) -> None:
        if next(remaining_commits, None) is None:
            raise InterruptedError("stopped by the test")
        original_mark(files, name)

    monkeypatch.setattr(FileTree, "mark", failing_mark)


def test_session_is_appended_only_after_it_closes(spark, tmp_path, caplog):
    def ingest_record(record_id: int, captured: float, received: float) -> list[tuple]:
        record = {
            "record_id": record_id,
            "captured_at": timestamp_after(captured),
            "received_at": timestamp_after(received),
        }
        data_dir = append_table_file(tmp_path / "in", "scan_records", [record])
        sessions = live.stream_visit_sessions(
            spark, data_dir, output=str(tmp_path / "out"), with_open=False
        )
        return collect_sorted(sessions, "first_at", "last_at", "scan_count")

    assert ingest_record(1, captured=0, received=1) == []
    assert ingest_record(2, captured=10**7, received=3600) == []
    assert ingest_record(3, captured=30, received=3630) == []
    assert ingest_record(4, captured=3700, received=3700) == [
        (timestamp_after(0), timestamp_after(30), 2)
    ]
    assert ingest_record(5, captured=10, received=11) == [
        (timestamp_after(0), timestamp_after(30), 2)
    ]
    assert "sessions lacks its records" in caplog.text


def test_late_file_with_old_mtime_and_lower_ids_is_processed(spark, tmp_path):
    def run_jobs() -> list[tuple]:
        summary = live.ap_summary_incremental(spark, data_dir, output=str(tmp_path))
        current = live.current_samples_upsert(spark, data_dir, output=str(tmp_path))
        return collect_sorted(summary, "point_count", "avg_signal") + collect_sorted(
            current, "sample_id", "signal_avg"
        )

    data_dir = append_table_file(
        tmp_path / "in", "survey_samples", [{"sample_id": 10, "signal_avg": 80}]
    )
    assert run_jobs() == [(1, 80), (10, 80)]
    append_table_file(
        tmp_path / "in",
        "survey_samples",
        [{"sample_id": -5, "signal_avg": 20, "logged_at": timestamp_after(9)}],
    )
    os.utime(max(Path(data_dir).glob("*/*")), (10**9, 10**9))
    assert run_jobs() == [(2, 50), (-5, 20)]


def test_late_reading_retracts_and_adds_alerts(spark, tmp_path):
    alerts = CoverageAlerts(spark, str(tmp_path))

    def apply_batch(batch_id: str, *readings: tuple) -> list[tuple]:
        alerts.apply(
            make_samples_df(
                spark,
                [
                    {"logged_at": timestamp_after(seconds), "signal_avg": signal}
                    for seconds, signal in readings
                ],
            ),
            batch_id,
        )
        return collect_sorted(
            alerts.table.read(), "logged_at", "previous_type", "area_type"
        )

    assert apply_batch("0", (20, 50)) == [
        (timestamp_after(20), "Normal", "Weak Coverage")
    ]
    assert apply_batch("1", (10, 45)) == [
        (timestamp_after(10), "Normal", "Weak Coverage")
    ]
    assert apply_batch("2", (10, 80), (20, 60)) == []


def test_replays_are_idempotent_and_older_samples_do_not_overwrite_newer(
    spark, tmp_path
):
    newer = make_samples_df(
        spark, [{"sample_id": 1, "logged_at": timestamp_after(9), "signal_avg": 80}]
    )
    older = make_samples_df(spark, [{"sample_id": 2, "signal_avg": 40, "channel": "6"}])
    current = CurrentSamples(spark, str(tmp_path))
    summaries = ApSummaries(spark, str(tmp_path))
    for batch_id, samples in ("a", newer), ("b", older), ("a", newer):
        current.apply(samples, batch_id)
        summaries.apply(samples, batch_id)
    assert collect_sorted(current.table.read(), "sample_id", "channel") == [(1, None)]
    assert collect_sorted(summaries.table.read(), "point_count", "avg_signal") == [
        (2, 60)
    ]


def test_only_newer_readable_upload_replaces_rows_for_same_path(
    spark, tmp_path, caplog
):
    logs = SyncedLogs(spark, str(tmp_path))

    def apply_upload(file_id: int, received: int, csv_text: str) -> list[tuple]:
        logs.apply(
            make_df(
                spark,
                "sample_files",
                [
                    {
                        "file_id": file_id,
                        "received_at": timestamp_after(received),
                        "csv_text": csv_text,
                    }
                ],
            )
        )
        return collect_sorted(logs.samples.read(), "file_id", "signal_avg")

    assert apply_upload(1, 10, f"{HEADER}\n1,1,n,a,50\n1,2,n,a,51") == [
        (1, 50),
        (1, 51),
    ]
    assert apply_upload(2, 5, f"{HEADER}\n1,1,n,a,20") == [(1, 50), (1, 51)]
    assert apply_upload(3, 30, "three,fields,only") == [(1, 50), (1, 51)]
    assert "log.csv (bad_width, width 3)" in caplog.text
    assert apply_upload(4, 20, HEADER) == []


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    rng, expected = random.Random(13), {}
    for batch in range(7):
        table = KeyedTable(
            spark, str(tmp_path), "k int, v string", ["k"], compact_every=2
        )
        keys = rng.sample(range(12), 6)
        upserts, deletes = {
            key: rng.choice([None, f"v{batch}"]) for key in keys[:4]
        }, keys[4:]
        deletes_df = spark.createDataFrame([(key,) for key in deletes], "k int")
        table.commit(
            f"batch-{batch}",
            spark.createDataFrame(list(upserts.items()), "k int, v string"),
            deletes_df,
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert dict(collect_sorted(table.read())) == expected
    assert table.batches() == [f"batch-{batch}" for batch in range(7)]
    assert len(list(tmp_path.glob("*compacted"))) == 4
    lookup_keys = spark.createDataFrame([(key,) for key in (1, 4, 4, 9, 99)], "k int")
    assert dict(collect_sorted(table.lookup(lookup_keys, ["k"]))) == {
        key: expected[key] for key in (1, 4, 9) if key in expected
    }
    assert (
        dict(collect_sorted(table.lookup(spark.range(2000).toDF("k"), ["k"])))
        == expected
    )
    assert table.lookup(lookup_keys.where("k < 0"), ["k"]).isEmpty()


def test_lookup_with_thousands_of_keys_avoids_full_table_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "site long, item long", ["site", "item"])
    table.commit(
        "all",
        spark.range(1_000_000).selectExpr("id * 7919 % 100000 AS site", "id AS item"),
    )
    lookup_keys = (
        spark.range(100_000).toDF("site").where("site < 1500 OR site >= 98500")
    )
    matched = table.lookup(lookup_keys, ["site"])
    assert (
        len(matched.collect()) == 30_000
        and sum_plan_metric(matched, "FileSourceScanExec", "numOutputRows") < 150_000
    )
