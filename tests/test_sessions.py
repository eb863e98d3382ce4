"""Tests that streaming sessions keep little state and are written exactly once across split or replayed batches."""

import os
import random

import pyarrow.parquet as pq
import pytest

from floorwave.plans import live
from tests.support import timestamp_after, append_table_file, query, collect_sorted


def make_record(record_id: int, offset_seconds: float, **overrides) -> dict:
    return {
        "record_id": record_id,
        "captured_at": timestamp_after(offset_seconds),
        "received_at": timestamp_after(offset_seconds),
        **overrides,
    }


def test_closed_backlog_sessions_are_not_kept_in_state(spark, tmp_path):
    record_ids = random.Random(3).sample(range(2**60), 40_000)
    backlog = [
        make_record(record_id, index * 20, x=index // 5)
        for index, record_id in enumerate(record_ids)
    ]
    data_dir = append_table_file(
        tmp_path / "in", "scan_records", backlog + backlog[::7]
    )
    sessions = live.stream_visit_sessions(spark, data_dir, output=str(tmp_path / "out"))
    assert collect_sorted(sessions, "scan_count") == [(5,)] * 8000
    output_dir = tmp_path / "out" / "visit_sessions"
    state_files = [
        file
        for file in output_dir.rglob("*")
        if file.is_file() and output_dir / "sessions" not in file.parents
    ]
    assert sum(file.stat().st_size for file in state_files) < 100_000


def test_legacy_output_layout_is_rejected(spark, tmp_path):
    (tmp_path / "out" / "visit_sessions" / "sessions" / "_spark_metadata").mkdir(
        parents=True
    )
    data_dir = append_table_file(tmp_path / "in", "scan_records", [make_record(1, 0)])
    with pytest.raises(ValueError, match="start a new output folder"):
        live.stream_visit_sessions(spark, data_dir, output=str(tmp_path / "out"))
