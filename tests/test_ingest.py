"""Tests for ingesting scan dumps and CSV logs into samples. All dumps and logs here are synthetic."""

import csv
import io
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, substring_index

from floorwave.operators.dumps import count_records, parse_dumps
from floorwave.plans import ingest
from floorwave.runtime import default_settings, get_partition_count
from floorwave.sources.sample_logs import append_to_logs, read_logs, unpack_uploads
from floorwave.sources.tables import LOG_COLUMNS
from tests.odd_tables import HEADER
from tests.support import (
    assert_rows_equal,
    append_table_file,
    read_data_files,
    make_df,
    query,
    collect_sorted,
)

SAMPLE_DUMP = """
BSSID 9 : cut-off
SSID 1 : office
    BSSID 1 : a1
         Signal     : 10%
         Signal     : 78%
         Radio type : 802.11n
         Channel    : 6
         Channel load : 9 %
    BSSID 2 : a2
SSID 2 :
    Signal : 33%
    BSSID 1 : hidden
SSID 3 : guest: floor 2
    BSSID 1 : b1
         Channel :
"""
FIELDS = ("entry_no", "ssid", "bssid", "signal_text", "channel", "radio_type")


def make_scan_text(signal: int) -> str:
    return f"SSID 1 : net\nBSSID 1 : ap\nSignal : {signal}%"


def test_records_use_preceding_ssid_in_english_and_chinese_dumps(spark):
    chinese_dump = (
        SAMPLE_DUMP.replace("Signal", "信号")
        .replace("Radio type", "无线电类型")
        .replace("Channel", "信道")
    )
    dumps = make_df(
        spark,
        "scan_dumps",
        [{"dump_text": SAMPLE_DUMP}, {"dump_text": chinese_dump.replace("\n", "\r\n")}],
    )
    expected = [
        (2, "office", "a1", "78%", "6", "802.11n"),
        (3, "office", "a2", "33%", None, None),
        (5, "guest: floor 2", "b1", None, "", None),
    ]
    assert_rows_equal(parse_dumps(dumps).select(*FIELDS), expected * 2)
    assert_rows_equal(dumps.select(count_records(col("dump_text"))), [(3,), (3,)])


def test_carry_attribution_assigns_last_access_point_to_next_ssid(spark):
    dumps = make_df(spark, "scan_dumps", [{"dump_text": SAMPLE_DUMP}])
    assert collect_sorted(
        parse_dumps(dumps, "carry"), "entry_no", "ssid", "bssid", "own_ssid"
    ) == [
        (1, "office", "cut-off", None),
        (2, "office", "a1", "office"),
        (4, "guest: floor 2", "hidden", None),
        (5, "guest: floor 2", "b1", "guest: floor 2"),
    ]
    with pytest.raises(ValueError, match="attribution"):
        parse_dumps(dumps, "next")


def test_large_dump_round_trips(spark):
    records = [
        (n + 1, f"net {n // 7}", f"ap{n}", f"{n % 100}%", str(n % 13), "802.11ax")
        for n in range(30_000)
    ]
    text = "".join(
        f"SSID {n} : {ssid}\n" * (n % 7 == 1)
        + f" BSSID {n}: {bssid}\n Signal: {signal}\n Channel: {channel}\n Radio type: {radio}\n"
        for n, ssid, bssid, signal, channel, radio in records
    )
    assert_rows_equal(
        parse_dumps(make_df(spark, "scan_dumps", [{"dump_text": text}])).select(
            *FIELDS
        ),
        records,
    )


def test_ingest_logs_empty_scans_and_appends_each_visit_once(spark, tmp_path, caplog):
    first_visit_dumps = [
        {"scan_no": n, "dump_text": text}
        for n, text in enumerate(
            [make_scan_text(70), None, "", "error", make_scan_text(75)], 1
        )
    ]
    data_dir = append_table_file(
        tmp_path / "in", "scan_dumps", [*first_visit_dumps, {"visit_id": 2}]
    )
    output = tmp_path / "out"

    def run_ingest() -> list[tuple]:
        return collect_sorted(
            ingest.survey_ingest(spark, data_dir, output=str(output)),
            "visit_id",
            "signal_avg",
            "signal_std",
            "scan_count",
        )

    assert run_ingest() == run_ingest() == [(1, 72.5, 2.5, 2)]
    assert "4 scans failed" in caplog.text and "1 visits gave no samples" in caplog.text
    visit_log = collect_sorted(
        pq.read_table(output / "visit_log"),
        "visit_id",
        "empty_scans",
        "logged_rows",
        "level",
    )
    assert visit_log == [(1, 3, 1, "INFO"), (2, 1, 0, "WARNING")]
    assert collect_sorted(ingest.capture_log(spark, data_dir), "records_per_scan") == [
        ([0],),
        ([1, 0, 0, 0, 1],),
    ]

    append_table_file(
        tmp_path / "in",
        "scan_dumps",
        [{"dump_id": 9, "visit_id": 3, "dump_text": make_scan_text(40)}],
    )
    assert run_ingest() == [(1, 72.5, 2.5, 2), (3, 40, 0, 1)]


def test_partial_visit_is_updated_when_remaining_scans_arrive(spark, tmp_path):
    def ingest_dump(dump_id: int, signal: int) -> list[tuple]:
        data_dir = append_table_file(
            tmp_path / "in",
            "scan_dumps",
            [{"dump_id": dump_id, "dump_text": make_scan_text(signal)}],
        )
        return collect_sorted(
            ingest.survey_ingest(spark, data_dir, output=str(tmp_path)),
            "signal_avg",
            "scan_count",
        )

    assert [
        ingest_dump(1, 80),
        ingest_dump(2, 20),
        ingest_dump(2, 20),
        ingest_dump(3, 20),
    ] == [[(80, 1)], [(50, 2)], [(50, 2)], [(40, 3)]]
    assert pq.read_table(tmp_path / "ingested_samples").num_rows == 1


def test_rejected_records_are_written_to_separate_partition_with_raw_values(
    spark, tmp_path
):
    records = [
        {"record_id": 1, "ssid": " net "},
        {"record_id": 1, "ssid": " net "},
        {"ssid": "\t"},
        {"signal_text": "78d"},
    ]
    ingest.validate_scan_records(
        spark,
        append_table_file(tmp_path, "scan_records", records),
        output=str(tmp_path),
    )
    valid, rejected = (
        pq.read_table(tmp_path / f"checked_records/outcome={outcome}")
        for outcome in ("valid", "rejected")
    )
    assert collect_sorted(valid, "record_id", "ssid", "signal_value", "copies") == [
        (1, "net", 70, 2)
    ]
    assert collect_sorted(rejected, "status", "raw_ssid", "signal_text") == [
        ("bad_signal", "net", "78d"),
        ("no_ssid", "\t", "70%"),
    ]


def test_read_logs_handles_mixed_schemas(spark, tmp_path):
    files = {
        "current.csv": f"\N{BOM}{HEADER}\r\n1,2,004170,ap,50,40,60,bad,5,6,n\r\nx,2,net,ap,50\r\n",
        "sub folder/any order.csv": "bssid,note,signal_avg,y,ssid,x\n\nap,hello,51,2,NA,1",
        "旧 #11 100%.csv": "1,2,net,ap,52,40,60,1.5,5,6,n\n",
        "old10.csv": "1,2,net,ap,53,40,60,5,6,n\n",
        "unknown header.csv": "a,b,c,d,e,f,g,h,i,j,k\n1,2,net,ap,54\n",
        "nine.csv": "1,2,net,ap,55,40,60,5,6\n",
        "ragged.csv": "x,y,ssid,bssid,signal_avg\n1,2,net,ap,56,extra\n",
        "nothing.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    logs = read_logs(spark, str(tmp_path))
    assert_rows_equal(
        logs.samples.drop("file_id"),
        [
            (2, 1, 2, "004170", "ap", 50, 40, 60, None, 5, "6", "n"),
            (3, 1, 2, "NA", "ap", 51, None, None, 0, None, None, None),
            (1, 1, 2, "net", "ap", 52, 40, 60, 1.5, 5, "6", "n"),
            (1, 1, 2, "net", "ap", 53, 40, 60, 0, 5, "6", "n"),
            (2, 1, 2, "net", "ap", 54, None, None, None, None, None, None),
        ],
    )
    without_na = read_logs(spark, str(tmp_path), na_words=["NA", "n"]).samples
    assert collect_sorted(without_na, "signal_avg", "radio_type") == [
        (50, None),
        (52, None),
        (53, None),
        (54, None),
    ]
    unreadable = logs.unreadable().withColumn(
        "file_id", substring_index("file_id", "/", -1)
    )
    assert_rows_equal(
        unreadable,
        [
            ("nine.csv", "bad_width", 9),
            ("ragged.csv", "ragged", 5),
            ("nothing.csv", "empty", None),
        ],
    )
    with pytest.raises(ValueError, match=r"nine\.csv: bad_width, width 9"):
        read_logs(spark, str(tmp_path / "nine.csv"), strict=True)
    with pytest.raises(FileNotFoundError, match="absent"):
        read_logs(spark, str(tmp_path / "absent"))


def test_large_log_keeps_line_numbers_across_input_splits(spark, tmp_path):
    rng = random.Random(14)
    rows = [
        (n, "".join(rng.choices('ab ,"\\咖', k=rng.randint(1, 9))))
        for n in range(2, 3000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            ["x", "ssid", "y", "bssid", "signal_avg"],
            *([*row, 1, "ap", 50] for row in rows),
        ]
    )
    (tmp_path / "log.csv").write_bytes(buffer.getvalue().encode())
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        samples = read_logs(spark, str(tmp_path / "log.csv")).samples
    assert_rows_equal(
        samples.select("line_no", "x", "ssid"), [(n, n, ssid) for n, ssid in rows]
    )


def test_unreadable_uploads_are_reported_with_path_and_column_count(
    spark, tmp_path, caplog
):
    uploads = [
        {"csv_text": "1,2,net,ap,53,40,60,5,6,n"},
        {"file_path": "a/narrow.csv", "csv_text": "1,2"},
    ]
    assert (
        ingest.load_sample_files(
            spark,
            append_table_file(tmp_path, "sample_files", uploads),
            output=str(tmp_path),
        ).count()
        == 1
    )
    assert collect_sorted(
        pq.read_table(tmp_path / "unreadable_files"), "file_path", "width"
    ) == [("a/narrow.csv", 2)]
    assert "a/narrow.csv (bad_width, width 2)" in caplog.text


def test_uploads_are_unpacked_into_flat_directory_and_keep_file_ids(spark, tmp_path):
    file_ids = [*range(-5, 300), 2**62]
    uploads = [
        {
            "file_id": n,
            "site_id": n % 7,
            "csv_text": f"\N{BOM}\r\n{n % 999},2,net,ap,53,,,,,",
        }
        for n in file_ids
    ]
    loaded = ingest.load_sample_files(
        spark,
        append_table_file(tmp_path, "sample_files", uploads),
        output=str(tmp_path),
    )
    assert_rows_equal(
        loaded.select("file_id", "line_no", "site_id", "x"),
        [(n, 2, n % 7, n % 999) for n in file_ids],
    )
    unpacked_dir = tmp_path / "unpacked_uploads"
    assert len(list(unpacked_dir.glob("part-*"))) == len(file_ids) and not any(
        path.is_dir() for path in unpacked_dir.iterdir()
    )


def test_append_keeps_existing_rows_and_writes_one_header_per_file(spark, tmp_path):
    log_dir = tmp_path / "new" / "logs"
    for signal in 50, 60:
        append_to_logs(
            make_df(
                spark,
                "survey_samples",
                [{"ssid": '咖,"x"', "signal_avg": signal, "channel": ""}],
            ),
            str(log_dir),
        )
    assert HEADER.split(",") == list(LOG_COLUMNS)
    assert sorted(read_data_files(log_dir / "site_id=1")) == [
        f'{HEADER}\n1.0,1.0,"咖,""x""",ap,{n}.0,,,0.0,5,,\n' for n in (50, 60)
    ]
    assert collect_sorted(
        read_logs(spark, str(log_dir)).samples, "ssid", "signal_avg"
    ) == [('咖,"x"', 50), ('咖,"x"', 60)]


def test_small_uploads_use_one_file_each_and_bounded_partition_count(spark, tmp_path):
    uploads = make_df(
        spark,
        "sample_files",
        [{"csv_text": f"{x},2,net,ap,53,,,,,"} for x in range(60)],
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        samples = unpack_uploads(uploads, str(tmp_path)).samples
        assert collect_sorted(samples, "x") == [(x,) for x in range(60)]
        assert samples.rdd.getNumPartitions() <= get_partition_count(spark)
    assert len([path for path in tmp_path.iterdir() if "part-" in path.name]) == 60
