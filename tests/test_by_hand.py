"""Test jobs against hand-computed results on small inputs. All dumps and logs are synthetic."""

import pyarrow.parquet as pq
import pytest

from floorwave.plans import (
    analysis,
    auditing,
    coverage,
    fieldwork,
    ingest,
    radio,
    reporting,
    trends,
)
from floorwave.settings import Thresholds
from tests.support import (
    timestamp_after,
    assert_rows_equal,
    append_table_file,
    read_data_files,
    sum_plan_metric,
    collect_sorted,
)


def make_scan_dump(dump_id: int, visit_id: int, x: int, y: int, **signals: int) -> dict:
    ap_blocks = "".join(
        f"BSSID 1 : {bssid}\nSignal : {signal}%\nChannel : 6\n"
        for bssid, signal in signals.items()
    )
    scan_fields = {
        "visit_id": visit_id,
        "x": x,
        "y": y,
        "captured_at": timestamp_after(dump_id),
    }
    return {
        "dump_id": dump_id,
        "dump_text": f"SSID 1 : net\n{ap_blocks}",
        **scan_fields,
    }


def uploads(data_dir, **tables: list[dict]) -> str:
    for name in "scan_dumps", "scan_records", "survey_samples", "sample_files":
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def test_analyse_uploads_builds_report_and_heatmaps_from_scan_dumps(spark, tmp_path):
    dumps = [
        make_scan_dump(1, 1, 1, 1, a=90, b=50),
        make_scan_dump(2, 1, 1, 1, a=94),
        make_scan_dump(3, 2, 2, 1, a=40),
        make_scan_dump(4, 2, 2, 1, a=60),
    ]
    data_dir = uploads(
        tmp_path / "in", scan_dumps=[*dumps, dumps[0], make_scan_dump(5, 3, 1, 2, a=35)]
    )
    output = tmp_path / "out"
    inventory_df = analysis.analyse_uploads(
        spark, data_dir, output=str(output), network="net"
    )
    assert_rows_equal(inventory_df, [(1, 2, 1, 2, 0, 3, 2, 1, 59)])
    assert read_data_files(output / "reports")[0].splitlines()[2:11] == [
        "SSID Filter: net",
        "Total Sampling Points: 3",
        "Average Signal: 59.0",
        "Weak Coverage Count (< 60): 2",
        "Blind Spot Count (< 40): 1",
        "Unstable Area Count (std > 8): 1",
        "Strongest AP: net / a / avg=59.0",
        "Weakest Area: (1, 2) / signal=35.0",
        "Most Unstable Area: (2, 1) / std=10.0",
    ]
    assert collect_sorted(
        reporting.coverage_report(spark, f"{output}/unified"),
        "total_points",
        "average_signal",
    ) == [(3, 59)]


def test_unify_uploads_merges_all_upload_formats(spark, tmp_path):
    files = [
        {"run_id": 4, "received_at": timestamp_after(seconds), "csv_text": text}
        for seconds, text in enumerate(
            ["1,1,net,ap,10,,,5,,", "1,1,net,ap,20,,,5,,\n2,1,net,ap,,,,5,,", "torn"], 2
        )
    ]
    records = [
        {
            "run_id": 2,
            "visit_id": 8,
            "captured_at": timestamp_after(seconds),
            "signal_text": text,
        }
        for seconds, text in [(0, "60%"), (1, "70%"), (2, "n/a")]
    ]
    samples = [
        {"sample_id": 50, "run_id": 3, "logged_at": timestamp_after(99)},
        {"sample_id": 51, "ssid": ""},
    ]
    tables = {"scan_records": records, "survey_samples": samples, "sample_files": files}
    unified_df = ingest.unify_uploads(
        spark,
        uploads(tmp_path, scan_dumps=[make_scan_dump(9, 7, 1, 1, ap=80)], **tables),
    )
    assert collect_sorted(
        unified_df,
        "sample_id",
        "upload_form",
        "run_id",
        "visit_id",
        "logged_at",
        "signal_avg",
    ) == [
        (1, "samples", 3, 1, timestamp_after(99), 70),
        (2, "records", 2, 8, timestamp_after(2), 65),
        (3, "files", 4, -2, timestamp_after(3), 20),
        (4, "dumps", 1, 7, timestamp_after(9), 80),
    ]


def test_new_uploads_update_pooled_samples_and_downstream_outputs(spark, tmp_path):
    def run_report():
        options = {
            "output": str(tmp_path / "out"),
            "network": "net",
            "thresholds": Thresholds(weak=75),
        }
        return analysis.report_from_uploads(spark, str(tmp_path / "in"), **options)

    def read_output(name: str, *columns: str) -> list[tuple]:
        return collect_sorted(pq.read_table(tmp_path / "out" / name), *columns)

    uploads(
        tmp_path / "in",
        scan_dumps=[
            make_scan_dump(2, 7, 1, 1, ap=80),
            {"dump_id": 3, "dump_text": None},
        ],
        scan_records=[{"record_id": 2, "visit_id": 8, "x": 2, "signal_text": "90%"}],
        sample_files=[{"file_id": 9, "csv_text": "1,1,retired,ap,10,,,5,,"}],
        survey_samples=[{"y": 2}, {"ssid": "guest"}],
    )
    other_network_rows = [
        (1, "guest", 0, 0, 0, 1, 1, 70, 1, 0, 0),
        (1, "retired", 0, 0, 1, 0, 1, 10, 1, 1, 0),
    ]
    assert_rows_equal(
        run_report(), [(1, "net", 1, 1, 0, 1, 3, 80, 1, 0, 0), *other_network_rows]
    )

    csv_texts = ["2,2,net,ap,30,,,5,,", "torn"]
    uploads(
        tmp_path / "in",
        scan_dumps=[
            make_scan_dump(1, 7, 1, 1, ap=20),
            make_scan_dump(2, 7, 1, 1, ap=80),
        ],
        scan_records=[{"record_id": 1, "visit_id": 8, "x": 2, "signal_text": "94%"}],
        sample_files=[
            {"received_at": timestamp_after(seconds), "csv_text": text}
            for seconds, text in enumerate(csv_texts, 5)
        ],
    )
    assert_rows_equal(
        run_report(), [(1, "net", 1, 1, 1, 1, 4, 60.5, 3, 1, 1), other_network_rows[0]]
    )
    assert read_output(
        "pooled_samples",
        "sample_id",
        "upload_form",
        "visit_id",
        "file_id",
        "signal_avg",
    ) == [
        (1, "samples", 1, None, 70),
        (2, "samples", 1, None, 70),
        (3, "records", 8, None, 92),
        (4, "dumps", 7, None, 50),
        (5, "files", None, 1, 30),
    ]
    assert read_output("empty_scans", "dump_id") == [(3,)]
    assert read_output("unreadable_files", "file_id", "layout") == [(2, "bad_width")]
    assert read_output("heatmaps/all/layers", "ssid", "layer_kind") == [
        ("net", "ap"),
        ("net", "max"),
        ("net", "mean"),
    ]
    assert len(read_output("charts/blind_spot_map")) == 4
    assert "Average Signal: 65.5" in read_data_files(tmp_path / "out/reports")[0]
    for name, count in {"ap_summary": 2, "blind_spots": 4, "unstable_areas": 1}.items():
        assert (
            sum(
                len(text.splitlines()) - 1
                for text in read_data_files(tmp_path / "out" / name)
            )
            == count
        )


def test_cross_floor_leakage_derives_home_floor_and_served_points_from_strongest_signal(
    spark, tmp_path
):
    floors = [
        ("north", 2),
        ("north", 3),
        ("north", -1),
        ("south", 7),
        ("north", None),
        ("", 1),
    ]
    append_table_file(
        tmp_path,
        "sites",
        [
            {"campus": "main", "building": name, "floor_no": floor}
            for name, floor in floors
        ],
    )
    readings = [
        (1, 1, "net", "a", 90),
        (1, 1, "net", "a", 90),
        (1, 1, "net", "b", 90),
        (4, 1, "net", "a", 10),
    ]
    readings += [
        (2, 1, "net", "a", 90),
        (2, 2, "net", "a", 40),
        (2, 2, "net", "b", 50),
        (5, 1, "net", "a", 99),
    ]
    readings += [
        (3, 1, "net", "a", 30),
        (3, 1, "guest", "a", 20),
        (3, 1, "net", "b", 90),
        (6, 1, "net", "a", 99),
    ]
    rows = [
        dict(zip(("site_id", "x", "ssid", "bssid", "signal_avg"), sample))
        for sample in readings
    ]
    expected_a = [
        (1, "a", 2, -1, 90, 1, 1),
        (2, "a", 2, 0, 90, 2, 1),
        (3, "a", 2, -4, 30, 1, 1),
        (4, "a", 4, 0, 10, 1, 1),
    ]
    expected_b = [
        (1, "b", 1, 0, 90, 1, 1),
        (2, "b", 1, 1, 50, 1, 1),
        (3, "b", 1, -3, 90, 1, 1),
    ]
    assert_rows_equal(
        radio.cross_floor_leakage(
            spark, append_table_file(tmp_path, "survey_samples", rows)
        ),
        expected_a + expected_b,
    )


def test_repeat_scan_sufficiency_compares_each_scan_limit_with_full_visit(
    spark, tmp_path
):
    # As scans accumulate, visit 1 reads 70, 70, 70 and finally an unstable 55. Visit 2 has no reading, then 38, 38, 41.
    readings = [
        (1, 1, "a", "70"),
        (1, 2, "b", "55"),
        (1, 9, "a", "30"),
        (2, 2, "a", "38"),
        (2, 9, "a", "44"),
    ]
    readings += [(3, 4, "a", "80"), (3, 7, "a", "n/a")]
    rows = [
        dict(zip(("visit_id", "scan_no", "bssid", "signal_text"), record))
        for record in readings
    ]
    data_dir = append_table_file(
        tmp_path, "scan_records", [*rows, rows[0] | {"record_id": 1}]
    )
    expected = [
        (1, 1, 3, 2, 1, 1, 15),
        (1, 2, 3, 1, 2, 1, 9),
        (1, 4, 3, 0, 2, 1, 6),
        (1, 9, 3, 0, 0, 0, 0),
    ]
    assert_rows_equal(fieldwork.repeat_scan_sufficiency(spark, data_dir), expected)


def test_one_long_visit_does_not_cause_row_explosion(spark, tmp_path):
    rows = [{"scan_no": scan_no} for scan_no in range(1, 2001)] + [
        {"visit_id": visit_id} for visit_id in range(2, 2002)
    ]
    result_df = fieldwork.repeat_scan_sufficiency(
        spark, append_table_file(tmp_path, "scan_records", rows)
    )
    assert_rows_equal(
        result_df, [(1, limit, 2001, 0, 0, 0, 0) for limit in range(1, 2001)]
    )
    assert (
        0 < sum_plan_metric(result_df, "GenerateExec", "numOutputRows") < 2 * len(rows)
    )


def test_handovers_track_strongest_access_point_per_run(spark, tmp_path):
    signals_by_run = {
        1: [(80, 50), (59, 55), (40, 70), (60, 60)],
        2: [(30, 90), (61, 20), (10, 65)],
    }
    rows = [
        {
            "run_id": run_id,
            "visit_id": -visit_index,
            "logged_at": timestamp_after(visit_index),
            "bssid": bssid,
            "signal_avg": signal,
        }
        for run_id, visits in signals_by_run.items()
        for visit_index, signals in enumerate(visits)
        for bssid, signal in zip("ab", signals)
    ]
    handovers_df = radio.roaming_handovers(
        spark, append_table_file(tmp_path, "survey_samples", rows)
    )
    assert_rows_equal(
        handovers_df, [(1, "net", "a", "b", 2, 1, 60), (1, "net", "b", "a", 2, 0, 80)]
    )


def test_detects_last_access_point_mislabelled_with_next_ssid(spark, tmp_path):
    two_network_dump = (
        "SSID 1 : office\nBSSID 1 : a\nBSSID 2 : b\nSSID 2 : guest\nBSSID 1 : c"
    )
    dump_texts = [
        two_network_dump,
        two_network_dump,
        "SSID 1 : guest\nBSSID 1 : b",
        "SSID 1 :\nBSSID 1 : h\nSSID 2 : guest\nBSSID 1 : c",
    ]
    data_dir = append_table_file(
        tmp_path, "scan_dumps", [{"dump_text": text} for text in dump_texts]
    )
    mislabelled_df = auditing.misfiled_access_points(spark, data_dir)
    assert_rows_equal(
        mislabelled_df,
        [(1, "b", "guest", "office", 2, 2 / 3), (1, "h", "guest", None, 1, 1)],
    )


def test_pooled_stddev_equals_stddev_of_all_scans(spark, tmp_path):
    # Combined, the scans 40, 60 and 70, 70, 70, 70, 70, 70 have mean 65 and variance 100.
    visits = [(50, 10, 2), (70, 0, 6), (10, None, 5), (10, 3, 0)]
    rows = [
        dict(zip(("signal_avg", "signal_std", "scan_count"), visit)) for visit in visits
    ]
    pooled_df = trends.pooled_stability(
        spark,
        append_table_file(
            tmp_path, "survey_samples", [*rows, {"x": 2, "signal_std": 1}]
        ),
    )
    assert_rows_equal(pooled_df, [(1, "net", "ap", 1, 1, 2, 8, 65, 5, 8.6603, 10)])


def test_churn_counts_only_points_sampled_in_both_runs(spark, tmp_path):
    earlier_readings = [
        ("stays", 1, 70),
        ("gone", 1, 40),
        ("gone", 2, 55),
        ("gone", 3, 99),
        ("elsewhere", 3, 80),
    ]
    later_readings = [("stays", 2, 70), ("new", 1, 66), ("beyond", 4, 80)]
    rows = [
        {
            "run_id": run_id,
            "logged_at": timestamp_after(-run_id),
            "bssid": bssid,
            "x": x,
            "signal_avg": signal,
        }
        for run_id, readings in ((9, earlier_readings), (5, later_readings))
        for bssid, x, signal in readings
    ]
    churn_df = trends.ap_churn(
        spark, append_table_file(tmp_path, "survey_samples", rows)
    )
    assert_rows_equal(
        churn_df,
        [
            (1, 5, "net", "gone", 9, "vanished", 2, 55),
            (1, 5, "net", "new", 9, "appeared", 1, 66),
        ],
    )


@pytest.mark.parametrize(
    ("signals", "low", "width", "counts"),
    [
        ([0, 9.99, 10, 30, 89.99, 90, 100], 0, 10, [2, 1, 0, 1, 0, 0, 0, 0, 1, 2]),
        ([0.1, 0.3, 0.7, 1.1], 0.1, 0.1, [1, 0, 1, 0, 0, 0, 1, 0, 0, 1]),
        ([70, 70], 69.5, 0.1, [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]),
    ],
)
def test_histogram_bins_are_right_open_except_last(
    spark, tmp_path, signals, low, width, counts
):
    rows = [{"x": x, "signal_avg": signal} for x, signal in enumerate(signals)]
    histogram_df = coverage.signal_histogram(
        spark, append_table_file(tmp_path, "survey_samples", rows)
    )
    expected_bins = [
        (bin_no, low + bin_no * width, low + (bin_no + 1) * width, count)
        for bin_no, count in enumerate(counts)
    ]
    assert_rows_equal(
        histogram_df.select("bin_no", "bin_low", "bin_high", "point_count"),
        expected_bins,
    )
