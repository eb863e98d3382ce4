"""Test the output of the reporting jobs on a floor survey small enough to verify by hand."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from floorwave.cli import main
from floorwave.operators.access_points import compute_ap_stats
from floorwave.operators.reports import get_strongest_ap
from floorwave.plans import analysis, coverage, reporting
from floorwave.settings import SITE_KEY, Thresholds
from floorwave.sources.tables import register_views
from tests.odd_tables import HEADER
from tests.support import (
    assert_rows_equal,
    append_table_file,
    read_data_files,
    collect_sorted,
    make_samples_df,
)

COLUMNS = ("x", "y", "ssid", "bssid", "signal_avg", "signal_std", "channel")
SURVEY_ROWS = [
    dict(zip(COLUMNS, row))
    for row in [
        (1, 1, "net", "a", 91.0, 1.5, None),
        (1, 1, "net", "b", 50.0, 2.5, "11"),
        (2, 1, "net", "a", 60.0, 8.0, "6"),
        (1, 2, "net", "a", 40.0, 9.25, "1"),
        (2, 2, "net", "b", 39.5, None, "11"),
        (2, 2, "guest", "c", 45.0, 1.0, "36"),
    ]
]
EXPECTED_REPORT = """WiFi Coverage Analysis Report
========================================
SSID Filter: net
Total Sampling Points: 4
Average Signal: 57.62
Weak Coverage Count (< 60): 2
Blind Spot Count (< 40): 1
Unstable Area Count (std > 8): 1
Strongest AP: net / a / avg=63.67
Weakest Area: (2, 2) / signal=39.5
Most Unstable Area: (1, 2) / std=9.25

Coverage Level Statistics:
Weak          2
Excellent     1
Fair          1
Poor          1
"""


@pytest.fixture
def floor_dir(tmp_path) -> str:
    return append_table_file(tmp_path / "in", "survey_samples", SURVEY_ROWS)


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "not" / "yet" / "there"


def test_run_analysis_writes_all_outputs_and_overwrites_on_rerun(
    spark, floor_dir, output
):
    inventory_df = analysis.run_analysis(
        spark, floor_dir, output=str(output), network="net"
    )
    assert_rows_equal(inventory_df, [(1, 2, 2, 2, 1, 4, 2, 1, 57.62)])
    assert read_data_files(output / "reports" / "site_id=1") == [EXPECTED_REPORT]
    assert read_data_files(output / "ap_summary")[0].splitlines()[1:] == [
        "1,net,a,3,63.67,40.0,91.0,6.25,15,6,,1",
        "1,net,b,2,44.75,39.5,50.0,2.5,10,11,,2",
    ]
    assert read_data_files(output / "blind_spots")[0].splitlines() == [
        "site_id,x,y,signal_avg,signal_std,ap_count,area_type,rank_no",
        "1,2.0,2.0,39.5,,1,Blind Spot,1",
        "1,1.0,2.0,40.0,9.25,1,Weak Coverage,2",
    ]
    expected_row_counts = {
        "heatmaps/all/cells/layer_kind=ap": 5050,
        "heatmaps/all/points": 2,
        "heatmaps/all/cells/layer_kind=max": 10_000,
        "heatmaps/all/cells/layer_kind=mean": 10_000,
        "charts/sampling_points": 4,
        "charts/signal_distribution": 10,
        "charts/blind_spot_map": 4,
        "charts/ap_comparison": 2,
    }
    assert {
        name: pq.read_table(output / name).num_rows for name in expected_row_counts
    } == expected_row_counts

    lenient_thresholds = Thresholds(weak=30, blind=20, std=9.5)
    rerun_df = analysis.run_analysis(
        spark, floor_dir, output=str(output), network="", thresholds=lenient_thresholds
    )
    assert_rows_equal(rerun_df, [(1, 3, 2, 4, 3, 4, 0, 0, 59.0)])
    assert read_data_files(output / "unstable_areas") == [
        "site_id,x,y,signal_avg,signal_std,ap_count,rank_no\n"
    ]
    [report] = read_data_files(output / "reports")
    assert "SSID Filter: ALL\n" in report and "(std > 9.5): 0\n" in report


@pytest.mark.parametrize(
    "job",
    [
        analysis.run_analysis,
        reporting.coverage_report,
        reporting.coverage_report_text,
        coverage.ap_summary,
        coverage.blind_spots,
        coverage.unstable_areas,
    ],
)
def test_network_without_samples_logs_warning_and_writes_nothing(
    spark, floor_dir, output, caplog, job
):
    assert job(spark, floor_dir, output=str(output), network="absent").isEmpty()
    assert "No usable samples" in caplog.text and not output.exists()


def test_findings_are_written_in_rank_order_across_files(
    spark, odd_dir, output, many_partitions
):
    blind_spots_df = coverage.blind_spots(spark, odd_dir, output=str(output))
    files = read_data_files(output / "blind_spots")
    written_rows = [
        row for text in files for row in csv.DictReader(text.splitlines(keepends=True))
    ]
    assert len(files) > 1
    assert [
        (int(row["site_id"]), row["ssid"], int(row["rank_no"])) for row in written_rows
    ] == collect_sorted(blind_spots_df, "site_id", "ssid", "rank_no")


def test_coverage_report_also_writes_underlying_findings(spark, floor_dir, output):
    reporting.coverage_report(spark, floor_dir, output=str(output))
    assert pq.read_table(output / "coverage_report").num_rows == 2
    line_counts = {
        name: len(read_data_files(output / name)[0].splitlines())
        for name in ("ap_summary", "blind_spots", "unstable_areas")
    }
    assert line_counts == {"ap_summary": 4, "blind_spots": 4, "unstable_areas": 2}


def test_get_strongest_ap_with_and_without_across_networks(spark):
    ap_stats_df = compute_ap_stats(make_samples_df(spark, SURVEY_ROWS))
    assert_rows_equal(get_strongest_ap(ap_stats_df, SITE_KEY), [(1, "guest", "c", 45)])
    assert_rows_equal(
        get_strongest_ap(ap_stats_df, SITE_KEY, across_networks=True),
        [(1, "net", "a", 63.67)],
    )


def test_pipeline_stages_can_run_separately_and_be_rerun(spark, floor_dir, output):
    append_table_file(
        Path(floor_dir),
        "scan_records",
        [{"x": 3, "signal_text": "20%"}, {"x": 3, "signal_text": "40%"}],
    )

    def run_pipeline(**options) -> list[tuple]:
        report_df = analysis.survey_then_analysis(
            spark, floor_dir, output=str(output), **options
        )
        return collect_sorted(
            report_df,
            "ssid",
            "old_samples",
            "new_samples",
            "blind_count",
            "unstable_count",
        )

    assert run_pipeline(survey=False) == [("guest", 1, 0, 0, 0), ("net", 5, 0, 1, 1)]
    assert (
        analysis.survey_then_analysis(
            spark, floor_dir, output=str(output), analysis=False
        ).count()
        == 7
    )
    assert run_pipeline() == [("guest", 1, 0, 0, 0), ("net", 5, 1, 2, 2)]
    assert run_pipeline(survey=False, network="net") == [("net", 5, 1, 2, 2)]
    assert "Total Sampling Points: 5\n" in read_data_files(output / "reports")[0]

    append_table_file(
        Path(floor_dir),
        "scan_records",
        [{"record_id": 3, "x": 3, "signal_text": "90%"}],
    )
    assert (
        run_pipeline()
        == run_pipeline(survey=False)
        == [("guest", 1, 0, 0, 0), ("net", 5, 1, 1, 2)]
    )


def test_cli_analyses_single_csv_log(spark, tmp_path, output, capsys):
    with open(tmp_path / "log.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, HEADER.split(","))
        writer.writeheader()
        writer.writerows(SURVEY_ROWS)
    main(
        [
            "analyse_logs",
            str(tmp_path / "log.csv"),
            "--output",
            str(output),
            "--network",
            "net",
            "--weak",
            "60",
        ],
        spark,
    )
    assert read_data_files(output / "reports") == [EXPECTED_REPORT]
    assert "57.62" in capsys.readouterr().out


def test_tables_can_be_queried_with_spark_sql(spark, floor_dir):
    assert register_views(spark, floor_dir) == ["survey_samples"]
    assert spark.sql("SELECT max(signal_avg) FROM survey_samples").first()[0] == 91
