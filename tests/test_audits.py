"""Test the audits that have no SQL definition. All network names are synthetic."""

from floorwave.operators.audits import find_lookalike_networks
from floorwave.plans import auditing
from tests.support import assert_rows_equal, append_table_file, make_samples_df


def test_lookalike_ssids_map_to_most_common_spelling_per_site(spark):
    readings = [
        ("Café", "a"),
        ("Café", "a"),
        ("Café", "b"),
        ("CAFE", "a"),
        (" Café\t", "a"),
        (" Café\t", "x"),
    ]
    readings += [
        ("Cafe\N{COMBINING ACUTE ACCENT}", "b"),
        ("Ｃａｆｅ", "y"),
        ("Cafe 2", "a"),
        ("📶", "a"),
        ("📡", "a"),
    ]
    rows = [{"ssid": ssid, "bssid": bssid} for ssid, bssid in readings] + [
        {"site_id": 2, "ssid": "cafe"}
    ]
    assert_rows_equal(
        find_lookalike_networks(make_samples_df(spark, rows)),
        [
            (1, "CAFE", "Café", 1, 1, 0),
            (1, " Café\t", "Café", 2, 2, 1),
            (1, "Cafe\N{COMBINING ACUTE ACCENT}", "Café", 1, 1, 0),
            (1, "Ｃａｆｅ", "Café", 1, 1, 1),
        ],
    )


def test_scanner_bias_correction_reclassifies_points_near_threshold(spark, tmp_path):
    append_table_file(
        tmp_path,
        "survey_runs",
        [{"scanner_model": "reads high"}, {"scanner_model": "reads low"}, {}],
    )
    readings = [(1, 1, 83), (2, 1, 77), (1, 2, 61), (2, 3, 38), (3, 4, 61)]
    rows = [
        {"run_id": run_id, "x": x, "signal_avg": signal}
        for run_id, x, signal in readings
    ]
    assert_rows_equal(
        auditing.bias_corrected_findings(
            spark, append_table_file(tmp_path, "survey_samples", rows)
        ),
        [
            (1, "net", 2, 1, 61, 58, "Normal", "Weak Coverage"),
            (1, "net", 3, 1, 38, 41, "Blind Spot", "Weak Coverage"),
        ],
    )
