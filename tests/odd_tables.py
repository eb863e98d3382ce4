"""Small input tables covering dirty-data edge cases. All names, addresses and malformed text are synthetic."""

import math
import random
from pathlib import Path

from tests.support import (
    HOME_ACCESS_POINT,
    HOME_NETWORK,
    timestamp_after,
    append_table_file,
)

HEADER = "x,y,ssid,bssid,signal_avg,signal_min,signal_max,signal_std,scan_count,channel,radio_type"

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NA",
    "null",
    "004170",
    'a,"b"',
    "back\\slash\\",
    " padded\t",
]
EDGE_CASE_NAMES += [
    "two\nlines",
    "cr\r\nlf\r",
    "nul\0",
    "#1",
    '"',
    '""',
    "咖啡",
    "📶",
    "～",
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.125,
    2.675,
    -12.5,
    40,
    60,
    75,
    90,
    130,
]
EDGE_CASE_SIGNALS = [None, "", "%", " 78 % ", "+78%%", "7.8e1", ".5", "5."]
EDGE_CASE_SIGNALS += ["78d", "nan", "7 8%", "0x4e", "1e999", "\N{NBSP}61\t", "７８"]
EDGE_CASE_LINES = [
    "SSID 9 :",
    "SSID 2 : other: net ",
    "SSID : no number",
    "\N{IDEOGRAPHIC SPACE}BSSID\t3\N{NBSP}: ap:1",
    "BSSID 4 : ",
    "BSSID4 : joined",
    "signal : 70%",
    "Signal ： 71%",
    "Signal :",
    "信号 : 55.5 %",
    "Channel load : 9 %",
    "Channel:",
    "信道号 : 11",
    "频道 : 36",
    "无线电类型 : 802.11ax",
    "note SSID 1 : not at the start",
    "",
]
LINE_ENDINGS = [
    "\n",
    "\r\n",
    "\r",
    "\v",
    "\f",
    "\x85",
    "\N{LINE SEPARATOR}",
    "\N{PARAGRAPH SEPARATOR}",
]
EDGE_CASE_FILES = [
    None,
    "",
    " \r\n\t\n",
    HEADER,
    f"\N{BOM}\r\n{HEADER}\r\n1,1,net,ap,50,40,60,9,5,6,n\r\n{HEADER}\r\n\r\n2,1,NA,ap, 61 ,x,,bad,2.5,,\r\n3,1,net",
    f"{HEADER.upper()}\n1,1,004170,ap,30,30,30,1,5.0,6,n\n",
    'signal_avg,extra,bssid,ssid,y,x,x\n70,e,ap,"a,""b""",2,1,9\n71,,"ap"tail,mid"quote,2,2\n72,,ap,"unclosed,2,3\n',
    '"x","y","ssid","bssid","signal_avg"\n"1","1"," pad ","back\\","4e1"\n1,1,"",ap,50\n1,1,net,ap,"55',
    "1,1,net,ap,50,40,60,5,6,n\n1,1,net,ap,50,40,60,5,6,n\n1e999,1,net,ap,50\n2,2,net,ap,78d\n",
    "1,1,net,ap,50,40,60,5,6\n",
    "1,1,net,ap,50,40,60,1,5,6,n,extra\n",
    "1,1,net,ap,50,40,60,5,6,n\n1,2,net,ap,50,40,60,1,5,6,n\n",
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all input tables to a data directory. IDs are not in timestamp order, and many values are tied."""
    rng = random.Random(seed)

    def maybe_edge_case(default, edge_cases: list, probability: float = 0.05):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_location_fields() -> dict:
        site_id = rng.choice([1, 1, 1, 2, 3, -4])
        return {
            "site_id": site_id,
            "run_id": maybe_edge_case(site_id * 10 + rng.randrange(4), [10, 999]),
            "visit_id": rng.randrange(12),
            "x": maybe_edge_case(rng.randint(1, 6), [-1.5, -0.0, 0.0, 2.25, 9]),
            "y": 1 if site_id == 3 else maybe_edge_case(rng.randint(1, 4), [0.5, 2.75]),
        }

    def make_scan_fields() -> dict:
        capture_offset = rng.randrange(0, 1500, 15) + maybe_edge_case(
            0, [1e-6, 40 * 86400]
        )
        delay = maybe_edge_case(2, [3600, 3600.000001, 300_000, -400, -50 * 86400])
        return make_location_fields() | {
            "scan_no": maybe_edge_case(rng.randint(1, 5), [-1, 63, 65, 2**31 - 1]),
            "captured_at": timestamp_after(capture_offset),
            "received_at": timestamp_after(capture_offset + delay),
        }

    def make_radio_fields() -> dict:
        return {
            "ssid": maybe_edge_case(
                rng.choice([HOME_NETWORK, HOME_NETWORK, "net"]), EDGE_CASE_NAMES
            ),
            "bssid": maybe_edge_case(
                rng.choice([HOME_ACCESS_POINT, "ap:1", "AP:1", "ap-1"]), EDGE_CASE_NAMES
            ),
            "channel": maybe_edge_case(
                "6", [None, "", "1", "36", " 6", "unknown"], 0.3
            ),
            "radio_type": maybe_edge_case("802.11n", [None, "", "802.11ax"], 0.3),
        }

    def make_sample(sample_id: int) -> dict:
        row = (
            make_location_fields()
            | make_radio_fields()
            | {
                "sample_id": sample_id,
                "scan_count": maybe_edge_case(rng.randint(1, 5), [None, 0, -1]),
            }
        )
        signal = 10 * rng.randint(4, 8) - 5 * row["x"]
        signal_stats = {
            "signal_avg": signal,
            "signal_min": signal - 5,
            "signal_max": signal + 5,
            "signal_std": rng.choice([7.9, 8, 8.1]),
        }
        row |= {
            name: maybe_edge_case(value, EDGE_CASE_NUMBERS)
            for name, value in signal_stats.items()
        }
        row |= {
            axis: maybe_edge_case(row[axis], EDGE_CASE_NUMBERS[:4], 0.01)
            for axis in "xy"
        }
        return row | {
            "logged_at": timestamp_after(
                rng.randrange(0, 70 * 86400, 43200) - 32400 - maybe_edge_case(0, [1e-6])
            )
        }

    def make_dump(dump_id: int) -> dict:
        lines = []
        for i in range(rng.randrange(4)):
            lines += [f"SSID {i} : net{i % 2}", f"  BSSID 1 : ap:{rng.randrange(2)}"]
            lines += [
                f"    Signal : {rng.randrange(100)}%",
                "    Radio type : 802.11n",
                "    Channel : 6",
            ]
        text = "".join(
            maybe_edge_case(line, EDGE_CASE_LINES, 0.3) + rng.choice(LINE_ENDINGS)
            for line in lines
        )
        malformed_texts = [None, "The scan failed.", text[7:], text[:-9]]
        return make_scan_fields() | {
            "dump_id": dump_id,
            "x": rng.randint(1, 2),
            "y": 1,
            "dump_text": maybe_edge_case(text, malformed_texts, 0.2),
        }

    def make_record(record_id: int) -> dict:
        signal = maybe_edge_case(f"{rng.randrange(800) / 8}%", EDGE_CASE_SIGNALS, 0.2)
        return (
            make_scan_fields()
            | make_radio_fields()
            | {
                "record_id": record_id,
                "x": rng.randint(1, 2),
                "y": 1,
                "signal_text": signal,
            }
        )

    def make_run(run_id: int) -> dict:
        return {
            "run_id": run_id,
            "site_id": run_id // 10,
            "grid_width": maybe_edge_case(rng.randint(3, 8), [0, -2], 0.2),
            "grid_height": maybe_edge_case(rng.randint(1, 5), [0, -3], 0.2),
            "num_samples": rng.choice([-1, 0, 3, 12, 60]),
            "repeat_scans": rng.choice([0, 2, 5]),
            "scanner_model": rng.choice(
                [None, "", "cart", "wand", "slate", "cart", "wand"]
            ),
            "upload_form": maybe_edge_case("samples", ["dumps"], 0.2),
        }

    def make_sample_file(csv_text: str | None) -> dict:
        path = rng.choice(["log.csv", "LOG.csv", "../up/log.csv", "日志.csv"])
        return {
            "site_id": rng.randint(1, 2),
            "file_path": path,
            "received_at": timestamp_after(rng.randrange(3)),
            "csv_text": csv_text,
        }

    def make_report_request() -> dict:
        thresholds = {
            f"{name}_threshold": rng.choice([*EDGE_CASE_NUMBERS, 8, 55])
            for name in ("weak", "blind", "std")
        }
        return thresholds | {
            "site_id": rng.choice([1, 2, 3, 77]),
            "ssid_filter": rng.choice(
                [None, "", HOME_NETWORK, HOME_NETWORK, "net", "NET", "NA", "ALL"]
            ),
            "combine_mode": rng.choice([None, "max", "mean", "MAX", ""]),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    tables = {
        "sites": [
            {"campus": "North", "building": "A"},
            {"campus": "North"},
            {"building": "A"},
        ],
        "survey_runs": [
            make_run(site_id * 10 + i) for site_id in (1, 2, 3, 5) for i in range(4)
        ],
        "scan_dumps": add_duplicates([make_dump(dump_id) for dump_id in range(400)]),
        "scan_records": add_duplicates(
            [make_record(record_id) for record_id in range(2500)]
        ),
        "survey_samples": [
            make_sample(sample_id)
            for sample_id in rng.sample(range(-5000, 10**6), 2500)
        ],
        "sample_files": [make_sample_file(text) for text in EDGE_CASE_FILES * 2],
        "report_requests": [make_report_request() for _ in range(80)],
    }
    for name, rows in tables.items():
        append_table_file(data_dir, name, rows)
    return str(data_dir)
