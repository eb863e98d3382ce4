"""Tests for the output files of result writers."""

from floorwave.sources.results import write_texts
from tests.support import read_data_files


def test_writes_one_file_per_text_and_overwrites_all_on_rerun(spark, tmp_path):
    for site_count in 5, 3:
        texts = spark.range(site_count).selectExpr(
            "id AS site_id", f"concat(id, ' of {site_count}') AS text"
        )
        write_texts(texts, str(tmp_path), "reports", ["site_id"])
        assert read_data_files(tmp_path) == [
            f"{site} of {site_count}\n" for site in range(site_count)
        ]
        assert len(list(tmp_path.glob("reports/site_id=*/*"))) == site_count
