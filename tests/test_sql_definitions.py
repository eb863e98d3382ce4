"""Test that each job matches its SQL definition and handles empty input tables."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

from floorwave.cli import JOBS
from floorwave.plans.sql import load_sql_definitions
from floorwave.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, append_table_file, query


def run_jobs(
    spark, job_names: Iterable[str], data_dir: str
) -> Iterator[tuple[str, Future]]:
    """Run jobs concurrently and yield (name, future) pairs, since query planning dominates small jobs' runtime."""
    with ThreadPoolExecutor(4) as pool:
        yield from [
            (name, pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name]))
            for name in job_names
        ]


def assert_jobs_match_sql(spark, data_dir: str, subtests) -> None:
    sql_definitions = load_sql_definitions()
    for name, future in run_jobs(spark, sql_definitions, data_dir):
        with subtests.test(name):
            assert_rows_equal(future.result(), query(data_dir, sql_definitions[name]))


def test_empty_tables_return_empty_results(spark, tmp_path, subtests):
    for table in SCHEMAS:
        append_table_file(tmp_path, table, [])
    for name, future in run_jobs(spark, JOBS.keys() - {"analyse_logs"}, str(tmp_path)):
        with subtests.test(name):
            assert future.result().num_rows == 0
