"""Test query planning and execution: pushdown, skew handling and the shared checkpoint directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from floorwave.algorithms.linear import conjugate_gradient
from floorwave.algorithms.ordering import with_rank
from floorwave.operators.scans import deduplicate_records
from floorwave.plans import coverage, ingest
from floorwave.runtime import (
    default_settings,
    join_hot,
    release_staged_tables,
    run_concurrently,
    shared_folder,
    stage_table,
)
from tests.support import assert_rows_equal


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_network_filter_is_pushed_down_and_columns_are_pruned(spark, odd_dir):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(coverage.blind_spot_map(spark, odd_dir, network="net"))
    assert "EqualTo(ssid,net)" in plan
    assert (
        "struct<site_id:bigint,x:double,y:double,ssid:string,bssid:string,signal_avg:double>"
        in plan
    )
    assert plan.count("Exchange") == 1


def test_dumps_are_parsed_without_python_udfs_or_window_functions(spark, odd_dir):
    plan = get_executed_plan(ingest.parse_scan_dumps(spark, odd_dir))
    assert "Python" not in plan and "Window" not in plan


def test_join_hot_splits_skewed_partition_unlike_plain_join(spark, many_partitions):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS k", "hash(id) AS v"
    )
    peaks_df = skewed_df.groupBy("k").agg(F.max("v").alias("peak"))
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    plain_join_df, skew_join_df = (
        joined_df.groupBy("k").agg(count_if(col("v") < col("peak")))
        for joined_df in (
            skewed_df.join(peaks_df, "k"),
            join_hot(skewed_df, peaks_df, ["k"]),
        )
    )
    with default_settings(spark, low_skew_thresholds):
        assert "skew=true" not in get_executed_plan(plain_join_df)
        assert "skew=true" in get_executed_plan(skew_join_df)
    assert_rows_equal(skew_join_df, plain_join_df.toArrow())


@pytest.mark.parametrize(("crowd_limit", "in_blocks"), [(100_000, True), (2000, False)])
def test_heavily_duplicated_record_is_aggregated_before_shuffle(
    spark, crowd_limit, in_blocks
):
    partitioned_df = spark.range(
        9000, numPartitions=spark.sparkContext.defaultParallelism
    )
    deduplicated_df = deduplicate_records(
        partitioned_df.selectExpr("if(id % 3 = 0, -1, id) AS record_id"), crowd_limit
    )
    assert ("REPARTITION_BY_NUM" in get_executed_plan(deduplicated_df)) == in_blocks
    assert_rows_equal(deduplicated_df.groupBy("copies").count(), [(1, 6000), (3000, 1)])


def test_staged_tables_are_written_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in stage_table(spark.range(3)).inputFiles()
    )


def test_only_staged_tables_are_released(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    staged_df = stage_table(spark.range(3))
    input_df = spark.read.parquet(f"{tmp_path}/given")
    release_staged_tables(staged_df, input_df, None)
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in staged_df.inputFiles()
    )
    assert input_df.count() == 3


def test_iterative_solver_cleans_up_intermediate_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("floorwave.runtime.shared_folder", lambda _: str(tmp_path))
    equations_df = spark.range(1, 6).selectExpr("0 AS system", "id", "1d AS residual")
    solution_df = conjugate_gradient(
        equations_df,
        ["system"],
        lambda df: df.selectExpr("*", "id * direction AS product"),
    )
    assert solution_df.count() == 5 and len(list(tmp_path.iterdir())) == 1


def test_raw_records_use_default_shuffle_partitions_instead_of_core_count(
    spark, odd_dir
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    plan = get_executed_plan(ingest.aggregate_scans(session, odd_dir))
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == ["200"]


def test_ranked_rows_are_sorted_without_extra_range_shuffle(spark, many_partitions):
    ranked_df = with_rank(
        spark.range(5000).selectExpr("least(id % 9, 3) AS g", "hash(id) AS v"),
        ["g"],
        ["v"],
    )
    rows = [(row.g, row.rank_no) for row in ranked_df.collect()]
    assert rows == sorted(rows) and "rangepartitioning" not in get_executed_plan(
        ranked_df
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_dirs = []
    assert (
        shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert checkpoint_dirs == [
        "hdfs:///shared",
        shared_folder(make_fake_session("local[4]", {})),
    ]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(4).count) == [3, 4]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
