"""Tests for assigning row numbers to wide rows, such as those of the pooled sample log."""

from floorwave.algorithms.ordering import union_with_row_numbers
from tests.support import sum_plan_metric


def test_inputs_are_numbered_consecutively_without_second_shuffle(
    spark, many_partitions
):
    df = spark.range(3000).selectExpr("id", "-id AS falling")
    inputs = [
        (df.where("id >= 1000"), ["id"]),
        (df.limit(0), ["id"]),
        (df.where("id < 1000"), ["falling"]),
    ]
    numbered = union_with_row_numbers(inputs, "number").select("number", "id")
    assert sorted(numbered.collect()) == list(
        enumerate([*range(1000, 3000), *range(999, -1, -1)], 1)
    )
    assert (
        sum_plan_metric(numbered, "ShuffleExchangeExec", "shuffleRecordsWritten") < 100
    )


def test_duplicate_rows_get_unique_row_numbers(spark):
    df = spark.range(5, numPartitions=1).selectExpr("int(NULL) AS key")
    numbered = union_with_row_numbers([(df, ["key"]), (df, ["key"])], "number")
    assert sorted(row.number for row in numbered.collect()) == list(range(1, 11))
