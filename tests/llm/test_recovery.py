"""Tests that corpus jobs with a shuffle return the same rows when shuffle output is lost mid-run."""

import pytest

import corpus_pipeline
from floorwave.llm import queries
from tests.support import losing_shuffles, collect_sorted

JOBS = [
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.length_bucketed_batches,
    queries.balanced_shards,
    queries.nearest_neighbours,
    queries.licence_matches,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_dir, many_partitions, job
):
    expected = collect_sorted(job(spark, data_dir))
    with losing_shuffles(spark):
        assert collect_sorted(job(spark, data_dir)) == expected
