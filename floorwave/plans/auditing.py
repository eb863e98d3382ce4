"""Data quality audits that check the reliability of the coverage statistics."""

from pyspark.sql import DataFrame, SparkSession

from floorwave.models.scanner_bias import estimate_scanner_bias
from floorwave.operators import audits, cleaning
from floorwave.plans.inputs import load_samples
from floorwave.settings import DEFAULT_THRESHOLDS, Thresholds
from floorwave.sources.tables import read_table


def sample_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's incomplete, implausible and duplicate samples."""
    return cleaning.profile_data_quality(read_table(spark, data_dir, "survey_samples"))


def lookalike_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SSIDs that resemble a more common one at the same site, such as spelling variants or spoofed networks."""
    return audits.find_lookalike_networks(load_samples(spark, data_dir))


def misfiled_access_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incorrect SSIDs that older scanners assigned to each access point, alongside the correct ones."""
    return audits.find_mislabelled_access_points(
        read_table(spark, data_dir, "scan_dumps")
    )


def bias_corrected_findings(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find the points whose area type changes after correcting for scanner model bias."""
    samples = load_samples(spark, data_dir)
    runs = read_table(spark, data_dir, "survey_runs")
    return audits.find_bias_corrected_changes(
        samples, runs, estimate_scanner_bias(samples, runs), thresholds
    )
