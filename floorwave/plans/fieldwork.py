"""Jobs for planning survey routes and validating survey runs."""

from pyspark.sql import DataFrame, SparkSession

from floorwave.operators import routes, scans, sufficiency
from floorwave.plans.inputs import load_samples
from floorwave.settings import DEFAULT_THRESHOLDS, VISIT_GAP_SECONDS, Thresholds
from floorwave.sources.tables import read_table


def survey_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each run's serpentine route, with one row per step."""
    return routes.build_survey_plan(read_table(spark, data_dir, "survey_runs"))


def visit_route_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each visit in the scan dumps and its planned position."""
    return routes.compare_visits_to_plan(
        read_table(spark, data_dir, "scan_dumps"),
        read_table(spark, data_dir, "survey_runs"),
    )


def visit_sessions(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionize scan records into visits by capture time, ignoring their visit ids."""
    return scans.visit_sessions(
        read_table(spark, data_dir, "scan_records"), gap_seconds
    )


def repeat_scan_sufficiency(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Measure how often each site's findings would change if the scanner stopped after fewer repeated scans."""
    return sufficiency.evaluate_scan_sufficiency(
        read_table(spark, data_dir, "scan_records"), thresholds
    )


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run that uploads samples with its plan, and return the step to resume from."""
    runs = read_table(spark, data_dir, "survey_runs").where("upload_form = 'samples'")
    return routes.compute_run_completeness(runs, load_samples(spark, data_dir))


def resurvey_route(
    spark: SparkSession,
    data_dir: str,
    *,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Plan a short route per site that revisits only its weak or unstable points."""
    return routes.plan_resurvey_route(
        load_samples(spark, data_dir, network), thresholds
    )
