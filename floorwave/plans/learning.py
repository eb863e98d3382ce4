"""Jobs that fit models to the sample log and evaluate them on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from floorwave.models import (
    forecast,
    obstacles,
    positioning,
    prediction,
    profiles,
    propagation,
    uncertainty,
)
from floorwave.models.scanner_bias import estimate_scanner_bias
from floorwave.operators.points import aggregate_mean_signal
from floorwave.plans.inputs import load_samples
from floorwave.runtime import materialize
from floorwave.settings import ACCESS_POINT_KEY, DEFAULT_THRESHOLDS, Thresholds
from floorwave.sources.tables import read_table


def path_loss_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a path loss model for each access point, measuring distance from its strongest point."""
    return propagation.fit_path_loss(load_samples(spark, data_dir))


def ap_location_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate where each access point is mounted."""
    return propagation.locate_access_points(
        materialize(
            aggregate_mean_signal(load_samples(spark, data_dir), ACCESS_POINT_KEY)
        )
    )


def fingerprint_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict visit positions in each site's latest run from signal fingerprints, training on its earlier runs."""
    return positioning.evaluate_positioning(load_samples(spark, data_dir))


def signal_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each access point's signal at held-out points, alongside the measured values."""
    return prediction.held_out_predictions(load_samples(spark, data_dir))


def weak_point_forecast(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Forecast which points are weak in each site's latest run, based on its earlier runs."""
    return forecast.forecast_weak_points(load_samples(spark, data_dir), thresholds)


def coverage_profile_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster the networks of all sites into coverage profiles by their signal level distribution."""
    return profiles.cluster_coverage_profiles(load_samples(spark, data_dir), clusters)


def scanner_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scanner model's signal bias, so that runs with different hardware can be compared."""
    return estimate_scanner_bias(
        load_samples(spark, data_dir), read_table(spark, data_dir, "survey_runs")
    )


def surface_uncertainty(
    spark: SparkSession,
    data_dir: str,
    *,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Map each network's signal uncertainty and suggest the points to survey next."""
    return uncertainty.surface_uncertainty(
        load_samples(spark, data_dir, network), thresholds
    )


def obstacle_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each floor's walls and shielded areas from the attenuation common to its access points."""
    return obstacles.infer_obstacles(load_samples(spark, data_dir))
