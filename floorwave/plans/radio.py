"""Radio planning jobs: redundancy, channels, problem areas and access point placement."""

from pyspark.sql import DataFrame, SparkSession

from floorwave.operators import buildings, channels, redundancy, scans, zones
from floorwave.plans.inputs import load_one_network, load_samples
from floorwave.settings import DEFAULT_THRESHOLDS, Thresholds
from floorwave.sources.tables import read_table


def best_server_map(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find the serving access point and its backup at each point."""
    return redundancy.find_best_servers(load_samples(spark, data_dir), thresholds)


def ap_outage_impact(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the points whose coverage would degrade if each access point failed."""
    return redundancy.compute_outage_impact(load_samples(spark, data_dir), thresholds)


def similar_ap_footprints(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find BSSIDs with nearly identical coverage, indicating multiple SSIDs on one radio or redundant hardware."""
    return redundancy.find_similar_footprints(load_samples(spark, data_dir), thresholds)


def roaming_domains(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group each network's access points into connected components where a client can roam with good signal."""
    return redundancy.find_roaming_domains(load_samples(spark, data_dir), thresholds)


def roaming_handovers(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count total and late handovers between access points along the survey routes."""
    return redundancy.detect_handovers(load_samples(spark, data_dir), thresholds)


def cross_floor_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each access point a home floor, and report where it reaches and serves the building's other floors."""
    return buildings.compute_cross_floor_leakage(
        load_samples(spark, data_dir), read_table(spark, data_dir, "sites")
    )


def essential_ap_set(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Select a small set of access points that preserves all of a network's good coverage at a site."""
    return redundancy.select_essential_aps(load_samples(spark, data_dir), thresholds)


def ap_dropout_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often access points drop out between the repeated scans of a visit."""
    return scans.compute_dropout_rates(read_table(spark, data_dir, "scan_records"))


def channel_usage(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report the current distribution of each site's access points across channels and radio types."""
    return channels.compute_channel_usage(load_samples(spark, data_dir), thresholds)


def cochannel_overlap(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find access points with overlapping coverage on the same channel."""
    return channels.compute_cochannel_overlap(load_samples(spark, data_dir), thresholds)


def channel_plan(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Propose non-overlapping channels for each network's 2.4 GHz access points."""
    return channels.plan_channels(load_samples(spark, data_dir), thresholds)


def weak_zones(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Merge adjacent weak and blind points into zones, so that each problem area is reported once."""
    return zones.find_weak_zones(load_samples(spark, data_dir), thresholds)


def steps_to_coverage(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the number of steps from each weak point to normal coverage."""
    return zones.compute_steps_to_coverage(load_samples(spark, data_dir), thresholds)


def new_ap_placement(
    spark: SparkSession,
    data_dir: str,
    *,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    reach: float = 3,
) -> DataFrame:
    """Suggest new access point locations so that each of a network's weak points is within ``reach`` of one."""
    return zones.suggest_ap_placements(
        load_one_network(spark, data_dir, network), thresholds, reach
    )
