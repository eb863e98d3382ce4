"""Cross-floor analysis of access points (APs) within a building."""

from pyspark.sql import DataFrame

from floorwave.operators.points import aggregate_best_signal
from floorwave.runtime import join_hot, materialize, alias_columns
from floorwave.settings import ACCESS_POINT_KEY, POINT_KEY, SITE_KEY

_BUILDING_AP_KEY = ("campus", "building", "bssid")


def compute_cross_floor_leakage(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per AP and floor where it is detected under any SSID, along with its home floor.

    The home floor is the one in the building with the AP's highest signal; ties are broken by most points
    detected, then by lowest site ID. ``floor_gap`` is the number of floors above the home floor. On other
    floors, ``serving_points`` counts the positions where the AP would attract clients through a ceiling.
    Sites without a campus, building or floor number are excluded.
    """
    floors = sites.where("campus != '' AND building != '' AND floor_no IS NOT NULL")
    floor_coverage = materialize(
        join_hot(_compute_ap_coverage(samples), floors, SITE_KEY)
    )
    home_floors = floor_coverage.groupBy(*_BUILDING_AP_KEY).agg(
        *alias_columns(
            home="min_by(struct(site_id, floor_no), struct(-peak_signal, -heard_points, site_id))"
        )
    )
    home_cols = alias_columns(
        home_site_id="home.site_id", floor_gap="bigint(floor_no) - home.floor_no"
    )
    return join_hot(floor_coverage, home_floors, _BUILDING_AP_KEY).select(
        "site_id", "bssid", *home_cols, "peak_signal", "heard_points", "serving_points"
    )


def _compute_ap_coverage(samples: DataFrame) -> DataFrame:
    """Compute peak signal per site and BSSID, and count the positions where it is detected or strongest in a network."""
    ap_signals = materialize(aggregate_best_signal(samples, ACCESS_POINT_KEY))
    max_signals = ap_signals.groupBy(*POINT_KEY).agg(
        *alias_columns(strongest="max(best_signal)")
    )
    return (
        join_hot(ap_signals, max_signals, POINT_KEY)
        .groupBy(*SITE_KEY, "bssid", "x", "y")
        .agg(
            *alias_columns(
                signal="max(best_signal)", serves="bool_or(best_signal = strongest)"
            )
        )
        .groupBy(*SITE_KEY, "bssid")
        .agg(
            *alias_columns(
                peak_signal="max(signal)",
                heard_points="count(*)",
                serving_points="count_if(serves)",
            )
        )
    )
