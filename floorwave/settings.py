"""Thresholds, defaults and grouping keys shared by all jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

Keys = Sequence[str]

# Key columns for each entity. A position is an (x, y) location on a floor, a point is a position for one
# network, and an AP point (or spot) is a position for one access point.
SITE_KEY = ("site_id",)
NETWORK_KEY = ("site_id", "ssid")
ACCESS_POINT_KEY = ("site_id", "ssid", "bssid")
POSITION_KEY = ("site_id", "x", "y")
POINT_KEY = ("site_id", "ssid", "x", "y")
AP_POINT_KEY = ("site_id", "ssid", "bssid", "x", "y")
RUN_KEY = ("site_id", "run_id")
VISIT_KEY = ("site_id", "visit_id", "x", "y")
SAMPLE_KEY = ("site_id", "visit_id", "x", "y", "ssid", "bssid")

# Environment variables that set the default target of the single-network and single-access-point jobs.
NETWORK_ENV_VAR = "FLOORWAVE_NETWORK"
ACCESS_POINT_ENV_VAR = "FLOORWAVE_ACCESS_POINT"

# Maximum gap between scans within a visit, and maximum delay after capture before an upload counts as late.
VISIT_GAP_SECONDS = 30
LATE_AFTER_SECONDS = 3600


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for classifying points, as a percentage of full signal strength.

    A point is weak when its best signal is below ``weak``, blind when it is below ``blind``, and
    unstable when its mean standard deviation across repeated scans is above ``std``.
    """

    weak: float = 60
    blind: float = 40
    std: float = 8


DEFAULT_THRESHOLDS = Thresholds()
