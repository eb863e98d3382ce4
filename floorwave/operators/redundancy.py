"""Identify the primary and backup access points at each point, and those that are redundant."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    greatest,
    lead,
    least,
    lit,
    xxhash64,
)

from floorwave.algorithms.components import connected_components
from floorwave.algorithms.cover import greedy_cover
from floorwave.algorithms.neighbours import self_join_pairs
from floorwave.algorithms.ordering import OrderedGroups, top_n_per_group, with_rank
from floorwave.operators.points import aggregate_best_signal
from floorwave.runtime import join_hot, materialize, alias_columns
from floorwave.settings import (
    ACCESS_POINT_KEY,
    DEFAULT_THRESHOLDS,
    NETWORK_KEY,
    POSITION_KEY,
    POINT_KEY,
    Thresholds,
)


def find_best_servers(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each point's strongest access point, its backup and the number of access points with good signal."""
    ap_signals = aggregate_best_signal(samples, ACCESS_POINT_KEY)
    good_ap_counts = ap_signals.groupBy(*POINT_KEY).agg(
        count_if(col("best_signal") >= thresholds.weak).alias("good_aps")
    )
    return _get_top_two_aps(ap_signals).join(good_ap_counts, list(POINT_KEY))


def compute_outage_impact(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count, per access point, the points that would become weak or blind or lose all signal if it failed.

    A point is affected only when its strongest access point fails, and then falls back to the second strongest.
    """
    ap_signals = aggregate_best_signal(samples, ACCESS_POINT_KEY)
    signal = col("best_signal")
    fallback_signal = coalesce("second_signal", lit(float("-inf")))
    impact_aggs = {
        "newly_weak": count_if(
            (signal >= thresholds.weak) & (fallback_signal < thresholds.weak)
        ),
        "newly_blind": count_if(
            (signal >= thresholds.blind) & (fallback_signal < thresholds.blind)
        ),
        "newly_unheard": "count_if(second_signal IS NULL)",
    }
    impact_counts = (
        _get_top_two_aps(ap_signals)
        .groupBy(*NETWORK_KEY, *alias_columns(bssid="best_bssid"))
        .agg(*alias_columns(**impact_aggs))
    )
    point_counts = ap_signals.groupBy(*ACCESS_POINT_KEY).agg(
        *alias_columns(heard_points="count(best_signal)")
    )
    return point_counts.join(impact_counts, list(ACCESS_POINT_KEY), "left").fillna(
        0, list(impact_aggs)
    )


def detect_handovers(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the handovers between access points for a simulated client following each run's route.

    The client connects to the strongest access point at each visit. ``late_handovers`` counts those made
    after the previous signal had already become weak, which is where call quality degrades.
    """
    route_key = [*NETWORK_KEY, "run_id"]
    visits = samples.groupBy(*route_key, "visit_id").agg(
        *alias_columns(
            logged_at="min(logged_at)",
            to_bssid="min_by(bssid, struct(-signal_avg, bssid))",
            signal="max(signal_avg)",
        )
    )
    late_count = count_if(col("signal_before") < thresholds.weak)
    return (
        OrderedGroups.of(visits, route_key, ["logged_at", "visit_id"])
        .with_previous(from_bssid="to_bssid", signal_before="signal")
        .rows()
        .where("from_bssid != to_bssid")
        .groupBy(*NETWORK_KEY, "from_bssid", "to_bssid")
        .agg(
            *alias_columns(
                handovers="count(*)",
                late_handovers=late_count,
                mean_signal_before="avg(signal_before)",
            )
        )
    )


def find_similar_footprints(
    samples: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    min_fraction: float = 0.8,
    min_positions: int = 10,
) -> DataFrame:
    """Return all BSSID pairs whose footprints have a Jaccard similarity of at least ``min_fraction``.

    A footprint is the set of positions with good signal. Candidates are pruned by prefix and size filtering
    (Bayardo, Ma and Srikant, 2007): similar footprints must share one of the least frequent positions of
    each and be close in size. The remaining pairs are verified against their full footprints.
    """
    good_positions = (
        samples.where(col("signal_avg") >= thresholds.weak)
        .select("bssid", *POSITION_KEY)
        .distinct()
    )
    footprint_sizes = (
        good_positions.groupBy("bssid")
        .agg(*alias_columns(size="count(*)"))
        .where(col("size") >= min_positions)
    )
    footprints = materialize(join_hot(good_positions, footprint_sizes, ["bssid"]))
    position_frequencies = footprints.groupBy(*POSITION_KEY).agg(
        *alias_columns(crowd="count(*)")
    )
    relaxed_fraction = min_fraction - 1e-9
    prefixes = with_rank(
        join_hot(footprints, position_frequencies, POSITION_KEY),
        ["bssid"],
        ["crowd", *POSITION_KEY],
    ).where(expr("size - rank_no + 1") >= col("size") * relaxed_fraction)
    prefixes = materialize(
        prefixes.select(xxhash64(*POSITION_KEY).alias("place"), "bssid", "size")
    )
    candidates = (
        self_join_pairs(prefixes, ["place"], "bssid")
        .where(
            least("size_a", "size_b") >= greatest("size_a", "size_b") * relaxed_fraction
        )
        .select("bssid_a", "bssid_b", *alias_columns(sizes="size_a + size_b"))
        .distinct()
    )
    return (
        candidates.join(
            footprints.select(*POSITION_KEY, *alias_columns(bssid_a="bssid")), "bssid_a"
        )
        .join(
            footprints.select(*POSITION_KEY, *alias_columns(bssid_b="bssid")),
            ["bssid_b", *POSITION_KEY],
        )
        .groupBy("bssid_a", "bssid_b")
        .agg(
            *alias_columns(
                shared_points="count(*)",
                shared_fraction="count(*) / (max(sizes) - count(*))",
            )
        )
        .where(col("shared_fraction") >= min_fraction)
    )


def find_roaming_domains(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group each network's access points into connected components, linked by shared positions of good signal.

    The access points at a position are linked to the lowest BSSID there, which needs only one edge each.
    """
    ap_signals = materialize(aggregate_best_signal(samples, ACCESS_POINT_KEY))
    good_signals = ap_signals.where(col("best_signal") >= thresholds.weak)
    edges = (
        join_hot(
            good_signals,
            good_signals.groupBy(*POINT_KEY).agg(*alias_columns(hub="min(bssid)")),
            POINT_KEY,
        )
        .where("bssid != hub")
        .select("ssid", "bssid", "hub")
        .distinct()
        .select(
            *alias_columns(
                node="struct(ssid, hub AS bssid)", other="struct(ssid, bssid)"
            )
        )
    )
    components = connected_components(edges).select(
        "node.*", *alias_columns(component="component.bssid")
    )
    members = materialize(
        ap_signals.select("ssid", "bssid")
        .distinct()
        .join(components, ["ssid", "bssid"], "left")
        .withColumn("component", coalesce("component", "bssid"))
    )
    domains = members.groupBy("ssid", "component").agg(
        *alias_columns(domain_bssid="min(bssid)", domain_size="count(*)")
    )
    return join_hot(members, domains, ["ssid", "component"]).drop("component")


def select_essential_aps(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Select and rank a small set of access points that preserves each network's good coverage (greedy set cover)."""
    good_positions = (
        samples.where(col("signal_avg") >= thresholds.weak)
        .select(*ACCESS_POINT_KEY, "x", "y")
        .distinct()
    )
    selected_aps = greedy_cover(
        good_positions.select(
            *NETWORK_KEY, *alias_columns(choice="bssid", item="struct(x, y)")
        ),
        NETWORK_KEY,
    )
    return selected_aps.select(
        *NETWORK_KEY,
        "pick_no",
        *alias_columns(bssid="choice", new_points="gain", covered_points="covered")
    )


def _get_top_two_aps(ap_signals: DataFrame) -> DataFrame:
    signal_order = [desc("best_signal"), "bssid"]
    point_window = Window.partitionBy(*POINT_KEY).orderBy(*signal_order)
    second_ap_cols = alias_columns(
        second_bssid=lead("bssid").over(point_window),
        second_signal=lead("best_signal").over(point_window),
    )
    return (
        top_n_per_group(ap_signals, POINT_KEY, signal_order, 2)
        .select(
            *POINT_KEY,
            *alias_columns(best_bssid="bssid"),
            "best_signal",
            *second_ap_cols,
            "rank_no"
        )
        .where("rank_no = 1")
        .drop("rank_no")
    )
