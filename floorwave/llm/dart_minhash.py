"""DartMinHash (Christiani, 2020): signatures whose collision probability is the weighted Jaccard similarity.

Each element has an unbounded (weight, rank) plane with random points, called darts, drawn from a Poisson
process of unit density. Darts are derived by hashing, so they are identical for all sets. A set hits the
darts that fall within its weight for that element. Each dart maps to one signature coordinate, which keeps
the hit with the minimum rank. That dart is uniformly distributed over the union of two sets, so their
coordinates match with the probability that it lies in their intersection.

Only darts below a rank limit are generated, so a signature of ``k`` coordinates costs about
``k log k`` darts plus a few per element, rather than ``k`` per element.
"""

import math

import numpy as np

from floorwave.llm.texts import Bags, expand_counts, mix64

# CDF of Poisson(1), the number of darts in a region of unit area.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])


def compute_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Return a row of ``num_hashes`` coordinates per bag of positive weights. Empty bags share one signature."""
    total_weights = bags.totals()
    min_ranks = np.full(bags.size * num_hashes, np.inf)
    is_incomplete = total_weights > 0
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    while is_incomplete.any():
        mask = is_incomplete[bags.owners]
        bag_idx = bags.owners[mask]
        entry_idx, dart_hashes, ranks = _generate_darts(
            bags.elements[mask], bags.weights[mask], num_darts / total_weights[bag_idx]
        )
        np.minimum.at(
            min_ranks,
            bag_idx[entry_idx] * num_hashes
            + (dart_hashes % np.uint64(num_hashes)).astype(np.intp),
            ranks,
        )
        is_incomplete &= np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)
        num_darts *= 2
    # A rank has about 50 random bits, enough to serve as the dart's fingerprint.
    return min_ranks.view(np.uint64).reshape(-1, num_hashes)


def compute_band_keys(bags: Bags, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Return one LSH key per bag and band. Keys are seeded with the band index, so they differ across bands."""
    signatures = compute_signatures(bags, num_bands * rows_per_band).reshape(
        -1, num_bands, rows_per_band
    )
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = mix64(mix64(keys) ^ signatures[:, :, row])
    return keys.view(np.int64)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the entry index, hash and rank of each dart within its element's weight and rank limit.

    The plane is split by weight into strips (0 to 1, 1 to 3, 3 to 7 and so on), and each strip by rank into
    regions of unit area. A region's hash determines the number and positions of its darts.
    """
    entry_idx, strip_no = expand_counts(np.frexp(np.ceil(weights))[1])
    widths = np.ldexp(1.0, strip_no)
    scaled_limits = rank_limits[entry_idx] * widths
    weight_fractions = (weights[entry_idx] - (widths - 1)) / widths
    strip_idx, region_no = expand_counts(np.ceil(scaled_limits).astype(np.intp))
    region_hashes = mix64(
        mix64(mix64(elements[entry_idx]) + strip_no.view(np.uint64))[strip_idx]
        + region_no.view(np.uint64)
    )

    region_idx, dart_no = expand_counts(
        np.searchsorted(_POISSON_CDF, _hash_to_unit_interval(region_hashes))
    )
    rank_hashes = mix64(region_hashes[region_idx] + dart_no.view(np.uint64))
    weight_hashes = mix64(rank_hashes)
    strip_idx = strip_idx[region_idx]
    scaled_ranks = region_no[region_idx] + _hash_to_unit_interval(rank_hashes)
    hits = np.flatnonzero(
        (scaled_ranks <= scaled_limits[strip_idx])
        & (_hash_to_unit_interval(weight_hashes) < weight_fractions[strip_idx])
    )
    return (
        entry_idx[strip_idx[hits]],
        weight_hashes[hits],
        scaled_ranks[hits] / widths[strip_idx[hits]],
    )


def _hash_to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53
