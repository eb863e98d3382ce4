"""Build and name heatmap layers, and expose their raster cells or raw points."""

from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, lower, when

from floorwave.functions.geometry import EXTENT_AGGREGATES
from floorwave.functions.text import ap_layer_names, combined_layer_names
from floorwave.runtime import join_hot, materialize, alias_columns, spread
from floorwave.settings import ACCESS_POINT_KEY, POINT_KEY, AP_POINT_KEY, Keys
from floorwave.surfaces.mesh import TILE_POINTS, triangulate
from floorwave.surfaces.raster import RASTER_SIDE, cell_position, rasterize

LAYER_KEY = ("site_id", "ssid", "layer_kind", "bssid")
AP_LAYER_KIND = "ap"
COMBINE_MODES = ("max", "mean")


@dataclass(frozen=True)
class Layers:
    """Measured points grouped into layers.

    ``points`` has one row per layer and distinct ``x``, ``y``, with the layer's key columns and the value ``z``.
    ``shapes`` has one row per layer: its ``key``, ``point_count``, extent and ``is_surface``, which is
    false if the points are collinear.
    """

    points: DataFrame
    shapes: DataFrame
    key: Keys

    @classmethod
    def of(cls, points: DataFrame, key: Keys, having: str = "true") -> Self:
        """Group points into layers by ``key``, keeping those that satisfy the aggregate condition ``having``."""
        points = materialize(points)
        extents = (
            points.groupBy(*key)
            .agg(*alias_columns(**EXTENT_AGGREGATES, is_wanted=having))
            .where("is_wanted")
        )
        # Collinear points always lie on one of the two diagonals of their bounding box.
        is_non_collinear = f"bool_or({_is_off_diagonal_sql('y_min', 'y_max')}) AND bool_or({_is_off_diagonal_sql('y_max', 'y_min')})"
        shapes = (
            join_hot(points, extents, key)
            .groupBy(*key)
            .agg(
                *alias_columns(
                    point_count="count(*)",
                    **EXTENT_AGGREGATES,
                    is_surface=is_non_collinear,
                )
            )
        )
        return cls(points.select(*key, "x", "y", "z"), materialize(shapes), key)

    def where(self, condition: Column | str) -> Self:
        """Filter the layers by a condition on their shape or key columns."""
        return replace(self, shapes=self.shapes.where(condition))

    def with_key(self, **columns: Column) -> Self:
        """Add key columns, which must be functionally dependent on the existing key."""
        return replace(
            self, shapes=self.shapes.withColumns(columns), key=(*self.key, *columns)
        )

    def own_points(self) -> DataFrame:
        """Return the points of these layers, joined with their layer's shape."""
        return join_hot(
            self.points,
            self.shapes,
            [name for name in self.key if name in self.points.columns],
        )

    def summary(self) -> DataFrame:
        """Return one row per layer: ``layer_form`` (``surface`` or ``points``), ``point_count`` and extent."""
        layer_form = alias_columns(layer_form="if(is_surface, 'surface', 'points')")
        return self.shapes.select(
            *self.key, *layer_form, "point_count", *EXTENT_AGGREGATES
        )

    def bare_points(self) -> DataFrame:
        """Return the raw points of layers that cannot be interpolated, for display in place of a surface."""
        return (
            self.where("NOT is_surface")
            .own_points()
            .select(*self.key, "x", "y", "z", "point_count")
        )

    def mesh(self, tile_points: int = TILE_POINTS) -> DataFrame:
        """Return the Delaunay mesh of each layer that can be interpolated."""
        surfaces = self.where("is_surface")
        return triangulate(
            surfaces.own_points(), surfaces.shapes, self.key, tile_points
        )

    def cells(
        self, side: int = RASTER_SIDE, tile_points: int = TILE_POINTS
    ) -> DataFrame:
        """Return the linearly interpolated raster cells within each layer's convex hull, co-located by layer."""
        return rasterize(self.mesh(tile_points), self.key, side)

    def blank_raster(self, side: int = RASTER_SIDE) -> DataFrame:
        """Return all cell positions, inside or outside the convex hull, of each layer that can be interpolated."""
        cells = spread(self.summary().where("layer_form = 'surface'"), *self.key)
        for index_column in ("ix", "iy"):
            cells = cells.withColumn(
                index_column, expr(f"explode(sequence(0, {side - 1}))")
            )
        return cells.select(
            *self.key, "ix", "iy", *alias_columns(**cell_position(side))
        )


def aggregate_layer_points(samples: DataFrame, *kinds: str) -> DataFrame:
    """Return the distinct points of each layer of the given kinds, with their value ``z``.

    An ``ap`` layer holds the mean signal of one access point. ``max`` and ``mean`` layers apply that aggregate
    to all of a network's samples and have an empty ``bssid``. Samples are aggregated before they are
    exploded by kind, so a task holds each point only once.
    """
    agg_exprs = alias_columns(
        mean="avg(signal_avg)", least="min(signal_avg)", greatest="max(signal_avg)"
    )
    point_dfs = []
    if AP_LAYER_KIND in kinds:
        point_dfs.append(
            samples.groupBy(*AP_POINT_KEY)
            .agg(*agg_exprs)
            .withColumn("layer_kind", lit(AP_LAYER_KIND))
        )
    if modes := [kind for kind in kinds if kind != AP_LAYER_KIND]:
        combined_points = samples.groupBy(*POINT_KEY).agg(*agg_exprs)
        point_dfs.append(
            combined_points.select(
                "*", *alias_columns(bssid="''", layer_kind=explode(lit(modes)))
            )
        )
    z_column = alias_columns(z="if(layer_kind = 'max', greatest, mean)")
    return reduce(DataFrame.unionByName, point_dfs).select(
        *LAYER_KEY, "x", "y", *z_column, "least", "greatest"
    )


def build_heatmap_layers(
    samples: DataFrame, *kinds: str, skip_flat: bool = True
) -> Layers:
    """Build layers of the given kinds. With ``skip_flat``, access points with a constant signal get no layer."""
    layer_filter = f"layer_kind != '{AP_LAYER_KIND}' OR min(least) < max(greatest)"
    return Layers.of(
        aggregate_layer_points(samples, *kinds),
        LAYER_KEY,
        layer_filter if skip_flat else "true",
    )


def build_combined_layers(samples: DataFrame, mode: str) -> Layers:
    """Build one layer per network from the ``max`` or ``mean`` of the samples at each point."""
    if mode not in COMBINE_MODES:
        raise ValueError(f"mode must be 'max' or 'mean', not {mode!r}")
    return build_heatmap_layers(samples, mode)


def find_constant_signal_aps(samples: DataFrame) -> DataFrame:
    """Return the access points that get no layer because their ``signal`` is constant, along with that value."""
    signal_ranges = samples.groupBy(*ACCESS_POINT_KEY).agg(
        *alias_columns(signal="min(signal_avg)", highest="max(signal_avg)")
    )
    return signal_ranges.where("signal = highest").drop("highest")


def layer_name_columns() -> dict[str, Column]:
    """Return the filename-safe ``layer_key`` and the ``title`` expressions for a layer of any kind."""
    ap_names = ap_layer_names("ssid", "bssid")
    combined_names = combined_layer_names("ssid", "layer_kind")
    return {
        name: when(col("layer_kind") == AP_LAYER_KIND, ap_names[name]).otherwise(
            combined_names[name]
        )
        for name in ap_names
    }


def build_layer_catalog(samples: DataFrame) -> DataFrame:
    """List each access point's layer with its file name, title, extent and whether its signal is constant.

    ``same_key_layers`` is greater than 1 where a site's layers would overwrite each other on a
    case-insensitive file system.
    """
    point_stats = (
        samples.select(*AP_POINT_KEY)
        .distinct()
        .groupBy(*ACCESS_POINT_KEY)
        .agg(*alias_columns(point_count="count(*)", **EXTENT_AGGREGATES))
    )
    signal_stats = samples.groupBy(*ACCESS_POINT_KEY).agg(
        *alias_columns(distinct_values="count(DISTINCT signal_avg)")
    )
    layers = materialize(
        point_stats.join(signal_stats, list(ACCESS_POINT_KEY))
    ).withColumn("is_flat", col("distinct_values") == 1)
    stat_columns = layers.columns[len(ACCESS_POINT_KEY) :]
    layers = layers.withColumns(ap_layer_names("ssid", "bssid")).withColumn(
        "folded", lower("layer_key")
    )
    key_counts = layers.groupBy("site_id", "folded").agg(
        *alias_columns(same_key_layers="count(*)")
    )
    catalog = join_hot(layers, key_counts, ["site_id", "folded"])
    return catalog.select(
        *ACCESS_POINT_KEY, "layer_key", "title", *stat_columns, "same_key_layers"
    )


def _is_off_diagonal_sql(y_from: str, y_to: str) -> str:
    """Return a SQL predicate for points off the line from ``x_min, y_from`` to ``x_max, y_to`` beyond rounding error."""
    left = f"(x - x_min) * ({y_to} - {y_from})"
    right = f"(y - {y_from}) * (x_max - x_min)"
    return f"abs({left} - {right}) > 1e-15 * (abs({left}) + abs({right}))"
