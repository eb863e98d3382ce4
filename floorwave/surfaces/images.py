"""Render heatmaps as PNG images to overlay on a floor plan at each layer's extent."""

import struct
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from floorwave.algorithms.bounded import solve_groups
from floorwave.runtime import alias_columns
from floorwave.surfaces.layers import Layers, layer_name_columns
from floorwave.surfaces.raster import RASTER_SIDE

# RGB palette with one entry per integer percent, from light blue at 0 to dark blue at 100. All layers use
# the same scale, so images are comparable and can share one legend.
SIGNAL_COLOURS = (
    np.linspace((214, 230, 247), (10, 46, 102), 101).round().astype(np.uint8)
)

DOT_RADIUS = 4


def render_heatmaps(layers: Layers, side: int = RASTER_SIDE) -> DataFrame:
    """Return each layer's names, extent and ``png``, with the y axis pointing up and transparency outside the convex hull.

    Layers that cannot be interpolated have their points drawn as dots.
    """
    cells = layers.cells(side).drop("x", "y").unionByName(_rasterize_dots(layers, side))
    # Palette index 0 is transparent. Pack eight indices into each 64-bit word before the shuffle.
    palette_index = "bigint(rint(least(greatest(z, 0), 100))) + 1"
    words = cells.groupBy(*layers.key, "ix", *alias_columns(word="iy div 8")).agg(
        *alias_columns(shades=f"bit_or(shiftleft({palette_index}, iy % 8 * 8))")
    )
    images = solve_groups(
        words,
        layers.key,
        ["ix", "word", "shades"],
        _encode_png,
        "png binary",
        lit(side),
    )
    return (
        layers.summary()
        .withColumns(layer_name_columns())
        .join(images.hint("merge"), list(layers.key))
    )


def _rasterize_dots(layers: Layers, side: int) -> DataFrame:
    dots = layers.where("NOT is_surface").own_points()
    for axis in "xy":
        centre = f"int(rint(coalesce(try_divide({axis} - {axis}_min, {axis}_max - {axis}_min), 0.5) * {side - 1}))"
        pixel_range = f"sequence(greatest({centre} - {DOT_RADIUS}, 0), least({centre} + {DOT_RADIUS}, {side - 1}))"
        dots = dots.withColumn(f"i{axis}", expr(f"explode({pixel_range})"))
    return dots.groupBy(*layers.key, "ix", "iy").agg(*alias_columns(z="avg(z)"))


def _encode_png(words: list[tuple], side: int) -> list[tuple]:
    column_index, word_index, word_values = np.array(words).T
    packed = np.zeros((side, side // 8 + 1), "<i8")
    packed[column_index, word_index] = word_values
    pixel_rows = packed.view(np.uint8)[:, :side].T[::-1]
    chunks = {
        b"IHDR": struct.pack(">2I5B", side, side, 8, 3, 0, 0, 0),
        b"PLTE": b"\xff\xff\xff" + SIGNAL_COLOURS.tobytes(),
        b"tRNS": b"\0",
        b"IDAT": zlib.compress(np.pad(pixel_rows, ((0, 0), (1, 0))).tobytes()),
        b"IEND": b"",
    }
    encoded_chunks = (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in chunks.items()
    )
    return [(b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks),)]
