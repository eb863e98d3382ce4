"""Heatmaps: group measured points into layers, triangulate them, and interpolate them onto a raster."""
