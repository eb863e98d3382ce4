"""Readers and writers for input tables, CSV sample logs, results and incrementally updated tables."""
