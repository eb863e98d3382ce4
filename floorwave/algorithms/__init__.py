"""General-purpose distributed algorithms with no radio-specific logic.

Each returns exact results regardless of group size: the input to any single task is bounded, either by a
runtime check or by construction.
"""
