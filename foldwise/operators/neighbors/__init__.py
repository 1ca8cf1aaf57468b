"""Nearest-neighbour search.

`join` is the entry point. `index` and `partitioned` implement its two Spark execution plans, and `placement` assigns
rows to `cells`. `corpus` represents the subset of rows held by one task, and `kernel` has the numerical routines.
"""
