"""Reusable DataFrame query patterns that keep results exact and partitions balanced under key skew.

A plain `Window.partitionBy("vid")` sends all rows of a shared vehicle id to one task. These functions compute
the same results using groups of bounded size.
"""
