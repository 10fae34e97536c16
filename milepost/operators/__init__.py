"""Batch operators: DataFrame-to-DataFrame transformations.

Unless documented otherwise, `reports` has the eight report fields, all non-null. Operators that choose between
versions of a report, or that reference reports in their output, also require a unique `report_id` that increases in
arrival order. No operator depends on the order or the partitioning of its input.
"""
