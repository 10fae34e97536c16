"""Structured Streaming jobs.

Jobs whose state can be bounded by a watermark use Spark's stateful operators. Jobs that must accept arbitrarily
late data, or that need all rows for a key in order, run per micro-batch against a `milepost.sources.ledger.Ledger`,
where the batch operators can split hot keys.
"""
