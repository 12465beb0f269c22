"""Incremental loads, reports and audits for industrial maintenance records on Spark."""

__version__ = "0.1.0"
