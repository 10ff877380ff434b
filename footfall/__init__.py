"""Batch and streaming analytics for HTTP access logs, built on PySpark."""

__version__ = "0.1.0"
