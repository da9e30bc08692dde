"""Tillhouse: a retail lakehouse on PySpark, from raw point-of-sale exports to reports, streams and models."""

__version__ = "0.2.0"
