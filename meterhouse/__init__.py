"""Spark ETL and analytics that build a warehouse from an electricity distributor's raw exports."""

__version__ = "0.1.0"
