"""Spark pipelines that build validated bronze, silver and gold tables from raw order data."""

__version__ = "0.1.0"
