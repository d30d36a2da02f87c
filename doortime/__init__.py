"""Delivery-time prediction on Spark, from raw order text to validated prediction files."""

__version__ = "0.1.0"
