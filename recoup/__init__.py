"""Spark jobs that recover money for an online retailer: import duty and disputed payments."""

__version__ = "0.1.0"
