"""Payment analytics on Spark: from raw feeds to trusted tables, marts, reports and models."""

__version__ = "0.1.0"
