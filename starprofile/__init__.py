"""Spark jobs that load health estimates into a star schema, then enrich, map and cluster them."""

__version__ = "0.1.0"
