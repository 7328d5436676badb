"""Ingest delimited files into warehouse tables with Spark, with validation and enrichment."""

__version__ = "0.1.0"
