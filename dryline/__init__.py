"""dryline: batch and streaming analytics for a fruit-drying plant on Apache Spark."""

from dryline.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
