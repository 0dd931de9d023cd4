"""tierlake: a PySpark lakehouse for a taxi-trip feed.

Raw feeds are landed with manifests, cleaned into a silver layer, checked and
quarantined, loaded into a star schema with slowly changing dimensions and
repeatable merges, and served as views and marts.  Migrated tables are
reconciled against their source, change logs are applied as streams, and
pipeline telemetry is analysed — all as DataFrame, Spark SQL and Structured
Streaming jobs.
"""

__version__ = "0.1.0"
