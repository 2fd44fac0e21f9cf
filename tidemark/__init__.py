"""tidemark: change-data-capture analytics on Apache Spark.

Decode database change messages into append-only raw tables, rebuild current
state by log sequence number, and compute commerce metrics, live views, feed
monitors and data-quality checks as DataFrame and Structured Streaming jobs.
"""

__version__ = "0.1.0"
