"""tallyline: invoice analytics on Spark.

Batch and streaming jobs over an invoice table, its customers and its change
feed: monthly issued/received ledgers kept in partitioned Parquet, change-data
capture decoding and replication, data-quality checks for loads, joins with
JSON and free-text sources, graph and distribution screens, and risk scoring.

Every job is a DataFrame -> DataFrame function built from Spark's built-in
expressions, so the same logic serves batch and Structured Streaming and the
optimizer sees the whole plan.
"""

__version__ = "0.1.0"
