"""lakeshore: transaction and market analytics on Apache Spark.

The package turns landed transaction files, a broker topic of transaction
events, market-data snapshots and pipeline run logs into bronze, silver and
gold tables, anomaly flags, customer profiles, market signals and health
metrics. Every operator is a function from DataFrame to DataFrame, so the
same logic serves batch jobs and Structured Streaming micro-batches.

Subpackages
-----------
functions  column expressions (parsing, tiers, labels)
sources    readers for landed files, broker records and stored tables
operators  DataFrame operators (cleaning, gold aggregates, market, serving, metrics)
plans      end-to-end jobs that chain operators and write layers
streaming  Structured Streaming jobs with checkpoints and idempotent sinks
"""

__version__ = "0.1.0"
