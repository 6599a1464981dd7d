"""fareway: a Spark-native pipeline that turns monthly taxi-trip Parquet drops into tested, query-ready tables.

It registers landed files without copying them, keeps a load log as the history of every table, builds
staging, a month-partitioned fact table and a calendar dimension, checks them, and reports demand, revenue
and tipping. Everything runs as Spark DataFrame, SQL and Structured Streaming jobs.
"""

__version__ = "0.1.0"
