"""encore: a Spark library that turns a music app's raw activity log and song
catalog into an analytics-ready star schema, and reports on it.

Layout:

* ``encore.sources``    reading landed tables and raw JSON, and the warehouse of written tables
* ``encore.functions``  column expressions: typing, timestamps, JSON text, text cleanup
* ``encore.operators``  DataFrame -> DataFrame building blocks (star tables, keys, sessions, ...)
* ``encore.plans``      runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame
* ``encore.streaming``  the same builds and reports as Structured Streaming queries
"""

__version__ = "0.1.0"
