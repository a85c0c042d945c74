"""Incremental fleet telemetry on stock Apache Spark.

GPS pings land as newline-delimited JSON. They are kept as received in a raw
table, validated into a clean table (rejects go to a quarantine table with the
first rule they fail), and folded into two serving tables: each truck's latest
position with a geofence flag, and pings per region per tumbling event-time
window. Every step is a DataFrame operator, so batch jobs, Structured Streaming
micro-batches and reports share one implementation.

Subpackages:

* ``functions``  column expressions: text parsing, validation rules, geofence
  test, window arithmetic, run-parameter checks.
* ``sources``    landing-file ingest, table layouts and exactly-once writes.
* ``operators``  DataFrame -> DataFrame building blocks: quality, merges,
  positions, windows, joins, history and reports.
* ``streaming``  the micro-batch jobs that keep the tables current.
* ``plans``      ready-made queries over a folder of fleet tables.
"""

__version__ = "0.1.0"
