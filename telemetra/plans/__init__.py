"""Ready-made queries over a folder of fleet tables.

Each query takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet table per name (``raw_pings.parquet``, ``truck_details.parquet``,
...), and returns a DataFrame. Queries that run the streaming jobs keep
their tables and checkpoints under the session's ``spark.checkpoint.dir``.
"""
