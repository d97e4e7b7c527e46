"""End-to-end jobs.  Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that store results write them under a fresh folder below the session's
``spark.checkpoint.dir`` and return the stored table.
"""
