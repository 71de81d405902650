"""Predefined analyses with the signature ``plan(spark, data_dir) -> DataFrame``.

``data_dir`` contains the tables in ``starsift.schemas.TABLE_SCHEMAS``, each as ``<name>.parquet``.
Plans never modify these tables; any output is written to a new directory under ``spark.checkpoint.dir``.

Where a plan can be expressed in SQL, the matching ``*_sql`` module contains a DuckDB reference query,
written independently of the Spark code. The tests compare the two results.
"""
