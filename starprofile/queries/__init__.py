"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` is read-only and holds one ``<table>.parquet`` per table in :mod:`starprofile.schema`.
Queries that write data use a new scratch directory and return what they wrote there.
The ``*_sql`` modules contain the DuckDB reference queries that the tests compare against.
"""
