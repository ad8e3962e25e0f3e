"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan reads its tables from ``data_dir`` (see ``sources.tables``) and runs operators or jobs with
their default settings. Plans that write output use a new directory under
``spark.checkpoint.dir`` and return the written data. Streams run until all available input is processed.

Most plans have an accompanying ``.sql`` file with the equivalent query in plain DuckDB SQL.
"""
