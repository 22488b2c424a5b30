"""Reports and batch jobs, one package per domain.

Within a package, ``queries`` exposes the jobs as functions of ``(spark, data_dir)`` that run on a
directory of Parquet tables with default parameters. ``sql`` holds independent reference
implementations in DuckDB SQL, and the tests compare the two.
"""
