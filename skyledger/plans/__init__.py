"""Batch jobs, one module per subject area.

Each module contains DataFrame transformations and jobs that take paths. Each of these has a
*query*: a function of `(spark, data_dir)` that runs it on the tables in a data directory.
Queries write any output to a new directory under `spark.checkpoint.dir` and never modify their input.

Each module has a companion `<module>_sql.py` with a reference implementation in plain DuckDB SQL,
which is not designed to scale. The tests check that both produce the same results.
"""
