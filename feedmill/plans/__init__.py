"""Batch jobs, organized into one package per domain.

A job takes a SparkSession and an input path and returns a DataFrame. The path points either to
the input itself or to a dataset folder that contains the inputs by name. Jobs with a `quarantine`
parameter write rejected lines there, or fail on an invalid line if `strict` is set; other jobs
skip invalid lines. Jobs with a `folder` parameter write a table there. Both paths default to a
new folder in the scratch directory.

Each package's `sql` module defines reference queries in plain DuckDB SQL, which the tests use to
verify the job results.
"""
