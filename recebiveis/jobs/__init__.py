"""Runnable jobs: each reads a landing folder and returns its result.

Every job is a function ``(spark, folder) -> DataFrame`` that reads the
source tables with their declared schemas and runs one plan with the
report's default parameters.  Jobs that publish data also write it under the
session's shared work folder (see :func:`recebiveis.session.work_root`).
Where a job's result can be stated in plain SQL, the SQL sits beside it as a
constant (DuckDB dialect, source tables as views under their own names).
"""
