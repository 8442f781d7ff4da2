"""Job entry points, each taking a SparkSession and a folder of Parquet tables.

The folder holds ``<table>.parquet`` for the tables in ``sources.schemas`` and is never modified.
Jobs that write use a fresh warehouse on the cluster's scratch storage and return their output,
so these functions can also be used to dry-run a job before running it on production tables.
"""
