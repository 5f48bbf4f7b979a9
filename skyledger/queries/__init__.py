"""Predefined queries: functions that take a session and a data directory and return a DataFrame.

The data directory contains the Parquet tables in ``skyledger.sources.datasets.TABLES`` and is never
modified. Queries that load or publish data use temporary copies in the shared checkpoint directory,
which last for the lifetime of the application. To persist those tables, call the underlying job
with your own paths.
"""
