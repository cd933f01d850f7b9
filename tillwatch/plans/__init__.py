"""Predefined queries that take a SparkSession and a data directory and return a DataFrame.

A data directory holds one ``<name>.parquet`` per table, or is an audit store. Queries never modify
it. Those that run a job or a stream use a scratch store in the shared directory, seeded from the
data directory's tables. Each module's ``<module>_sql`` companion holds the equivalent DuckDB SQL.
"""

from datetime import datetime

# Default run timestamp for queries: the snapshot time of the example tables.
SNAPSHOT_AT = datetime(2025, 6, 30, 20)
