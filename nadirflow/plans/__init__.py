"""Named queries that take a SparkSession and a data directory and return a DataFrame.

Each query connects the input tables to an analysis, job or stream. Queries that write output use a
new directory under `spark.checkpoint.dir` and never modify their input. `sql/` holds independent
reference implementations, used in tests, of the queries that can be expressed in SQL.
"""

# Default as-of time for evaluating a data directory: 2025-09-17 14:40 UTC.
SNAPSHOT_TIME = 1758120000
