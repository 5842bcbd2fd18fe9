"""Named queries that run the operators and jobs with preset parameters on a directory of standard input tables.

Each takes a SparkSession and that directory, and returns a DataFrame. Queries that write output use a new warehouse in
the session's shared directory, so they never modify existing tables. For other dates, parameters or destinations, call
the underlying job or operator directly, or use the CLI.

The ``*_sql`` modules contain DuckDB SQL reference implementations that the tests compare the queries against.
"""

from datetime import date

# As-of dates for the named queries: one for reports and models, and one for staging row retention.
REPORT_DATE = date(2025, 5, 15)
RETENTION_DATE = date(2025, 6, 30)
