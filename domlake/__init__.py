"""domlake: Spark jobs for a national register of residential buildings.

The register arrives as daily snapshots: ZIP archives holding UTF-16 CSV
files.  The jobs here unpack and land them, read and clean the messy text
columns (construction year, area, residents, managing-company id), report on
each snapshot day, stage the cleaned rows as CSV and load them into a typed,
date-partitioned Parquet mart.  Every step is a plain DataFrame or Column
function; the caller owns the SparkSession.
"""

__all__ = ["schema", "functions", "operators", "sources", "plans", "streaming"]
