"""Access to the register's tables in a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from domlake.operators.cleaning import live_clean, live_rows

SNAPSHOTS = "house_snapshots"
ARCHIVES = "house_archives"
MART = "house_mart"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables>/<name>.parquet``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Raw landed register rows, every load included."""
    return read_table(spark, tables, SNAPSHOTS)


def archives(spark: SparkSession, tables: str) -> DataFrame:
    """ZIP archives waiting in the inbox, one row per file."""
    return read_table(spark, tables, ARCHIVES)


def mart(spark: SparkSession, tables: str) -> DataFrame:
    """The typed mart as loaded on earlier days."""
    return read_table(spark, tables, MART)


def live(spark: SparkSession, tables: str) -> DataFrame:
    """Landed rows from each file's latest load."""
    return live_rows(snapshots(spark, tables))


def live_cleaned(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned rows from each file's latest load."""
    return live_clean(snapshots(spark, tables))
