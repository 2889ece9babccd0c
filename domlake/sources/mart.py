"""The typed mart: Parquet partitioned by ``run_date``, sorted by ``house_id``.

Rows are only appended by default, as the register's loads always did;
``replace_day`` rewrites just the partitions of the days being loaded
(dynamic partition overwrite), so a rerun leaves one copy per day while
every other day is kept.
"""

from pyspark.sql import DataFrame, SparkSession

from domlake.schema import MART_COLUMNS, MART_SCHEMA
from domlake.sources.files import exists
from domlake.sources.partitioned import empty_partitions

# The mart's standard query: addresses of the 25 largest buildings above 60
# square metres.  NaN is not greater than 60 and ties in area go to the
# least address, NULL first, so every run lists the same rows.
TOP_BUILDINGS_SQL = """
SELECT address
FROM {table}
WHERE square > 60 AND NOT isnan(square)
ORDER BY square DESC, address ASC NULLS FIRST
LIMIT 25
"""


def create_mart(spark: SparkSession, path: str) -> None:
    """Create an empty mart with its types at ``path`` unless one exists."""
    if exists(path):
        return
    spark.createDataFrame([], MART_SCHEMA).write.partitionBy("run_date").parquet(path)


def load_mart(df: DataFrame, path: str, mode: str = "append", days=()) -> None:
    """Write mart rows (``MART_COLUMNS``) into the mart at ``path``.

    ``mode`` is ``append`` (add every row, repeats kept) or ``replace_day``
    (overwrite only the run_date partitions present in ``df``, and those of
    ``days``, which are left empty if ``df`` has no rows for them).  Rows are
    range-partitioned on (run_date, house_id) and sorted within each task,
    so every stored file covers one contiguous, sorted house_id range.
    """
    if mode not in ("append", "replace_day"):
        raise ValueError(f"unknown mart load mode: {mode}")
    create_mart(df.sparkSession, path)
    out = df.select(*MART_COLUMNS).repartitionByRange("run_date", "house_id").sortWithinPartitions("run_date", "house_id")
    writer = out.write.partitionBy("run_date")
    if mode == "append":
        writer.mode("append").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
        empty_partitions(df.select(*MART_COLUMNS), path, ["run_date"], [(day,) for day in days])


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The mart at ``path`` with its declared types."""
    return spark.read.schema(MART_SCHEMA).parquet(path).select(*MART_COLUMNS)


def copy_mart(mart: DataFrame, path: str) -> None:
    """Write an existing mart's rows as a new mart at ``path``."""
    load_mart(mart, path, mode="append")


def query_mart(mart: DataFrame, sql: str = TOP_BUILDINGS_SQL, table: str = "house_mart") -> DataFrame:
    """Run ``sql`` over ``mart`` registered as the view ``table``.

    ``{table}`` in the text is replaced by the view name, so the load and
    the query share one configurable table name.
    """
    mart.createOrReplaceTempView(table)
    return mart.sparkSession.sql(sql.replace("{table}", table))
