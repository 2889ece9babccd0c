"""Appending rows to a database table over JDBC."""

from pyspark.sql import DataFrame

from domlake.schema import REGISTER_COLUMNS


def append_jdbc(df: DataFrame, url: str, table: str, columns=REGISTER_COLUMNS, **options) -> None:
    """Append every row of ``df`` (its ``columns``) to ``table`` at ``url``.

    Rows are only appended, never deduplicated: a retried or repeated load
    adds its rows again.  Extra ``options`` (driver, user, password,
    batchsize, numPartitions, ...) go to Spark's JDBC writer; each task
    writes its partition in batches over its own connection.
    """
    df.select(*columns).write.format("jdbc").mode("append").option("url", url).option("dbtable", table).options(**options).save()


def read_jdbc(spark, url: str, table: str, **options) -> DataFrame:
    """Read ``table`` at ``url`` back as a DataFrame."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()
