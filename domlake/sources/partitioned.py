"""Partitioned Parquet writes that replace only the partitions they carry."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def replace_partitions(df: DataFrame, path: str, *parts: str, keys: Iterable[tuple] = ()) -> None:
    """Write ``df`` under ``path`` partitioned by ``parts``, replacing only those partitions.

    Dynamic partition overwrite keeps every partition the data does not
    carry, so a rerun rewrites exactly what it wrote before.  The rebalance
    hint gives a few well-sized files per partition instead of one per task,
    and lets adaptive execution split a skewed partition.  ``keys`` are values
    of ``parts`` that are replaced even if ``df`` has no row for them.
    """
    (
        df.hint("rebalance", *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )
    empty_partitions(df, path, parts, keys)


def empty_partitions(df: DataFrame, path: str, parts: Iterable[str], keys: Iterable[tuple]) -> None:
    """Replace those of the partitions ``keys`` that ``df`` has no row for by empty ones."""
    parts, keys = list(parts), {tuple(map(str, key)) for key in keys}
    if not keys:
        return
    filled = {tuple(map(str, row)) for row in df.select(*parts).distinct().collect()}
    nothing = df.sparkSession.createDataFrame([], df.drop(*parts).schema)
    for key in sorted(keys - filled):
        folder = "/".join(f"{part}={value}" for part, value in zip(parts, key))
        nothing.write.mode("overwrite").parquet(f"{path}/{folder}")
