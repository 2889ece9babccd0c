"""Per-day region counts kept up to date while landed files stream in.

Each micro-batch is reduced to per-load contributions: counts per
(source_file, loaded_at, snapshot_date, region).  They are stored under the
batch's own id, so a batch replayed after a failure overwrites exactly what
it wrote before and nothing is counted twice.  The counts table is then
rebuilt from the contributions of each file's latest load only, so a reload
replaces its file's earlier contribution, a late file adds to its own day,
and the result does not depend on arrival order.  Contributions are small
(one row per load and region), whatever the size of the files.

A micro-batch may hold any number of loads.  The updates table has, for each
load, the counts that it changed as they stood after it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from domlake.operators.joins import join_small
from domlake.sources.partitioned import replace_partitions

LOAD = ["source_file", "loaded_at"]
GROUP = ["snapshot_date", "region"]


def contributions(rows: DataFrame) -> DataFrame:
    """Rows per (load, day, region) of a batch of landed rows."""
    return rows.groupBy(*LOAD, *GROUP).agg(F.count("*").alias("n"))


def _live(contrib: DataFrame) -> DataFrame:
    latest = contrib.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    return join_small(contrib, latest, LOAD, "left_semi")


def counts_from(contrib: DataFrame) -> DataFrame:
    """Region counts per day from the contributions of each file's latest load."""
    return _live(contrib).groupBy(*GROUP).agg(F.sum("n").cast("bigint").alias("objects_count"))


def updates_from(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Per load in the contributions ``new`` the counts that it changes, as they stand after it.

    Loads follow each other by ``loaded_at``; ``earlier`` holds the contributions from
    before them.  A load older than its file's latest changes nothing.
    """
    live = _live(earlier)
    newest = live.groupBy("source_file").agg(F.max("loaded_at").alias("newest"))
    new = new.join(newest, "source_file", "left").where("newest IS NULL OR loaded_at >= newest").drop("newest")
    following = F.lead("loaded_at").over(Window.partitionBy("source_file").orderBy("loaded_at"))
    loads = live.select(*LOAD).union(new.select(*LOAD)).distinct().withColumn("replaced_at", following)
    parts = live.withColumn("at", F.lit(None).cast("timestamp")).unionByName(new.withColumn("at", F.col("loaded_at"))).join(loads, LOAD)
    removed = parts.where("replaced_at IS NOT NULL").withColumns({"at": F.col("replaced_at"), "n": -F.col("n")})
    changes = parts.union(removed).groupBy(*GROUP, "at", "source_file").agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*GROUP).orderBy("at", "source_file"))
    counted = changes.withColumn("objects_count", so_far.cast("bigint")).where("at IS NOT NULL AND n != 0")
    return counted.select("source_file", F.col("at").alias("loaded_at"), *GROUP, "objects_count")


def _batch_writer(state: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(contributions(batch).withColumn("batch_id", F.lit(batch_id)), f"{state}/contributions", "batch_id")
        contrib = batch.sparkSession.read.parquet(f"{state}/contributions")
        earlier, new = contrib.where(F.col("batch_id") < batch_id), contrib.where(F.col("batch_id") == batch_id)
        updates = updates_from(earlier.drop("batch_id"), new.drop("batch_id"))
        updates.write.mode("overwrite").parquet(f"{state}/updates/batch_id={batch_id}")
        counts_from(contrib.drop("batch_id")).write.mode("overwrite").parquet(f"{state}/counts")

    return write


def start(rows: DataFrame, state: str, checkpoint: str, available_now: bool = True, name: str = None) -> StreamingQuery:
    """Start the counting stream over the landed-rows stream ``rows``.

    ``state`` holds the contributions and the counts table
    (``<state>/counts``) with its updates (``<state>/updates``); ``checkpoint`` holds the stream's progress.
    """
    writer = rows.select("source_file", "loaded_at", "snapshot_date", "region").writeStream.foreachBatch(_batch_writer(state))
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_counts(spark, state: str) -> DataFrame:
    """The current counts table."""
    return spark.read.parquet(f"{state}/counts")
