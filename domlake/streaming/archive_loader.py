"""Load inbox archives into the mart as they arrive, as a stream.

Per micro-batch of archive rows:

1. the batch's archives are appended to a ledger under the batch's id;
2. for each ``raw/yyyyMMdd/<member>`` path the ledger's latest received archive
   is the winner, and only winners are landed in the raw zone;
3. the batch's winners are read as CSV, cleaned and fitted, and
   their accepted rows, if any, replace the mart partition (run_date, load_key) of
   that member, so a later archive with the same name replaces the earlier
   one's rows instead of adding to them, and a replayed batch rewrites the
   same partitions;
4. empty and unsafe archives are listed in ``failed``; rejected rows go to
   ``rejects``.

The mart keeps its usual ``run_date`` partitions with one sub-partition per
loaded member (``load_key``); rows the mart held before are under
``load_key=initial`` and are never touched.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from domlake.operators.cleaning import clean, split_conformed
from domlake.operators.joins import join_small
from domlake.schema import MART_COLUMNS, MART_SCHEMA, REGISTER_COLUMNS
from domlake.sources import archives as arc
from domlake.sources.files import scan_files
from domlake.sources.partitioned import replace_partitions
from domlake.sources.raw_csv import read_raw

INITIAL = "initial"


def load_key(member: str = "first_member"):
    """A path-safe key for a member name: 'm' and its SHA-256."""
    return F.concat(F.lit("m"), F.sha2(F.col(member), 256))


def seed_mart(mart: DataFrame, path: str) -> None:
    """Store an existing mart's rows as the streaming mart's initial rows."""
    replace_partitions(mart.select(*MART_COLUMNS).withColumn("load_key", F.lit(INITIAL)), path, "run_date", "load_key")


def _batch_writer(lake: str, mart: str, state: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        plan = arc.landing_plan(batch).withColumn("batch_id", F.lit(batch_id)).withColumn("load_key", load_key())
        replace_partitions(plan, f"{state}/ledger", "batch_id")
        ledger = spark.read.parquet(f"{state}/ledger")
        mine = ledger.where(F.col("batch_id") == batch_id)
        mine.where(F.col("status") != "landed").select("archive_path", "first_member", "status").write.mode(
            "overwrite"
        ).parquet(f"{state}/failed/batch_id={batch_id}")
        landed = ledger.where(F.col("status") == "landed")
        winners = landed.groupBy("snapshot_date", "raw_path").agg(
            F.max(F.struct("received_at", "archive_path"))["archive_path"].alias("archive_path")
        )
        todo = join_small(mine.where(F.col("status") == "landed"), winners, ["snapshot_date", "raw_path", "archive_path"], "left_semi")
        arc.write_members(batch, todo, lake).write.mode("overwrite").parquet(f"{state}/manifests/batch_id={batch_id}")
        todo = todo.select("raw_path", "snapshot_date", "load_key").collect()
        if not todo:
            return
        loads = [(r.snapshot_date, r.load_key) for r in todo]
        keys = spark.createDataFrame([(r.raw_path, r.snapshot_date, r.load_key) for r in todo], "raw_path string, run_date date, load_key string")
        raw = read_raw(spark, scan_files(lake, [r.raw_path for r in todo]), raw_root=lake)
        # Both outputs are read twice, for their rows and for the partitions they fill.
        cleaned = join_small(clean(raw), keys, "raw_path").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted, rejected = split_conformed(cleaned)
            replace_partitions(rejected, f"{state}/rejects", "run_date", "load_key", keys=loads)
            replace_partitions(accepted.select(*REGISTER_COLUMNS, "run_date", "load_key"), mart, "run_date", "load_key", keys=loads)
        finally:
            cleaned.unpersist()

    return write


def start(archives: DataFrame, lake: str, mart: str, state: str, checkpoint: str, available_now: bool = True, name: str = None) -> StreamingQuery:
    """Start loading the archive stream ``archives`` into the mart at ``mart``."""
    writer = archives.writeStream.foreachBatch(_batch_writer(lake, mart, state)).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_loaded_mart(spark: SparkSession, mart: str) -> DataFrame:
    """The streaming mart in the usual mart layout."""
    schema = T.StructType(MART_SCHEMA.fields + [T.StructField("load_key", T.StringType(), True)])
    return spark.read.schema(schema).parquet(mart).select(*MART_COLUMNS)
