"""Alerts for register files that have not arrived by the end of their snapshot day, as a stream.

A member that was once delivered is expected for every later snapshot day.  Time
passes with the archives: as soon as any archive is received at or after a day's
end, whatever that day still lacks is overdue.

Each micro-batch enters its archives in a ledger under the batch's id and stores
the alerts that no earlier batch has raised.  A batch that is replayed after a
stop rewrites its own entries, so no alert is lost or raised twice.  The ledger
holds names and times, never the archives' content.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from domlake.sources import archives as arc
from domlake.sources.files import exists
from domlake.sources.partitioned import replace_partitions

ALERT = ["snapshot_date", "member"]


def archive_entries(archives: DataFrame) -> DataFrame:
    """Per archive its day, arrival time and member; the member of an unusable archive is NULL."""
    usable = F.col("error").isNull() & ~arc.unsafe_name("first_member")
    return arc.directory(archives).select("archive_path", "snapshot_date", "received_at", F.when(usable, F.col("first_member")).alias("member"))


def overdue_files(entries: DataFrame) -> DataFrame:
    """One row per expected member and day without a usable archive in time: ALERT, due_at and arrived_at.

    ``due_at`` is midnight UTC after the snapshot day; ``arrived_at`` is the first
    usable arrival, NULL if none came.  Days on which no archive was due, or whose
    end no archive has reached yet, give no row.  The order of entries does not matter.
    """
    last_day, now = entries.agg(F.max("snapshot_date"), F.max(F.unix_micros("received_at"))).first()
    known = entries.where(F.col("member").isNotNull())
    expected = known.groupBy("member").agg(F.min("snapshot_date").alias("first_day"))
    expected = expected.select("member", F.explode(F.sequence("first_day", F.lit(last_day).cast("date"))).alias("snapshot_date"))
    expected = expected.join(entries.select("snapshot_date").distinct(), "snapshot_date", "left_semi")
    arrived = known.groupBy(*ALERT).agg(F.min("received_at").alias("arrived_at"))
    due = F.timestamp_seconds((F.unix_date("snapshot_date") + 1).cast("bigint") * 86400)
    rows = expected.join(arrived, ALERT, "left").withColumn("due_at", due)
    late = F.col("arrived_at").isNull() | (F.col("arrived_at") >= F.col("due_at"))
    return rows.where(late & (F.unix_micros("due_at") <= F.lit(now))).select(*ALERT, "due_at", "arrived_at")


def _batch_writer(state: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        replace_partitions(archive_entries(batch).withColumn("batch_id", F.lit(batch_id)), f"{state}/ledger", "batch_id")
        so_far = spark.read.parquet(f"{state}/ledger").where(F.col("batch_id") <= batch_id)
        alerts = overdue_files(so_far)
        if exists(f"{state}/alerts"):
            raised = read_alerts(spark, state).where(F.col("batch_id") < batch_id)
            alerts = alerts.join(raised, ALERT, "left_anti")
        alerts.write.mode("overwrite").parquet(f"{state}/alerts/batch_id={batch_id}")

    return write


def start(archives: DataFrame, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start watching the archive stream ``archives``; ledger and alerts are kept in ``state``."""
    writer = archives.writeStream.foreachBatch(_batch_writer(state)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, state: str) -> DataFrame:
    """Alerts as they were raised, with the batch that raised them."""
    return spark.read.parquet(f"{state}/alerts")


def read_overdue(spark: SparkSession, state: str) -> DataFrame:
    """All overdue files by what is known now, later arrivals included."""
    return overdue_files(spark.read.parquet(f"{state}/ledger"))
