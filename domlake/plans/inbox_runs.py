"""Daily runs over an inbox that keeps growing, each building on those before it.

The lake keeps what the next run needs: the raw zone, the staged days, rejected
rows and a ledger of all archives.  Archives arrive late, and can bring a member
again.  A run therefore works on the snapshot days that its archives belong to,
from everything landed for them so far, and replaces only these in the mart.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domlake.operators.cleaning import clean, split_conformed
from domlake.operators.quality import type_drift
from domlake.plans.daily import RAW_FILE_SCHEMA
from domlake.plans.tables import mart, read_table
from domlake.schema import MART_COLUMNS, REGISTER_COLUMNS
from domlake.sources import archives as arc
from domlake.sources.files import exists, scan_folders
from domlake.sources.mart import copy_mart, load_mart, read_mart
from domlake.sources.partitioned import replace_partitions
from domlake.sources.raw_csv import read_raw
from domlake.sources.stage import day_key, write_stage
from domlake.workspace import run_dir

DELIVERIES = "house_deliveries"
RUN_SCHEMA = (
    "run_day date, snapshot_date date, n_archives bigint, n_failed bigint, n_rows bigint, n_rejected bigint, mart_rows bigint"
)


def landed_days(spark: SparkSession, lake: str, days: list[dt.date]) -> DataFrame:
    """Cleaned rows of all members landed for ``days``, with their snapshot_date."""
    folders = [path for day in days for path in scan_folders(lake, f"raw/{day_key(day)}")]
    raw = read_raw(spark, folders, raw_root=lake) if folders else spark.createDataFrame([], RAW_FILE_SCHEMA)
    day = F.to_date(F.regexp_extract("raw_path", r"^raw/([0-9]{8})/", 1), "yyyyMMdd")
    return clean(raw.withColumn("snapshot_date", day)).select(*REGISTER_COLUMNS, "snapshot_date")


def _land(archives: DataFrame, lake: str, ledger: str) -> DataFrame:
    """Land archives and enter each in the ledger with its status; returns these entries."""
    plan, written = arc.land_raw(archives, lake)
    written.write.mode("overwrite").parquet(f"{ledger}/written")
    plan.write.mode("overwrite").parquet(f"{ledger}/archives")
    return archives.sparkSession.read.parquet(f"{ledger}/archives")


def _counts(rows: DataFrame, day: str) -> dict:
    return {r[day]: r["count"] for r in rows.groupBy(day).count().collect()}


def run_inbox_day(spark: SparkSession, inbox: DataFrame, lake: str, mart_path: str, run_day: dt.date) -> list[tuple]:
    """The run of ``run_day`` (UTC) on the archives received on it; one ``RUN_SCHEMA`` row per snapshot day.

    The last received archive that brings a member for a snapshot day counts, even
    if it has no rows.  Archives that cannot be used change nothing; the
    ledger of the run has the reason.  A run that is repeated gives the same lake.
    """
    start = dt.datetime.combine(run_day, dt.time(), dt.UTC)
    arrived = inbox.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + dt.timedelta(days=1))))
    entries = _land(arrived, lake, f"{lake}/ledger/{day_key(run_day)}")
    usable = (F.col("status") == "landed").cast("long")
    found = entries.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n"), F.sum(usable).alias("usable")).orderBy("snapshot_date").collect()

    days, rejects = [r.snapshot_date for r in found if r.usable], f"{lake}/rejects"
    if days:
        # Written once: parsing and cleaning are not repeated for the outputs below.
        landed_days(spark, lake, days).write.mode("overwrite").parquet(f"{lake}/ledger/{day_key(run_day)}/rows")
        rows = spark.read.parquet(f"{lake}/ledger/{day_key(run_day)}/rows")
        for day in days:
            write_stage(rows.where(F.col("snapshot_date") == F.lit(day)), lake, day)
        accepted, rejected = split_conformed(rows)
        replace_partitions(rejected, rejects, "snapshot_date", keys=[(day,) for day in days])
        load_mart(accepted.withColumnRenamed("snapshot_date", "run_date"), mart_path, "replace_day", days)

    loaded = _counts(read_mart(spark, mart_path), "run_date")
    refused = _counts(spark.read.parquet(rejects), "snapshot_date") if exists(rejects) else {}
    return [
        (run_day, r.snapshot_date, r.n, r.n - r.usable, loaded.get(r.snapshot_date, 0), refused.get(r.snapshot_date, 0), sum(loaded.values()))
        for r in found
    ]


def inbox_daily_runs(spark: SparkSession, tables: str) -> DataFrame:
    """One run per day on which deliveries arrived, in order, on the mart as earlier loads left it."""
    inbox, lake = read_table(spark, tables, DELIVERIES), run_dir(spark, "inbox_daily_runs")
    copy_mart(mart(spark, tables), f"{lake}/mart")
    seconds = F.unix_timestamp("received_at")
    days = inbox.select(F.floor(seconds / 86400).alias("day")).distinct().orderBy("day").collect()
    done = [row for r in days for row in run_inbox_day(spark, inbox, lake, f"{lake}/mart", dt.date(1970, 1, 1) + dt.timedelta(r.day))]
    return spark.createDataFrame(done, RUN_SCHEMA)


def accepted_deliveries(archives: DataFrame, lake: str) -> tuple[DataFrame, list[dt.date]]:
    """Mart rows of all ``archives`` as runs over them leave them in the end, and the days with usable archives."""
    entries = _land(archives, lake, f"{lake}/ledger/all")
    days = [r.snapshot_date for r in entries.where("status = 'landed'").select("snapshot_date").distinct().collect()]
    accepted, _ = split_conformed(landed_days(archives.sparkSession, lake, days))
    return accepted.withColumnRenamed("snapshot_date", "run_date").select(*MART_COLUMNS), days


def stage_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Columns of each delivered day whose values no longer have the type that cleaning gives them."""
    lake = run_dir(spark, "stage_schema_drift")
    entries = _land(read_table(spark, tables, DELIVERIES), lake, f"{lake}/ledger/all")
    days = entries.where("status = 'landed'").select("snapshot_date").distinct()
    rows = landed_days(spark, lake, [r.snapshot_date for r in days.collect()])
    return type_drift(rows, days).withColumnRenamed("snapshot_date", "stage_date")
