"""The daily run and its parts: transform a snapshot day, stage it, load the mart.

The functions here take explicit locations (a lake root holding ``raw/``
and ``stg/``, a mart path) so they run unchanged on any Hadoop filesystem.
"""

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domlake.operators import reports
from domlake.operators.cleaning import clean, mart_rows, split_conformed
from domlake.schema import RAW_SCHEMA, REGISTER_COLUMNS
from domlake.sources import archives as arc
from domlake.sources.files import scan_folders
from domlake.sources.mart import load_mart, read_mart
from domlake.sources.partitioned import replace_partitions
from domlake.sources.raw_csv import read_raw
from domlake.sources.stage import day_key, read_stage, write_stage


def as_date(run_date) -> dt.date:
    return dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date


# Raw rows as read from landed files: the raw schema plus the file they came from.
RAW_FILE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("raw_path", T.StringType(), True)])

REPORT_NAMES = ("empty_rows", "year_stats", "top_regions", "region_extremes", "decades")


def day_reports(cleaned: DataFrame) -> dict:
    """The five reports of one snapshot: empty rows, year mean and median,
    top regions, region extremes and decades."""
    one = ()
    return {
        "empty_rows": reports.count_empty_rows(cleaned, by=one),
        "year_stats": reports.year_stats(cleaned, by=one),
        "top_regions": reports.top_regions(cleaned, by=one),
        "region_extremes": reports.region_extremes(cleaned, by=one),
        "decades": reports.decade_histogram(cleaned, by=one).orderBy("decade"),
    }


def write_reports(found: dict, folder: str) -> None:
    """Store each report as Parquet under ``folder/<name>``."""
    for name, df in found.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")


def transform_day(cleaned: DataFrame, lake: str, run_date, report_dir: str = None) -> str:
    """Report on one day's cleaned rows and stage them as ``<lake>/stg/yyyyMMdd``.

    The cleaned rows are persisted for the reports and the stage write, then
    released.  Returns the stage folder.
    """
    cleaned = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if report_dir is not None:
            write_reports(day_reports(cleaned), report_dir)
        return write_stage(cleaned, lake, run_date)
    finally:
        cleaned.unpersist()


def load_staged(spark: SparkSession, stage: str, mart: str, run_date, rejects_dir: str, mode: str = "append") -> DataFrame:
    """Read a staged day, fit it to the mart, load the accepted rows and keep the rejects.

    Returns the loaded rows, read again from the stage folder.
    """
    staged = read_stage(spark, stage)
    accepted, rejected = split_conformed(staged)
    rejected.write.mode("overwrite").parquet(rejects_dir)
    rows = accepted.select(*REGISTER_COLUMNS, F.lit(as_date(run_date)).alias("run_date"))
    load_mart(rows, mart, mode)
    return rows


def stage_all_days(live_cleaned: DataFrame, lake: str) -> list:
    """Stage every snapshot day of ``live_cleaned`` under ``<lake>/stg``; returns the days.

    Each day is one parallel write of its own folder.  The day list is
    small (one entry per snapshot day), and the cleaned rows are persisted
    once for all the writes.
    """
    rows = live_cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = sorted(r.snapshot_date for r in rows.select("snapshot_date").distinct().collect())
        for day in days:
            write_stage(rows.where(F.col("snapshot_date") == F.lit(day)), lake, day)
        return days
    finally:
        rows.unpersist()


def backfill(live_cleaned: DataFrame, mart: str, rejects_dir: str) -> list:
    """Replace the mart partition of every snapshot day present, in one write.

    Dynamic partition overwrite replaces exactly the run_date partitions
    the new rows carry, so other days are kept and a rerun, or any order of
    days, gives the same mart.  Rejects go to ``rejects_dir`` by day.  Returns
    the days.
    """
    accepted, rejected = split_conformed(live_cleaned)
    replace_partitions(
        rejected.select(*REGISTER_COLUMNS, "snapshot_date", "source_file", "loaded_at", "reason"), rejects_dir, "snapshot_date"
    )
    days = [row.snapshot_date for row in live_cleaned.select("snapshot_date").distinct().collect()]
    load_mart(accepted.select(*REGISTER_COLUMNS, F.col("snapshot_date").alias("run_date")), mart, "replace_day", days)
    return days


def run_daily(spark: SparkSession, inbox: DataFrame, lake: str, mart: str, run_date, work: str) -> dict:
    """One daily run for snapshot day ``run_date`` over the inbox archives.

    Lands the first member of each of the day's archives at
    ``<lake>/raw/yyyyMMdd/<member>`` (the later received archive wins a
    shared name), lists failed archives, reads and cleans the landed CSV,
    writes the five reports, overwrites the day's stage folder, appends the
    accepted rows to the mart (rejects to a side output) and returns the
    outputs as DataFrames, the ranked 25 largest buildings among them.
    """
    day = as_date(run_date)
    key = day_key(day)
    todays = inbox.where(F.col("snapshot_date") == F.lit(day))
    plan, manifest = arc.land_raw(todays, lake)
    manifest.write.mode("overwrite").parquet(f"{work}/manifest")
    plan.write.mode("overwrite").parquet(f"{work}/plan")
    plan = spark.read.parquet(f"{work}/plan")
    failed = plan.where(F.col("status") != "landed").select("archive_path", "first_member", "status")
    failed.write.mode("overwrite").parquet(f"{work}/failed")
    landed = spark.read.parquet(f"{work}/manifest")
    if landed.limit(1).count() == 0:
        raw = spark.createDataFrame([], RAW_FILE_SCHEMA)
    else:
        raw = read_raw(spark, scan_folders(lake, f"raw/{key}"), raw_root=lake)
    cleaned = clean(raw.drop("raw_path"))
    stage = transform_day(cleaned, lake, day, report_dir=f"{work}/reports")
    appended = load_staged(spark, stage, mart, day, f"{work}/rejects")
    whole = read_mart(spark, mart)
    return {
        "failed": spark.read.parquet(f"{work}/failed"),
        "appended": appended,
        "top_buildings": reports.ranked_top_buildings(whole),
        "reports": {name: spark.read.parquet(f"{work}/reports/{name}") for name in REPORT_NAMES},
    }


def mart_day(cleaned_live: DataFrame, run_date) -> DataFrame:
    """Accepted rows of one snapshot day in mart layout, with ``run_date`` set."""
    day = as_date(run_date)
    return mart_rows(cleaned_live.where(F.col("snapshot_date") == F.lit(day)), run_date=day)
