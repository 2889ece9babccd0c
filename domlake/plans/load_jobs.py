"""Jobs that stage snapshot days and load, query and merge the mart.

Each job writes the days that it loads to a fresh run folder under the shared
checkpoint folder and returns them together with the given mart, so the tables
it was given are never changed or copied.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domlake.operators import reports
from domlake.operators.cleaning import split_conformed
from domlake.plans import daily
from domlake.plans.current import latest_rows, merge_current
from domlake.plans.tables import archives, live_cleaned, mart
from domlake.schema import MART_COLUMNS, REGISTER_COLUMNS
from domlake.sources.mart import TOP_BUILDINGS_SQL, load_mart, query_mart, read_mart
from domlake.sources.stage import read_stage, read_stage_days
from domlake.workspace import run_dir

LOAD_DAY = "2026-12-08"
INBOX_DAY = "2026-12-09"
MERGE_DAY = "2026-12-01"


def _day_rows(spark: SparkSession, tables: str, run_date) -> DataFrame:
    day = daily.as_date(run_date)
    return live_cleaned(spark, tables).where(F.col("snapshot_date") == F.lit(day))


def snapshot_transform(spark: SparkSession, tables: str, run_date=LOAD_DAY) -> DataFrame:
    """Transform run for one snapshot day: clean, write the five reports, stage as CSV.

    Returns the staged rows as read back with the declared schema.
    """
    run = run_dir(spark, "snapshot_transform")
    stage = daily.transform_day(_day_rows(spark, tables, run_date), f"{run}/lake", run_date, report_dir=f"{run}/reports")
    return read_stage(spark, stage)


def stage_write(spark: SparkSession, tables: str, run_date=LOAD_DAY) -> DataFrame:
    """Stage one day's cleaned rows at stg/yyyyMMdd and read them back."""
    run = run_dir(spark, "stage_write")
    stage = daily.write_stage(_day_rows(spark, tables, run_date), f"{run}/lake", run_date)
    return read_stage(spark, stage)


def stage_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Stage every snapshot day, then read all stage folders back with their dates."""
    run = run_dir(spark, "stage_scan")
    daily.stage_all_days(live_cleaned(spark, tables), f"{run}/lake")
    return read_stage_days(spark, f"{run}/lake")


def stage_roundtrip_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: rows staged, rows read back and rows without a counterpart.

    Raises when any day's staged rows differ from the rows written.
    """
    run = run_dir(spark, "stage_roundtrip_check")
    written = live_cleaned(spark, tables)
    daily.stage_all_days(written, f"{run}/lake")
    read = read_stage_days(spark, f"{run}/lake").withColumnRenamed("stage_date", "snapshot_date")
    both = written.select("snapshot_date", *REGISTER_COLUMNS, F.lit(1).alias("w"), F.lit(0).alias("r")).unionByName(
        read.select("snapshot_date", *REGISTER_COLUMNS, F.lit(0).alias("w"), F.lit(1).alias("r"))
    )
    per_row = both.groupBy("snapshot_date", *REGISTER_COLUMNS).agg(F.sum("w").alias("w"), F.sum("r").alias("r"))
    result = per_row.groupBy("snapshot_date").agg(
        F.sum("w").alias("n_written"), F.sum("r").alias("n_read"), F.sum(F.abs(F.col("w") - F.col("r"))).alias("n_mismatched")
    )
    stored = f"{run}/check"
    result.write.mode("overwrite").parquet(stored)
    result = spark.read.parquet(stored)
    bad = result.where(F.col("n_mismatched") > 0).count()
    if bad:
        raise RuntimeError(f"{bad} staged day(s) do not read back to the rows written; see {stored}")
    return result


def _mart_with(spark: SparkSession, tables: str, new: str, replaced=()) -> DataFrame:
    """The given mart without the ``replaced`` days, and the days loaded into the mart ``new``."""
    old = mart(spark, tables).where(~F.col("run_date").isin(*replaced)) if replaced else mart(spark, tables)
    return old.select(*MART_COLUMNS).unionByName(read_mart(spark, new))


def mart_load(spark: SparkSession, tables: str, run_date=LOAD_DAY) -> DataFrame:
    """Append one day's accepted rows to the mart and return the whole mart."""
    path = f"{run_dir(spark, 'mart_load')}/mart"
    load_mart(daily.mart_day(live_cleaned(spark, tables), run_date), path, "append")
    return _mart_with(spark, tables, path)


def mart_replace_day(spark: SparkSession, tables: str, run_date=LOAD_DAY) -> DataFrame:
    """Load one day twice in replace_day mode; the mart keeps one copy of the day."""
    path, day = f"{run_dir(spark, 'mart_replace_day')}/mart", daily.as_date(run_date)
    rows = daily.mart_day(live_cleaned(spark, tables), run_date)
    load_mart(rows, path, "replace_day", [day])
    load_mart(rows, path, "replace_day", [day])
    return _mart_with(spark, tables, path, [day])


def snapshot_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the mart partition of every snapshot day; other dates are kept."""
    run = run_dir(spark, "snapshot_backfill")
    days = daily.backfill(live_cleaned(spark, tables), f"{run}/mart", f"{run}/rejects")
    return _mart_with(spark, tables, f"{run}/mart", days)


def stage_load_query(spark: SparkSession, tables: str, run_date=LOAD_DAY) -> DataFrame:
    """Load run: stage one day, fit and append it to the mart, list the 25 largest buildings."""
    run = run_dir(spark, "stage_load_query")
    stage = daily.transform_day(_day_rows(spark, tables, run_date), f"{run}/lake", run_date)
    daily.load_staged(spark, stage, f"{run}/mart", run_date, f"{run}/rejects")
    return reports.ranked_top_buildings(_mart_with(spark, tables, f"{run}/mart"))


def mart_sql(spark: SparkSession, tables: str, sql: str = TOP_BUILDINGS_SQL, table: str = "house_mart") -> DataFrame:
    """Run a SQL text over the mart registered under ``table``."""
    return query_mart(mart(spark, tables), sql, table)


def mart_repair(spark: SparkSession, tables: str) -> DataFrame:
    """The mart without the exact repeats that retried appends left within a day.

    The repaired mart is stored, and beside it the number of removed rows per run_date.
    """
    run, given = run_dir(spark, "mart_repair"), mart(spark, tables)
    load_mart(given.select(*MART_COLUMNS).distinct(), f"{run}/mart")
    repaired = read_mart(spark, f"{run}/mart")
    rows = given.select("run_date", F.lit(1).alias("n")).union(repaired.select("run_date", F.lit(-1)))
    rows.groupBy("run_date").agg(F.sum("n").alias("n_removed")).write.parquet(f"{run}/removed")
    return repaired


def mart_upsert_current(spark: SparkSession, tables: str, run_date=MERGE_DAY) -> DataFrame:
    """Merge one snapshot day into the current table built from the mart.

    Houses with differing rows on their deciding day are written to
    ``conflicts`` side outputs; the merged table is stored and returned.
    """
    run = run_dir(spark, "mart_upsert_current")
    day = daily.as_date(run_date)
    target, target_conflicts = latest_rows(mart(spark, tables), "run_date")
    accepted, _ = split_conformed(_day_rows(spark, tables, day))
    source, source_conflicts = latest_rows(accepted, "snapshot_date")
    target_conflicts.write.mode("overwrite").parquet(f"{run}/conflicts/target")
    source_conflicts.write.mode("overwrite").parquet(f"{run}/conflicts/source")
    merged = merge_current(target, source)
    merged.write.mode("overwrite").parquet(f"{run}/current")
    return spark.read.parquet(f"{run}/current")


def daily_building_load(spark: SparkSession, tables: str, run_date=INBOX_DAY) -> DataFrame:
    """The daily run for one inbox day; returns the rows appended to the mart."""
    run = run_dir(spark, "daily_building_load")
    return daily.run_daily(spark, archives(spark, tables), f"{run}/lake", f"{run}/mart", run_date, f"{run}/work")["appended"]


def daily_top_buildings(spark: SparkSession, tables: str, run_date=INBOX_DAY) -> DataFrame:
    """The whole daily run for one inbox day, ending with the mart's ranked 25 largest buildings."""
    run = run_dir(spark, "daily_top_buildings")
    daily.run_daily(spark, archives(spark, tables), f"{run}/lake", f"{run}/mart", run_date, f"{run}/work")
    return reports.ranked_top_buildings(_mart_with(spark, tables, f"{run}/mart"))
