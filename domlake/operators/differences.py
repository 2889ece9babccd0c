"""What late and replaced files changed in a mart that is loaded day by day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domlake.operators.cleaning import clean, split_conformed
from domlake.operators.joins import join_small, semi_join_small
from domlake.schema import MART_COLUMNS

LOAD = ["source_file", "snapshot_date", "loaded_at"]


def counting_loads(snapshots: DataFrame) -> DataFrame:
    """Per load and snapshot day whether it counts: daily (by the end of that day) and rebuilt (in the end).

    Of the loads of a file the latest counts.  The table has one row per load and
    day; loads that count in neither case are left out.
    """
    loads = snapshots.select(*LOAD).distinct()
    in_time = F.col("loaded_at") < F.date_add("snapshot_date", 1).cast("timestamp")
    last = F.max("loaded_at").over(Window.partitionBy("source_file"))
    last_in_time = F.max(F.when(in_time, F.col("loaded_at"))).over(Window.partitionBy("source_file", "snapshot_date"))
    found = loads.select(
        *LOAD,
        F.coalesce(F.col("loaded_at") == last_in_time, F.lit(False)).cast("int").alias("daily"),
        (F.col("loaded_at") == last).cast("int").alias("rebuilt"),
    )
    return found.where("daily + rebuilt > 0")


def late_changes(snapshots: DataFrame, loads: DataFrame) -> DataFrame:
    """Mart rows to add (n > 0) to the daily mart, and to remove (n < 0), to make it the rebuilt one.

    Loads that count in both marts cancel out, so only rows of the other ones
    are read, cleaned and compared: whole rows, with their number of repeats.
    """
    rows = join_small(snapshots, loads.where("daily <> rebuilt"), LOAD)
    accepted, _ = split_conformed(clean(rows))
    signed = accepted.withColumnRenamed("snapshot_date", "run_date").groupBy(*MART_COLUMNS)
    return signed.agg(F.sum(F.col("rebuilt") - F.col("daily")).alias("n")).where("n <> 0")


def changed_houses(snapshots: DataFrame, loads: DataFrame, changes: DataFrame) -> DataFrame:
    """Each house and run_date with ``changes``, and its number of rows in the daily and the rebuilt mart."""
    narrow = join_small(snapshots.select("house_id", *LOAD), loads, LOAD).withColumnRenamed("snapshot_date", "run_date")
    rows = semi_join_small(narrow, changes.select("run_date", "house_id").distinct(), ["run_date", "house_id"])
    return rows.groupBy("run_date", "house_id").agg(F.sum("daily").alias("n_daily"), F.sum("rebuilt").alias("n_rebuilt"))
