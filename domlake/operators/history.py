"""How long each building kept the same values, over all snapshot days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domlake.operators.joins import join_small
from domlake.schema import REGISTER_COLUMNS
from domlake.workspace import checkpoint

ROW = [c for c in REGISTER_COLUMNS if c != "house_id"]


def house_versions(rows: DataFrame, all_days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(versions, conflicts)`` of the houses in ``rows``.

    A version is a longest run of days of ``all_days`` on which a house has the
    same row; a day without the house ends it.  Days on which a house has
    differing rows are its conflicts (house_id, snapshot_date, n_rows) and do
    not count as days for it.  Repeats are merged before the shuffle, so what is
    sorted per house is at most one row a day.
    """
    row = F.struct(*ROW)
    per_day = rows.groupBy("house_id", "snapshot_date").agg(F.count(F.lit(1)).alias("n_rows"), F.min(row).alias("row"), F.max(row).alias("greatest"))
    per_day = checkpoint(per_day.select("house_id", "snapshot_date", "n_rows", (F.col("row") != F.col("greatest")).alias("differ"), "row"))

    days = checkpoint(all_days.select("snapshot_date").distinct())
    n_days = days.count()
    numbered = days.withColumn("number", F.row_number().over(Window.orderBy("snapshot_date")))

    house = Window.partitionBy("house_id")
    by_day = house.orderBy("snapshot_date")
    passed_over = F.col("differ").cast("int")
    agreed = (
        join_small(per_day, numbered, "snapshot_date")
        .withColumn("place", F.col("number") - F.sum(passed_over).over(by_day))
        .withColumn("places", n_days - F.sum(passed_over).over(house))
        .where(~F.col("differ"))
    )
    goes_on = (F.lag("place").over(by_day) == F.col("place") - 1) & (F.lag("row").over(by_day) == F.col("row"))
    begins = F.when(goes_on, 0).otherwise(1)
    versions = (
        agreed.withColumn("begins", begins)
        .withColumn("version", F.sum("begins").over(by_day))
        .groupBy("house_id", "version")
        .agg(
            F.min("row").alias("row"),
            F.min("snapshot_date").alias("valid_from"),
            F.max("snapshot_date").alias("valid_to"),
            (F.max("place") == F.max("places")).alias("is_current"),
        )
        .select("house_id", "row.*", "valid_from", "valid_to", "is_current")
    )
    return versions, per_day.where("differ").select("house_id", "snapshot_date", "n_rows")


def changes_since_last_row(rows: DataFrame, days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(changes, conflicts)``: what the rows of ``days`` changed in what was known of each house.

    ``rows`` and ``days`` have a run_date.  A house's row is compared with its row of the
    greatest earlier run_date, however old; a house without one gives no change.
    There is one change per column whose values differ: ``added`` if nothing was known,
    ``lost`` if nothing is any more, else ``changed``.  Days on which a house has
    differing rows are its conflicts (house_id, run_date, n_rows) and are passed over.
    """
    row = F.struct(*ROW)
    per_day = rows.groupBy("house_id", "run_date").agg(F.count(F.lit(1)).alias("n_rows"), F.min(row).alias("row"), F.max(row).alias("greatest"))
    per_day = checkpoint(per_day.select("house_id", "run_date", "n_rows", (F.col("row") != F.col("greatest")).alias("differ"), "row"))
    earlier = F.lag(F.struct("run_date", "row")).over(Window.partitionBy("house_id").orderBy("run_date"))
    reviewed = join_small(per_day.where(~F.col("differ")).withColumn("earlier", earlier), days.select("run_date").distinct(), "run_date")

    def change(name):
        old, new = F.col(f"earlier.row.{name}"), F.col(f"row.{name}")
        kind = F.when(old.isNull(), "added").when(new.isNull(), "lost").otherwise("changed")
        fields = F.lit(name).alias("name"), kind.alias("change"), old.cast("string").alias("previous_value"), new.cast("string").alias("delivered_value")
        return F.when(~old.eqNullSafe(new), F.struct(*fields))

    changes = reviewed.where("earlier IS NOT NULL").select(
        "run_date", "house_id", F.col("earlier.run_date").alias("previous_date"), F.inline(F.array_compact(F.array(*map(change, ROW))))
    )
    return changes, per_day.where("differ").select("house_id", "run_date", "n_rows")
