"""Jobs over the archives that a changing source delivers, whether or not they count in the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domlake.functions.cleaning import PLACEHOLDER
from domlake.operators.cleaning import clean, conform, house_id_reason, split_conformed
from domlake.operators.history import changes_since_last_row
from domlake.operators.joins import join_small
from domlake.plans.inbox_runs import DELIVERIES, accepted_deliveries
from domlake.plans.tables import archives, live_cleaned, mart, read_table
from domlake.schema import MART_COLUMNS
from domlake.sources import archives as arc
from domlake.sources.raw_csv import read_texts, typed
from domlake.workspace import checkpoint, run_dir

NUMBER_COLUMNS = ["house_id", "latitude", "longitude", "maintenance_year", "square", "population", "communal_service_id"]
ERROR_SCHEMA = "archive_path string, record_no bigint, name string, value string"


def unusable_values(texts: DataFrame) -> DataFrame:
    """One row per field of ``NUMBER_COLUMNS`` that has a text but gives no value the mart takes.

    Empty fields and the placeholder are no errors.  ``texts`` holds the fields as
    sent; its other columns are kept beside ``name`` and ``value``.
    """
    others = [c for c in texts.columns if c not in NUMBER_COLUMNS]
    sent = texts.withColumn("_sent", F.struct(*NUMBER_COLUMNS))
    fitted = conform(clean(typed(sent)))

    def error(name):
        text = F.col(f"_sent.{name}")
        lost = house_id_reason().isNotNull() if name == "house_id" else F.col(name).isNull()
        return F.when(lost & (text != "") & (text != PLACEHOLDER), F.struct(F.lit(name).alias("name"), text.alias("value")))

    errors = F.explode(F.array_compact(F.array(*map(error, NUMBER_COLUMNS))))
    return fitted.select(*others, errors.alias("_e")).select(*others, "_e.*")


def report_errors(archives: DataFrame, lake: str) -> tuple[DataFrame, DataFrame]:
    """``(values, unusable)``: what cannot be used in each archive's first member, and whole archives with the reason.

    Each archive's member is landed under a name of its own in ``lake``, so that
    archives replaced by later ones are reported as well.
    """
    spark = archives.sparkSession
    own_path = F.concat(F.lit("raw/"), F.sha2("archive_path", 256), F.lit(".csv"))
    plan = checkpoint(arc.directory(archives).withColumns({"raw_path": own_path, "unsafe": F.coalesce(arc.unsafe_name("first_member"), F.lit(False))}))
    good = F.col("error").isNull() & ~F.col("unsafe")
    unusable = plan.where(~good).select("archive_path", F.coalesce("error", F.lit("unsafe member name")).alias("reason"))
    landed = checkpoint(arc.write_members(archives, plan.where(good), lake))
    if landed.isEmpty():
        return spark.createDataFrame([], ERROR_SCHEMA), unusable
    values = unusable_values(read_texts(spark, f"{lake}/raw", NUMBER_COLUMNS, lake))
    return join_small(values, landed, "raw_path").select("archive_path", "record_no", "name", "value"), unusable


def source_error_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every number in the deliveries that cannot be used, by archive, record and column, as it was sent.

    Archives that cannot be used at all are stored as the table ``unusable``.
    """
    lake = run_dir(spark, "source_error_report")
    values, unusable = report_errors(read_table(spark, tables, DELIVERIES), lake)
    unusable.write.parquet(f"{lake}/unusable")
    return values


def delivery_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Every value that a delivery adds, loses or changes against the last known row of its building.

    Known is what the mart, the landed register, the inbox's archives and earlier
    deliveries say.  Where a building has differing rows on a day, that day is passed
    over and listed in the table ``passed_over``.
    """
    run, deliveries = run_dir(spark, "delivery_changes"), read_table(spark, tables, DELIVERIES)
    without = lambda rows, days: rows.where(~F.col("run_date").isin(days)) if days else rows

    register, _ = split_conformed(live_cleaned(spark, tables))
    register = register.withColumnRenamed("snapshot_date", "run_date").select(*MART_COLUMNS)
    replaced = [r.run_date for r in register.select("run_date").distinct().collect()]
    known = without(mart(spark, tables).select(*MART_COLUMNS), replaced).union(register)
    known = known.union(accepted_deliveries(archives(spark, tables), f"{run}/archives")[0])
    delivered, replaced = accepted_deliveries(deliveries, f"{run}/deliveries")

    days = deliveries.select(F.col("snapshot_date").alias("run_date"))
    changes, conflicts = changes_since_last_row(without(known, replaced).union(delivered), days)
    conflicts.write.parquet(f"{run}/passed_over")
    return changes.select(F.col("run_date").alias("snapshot_date"), "house_id", "name", "change", "previous_date", "previous_value", "delivered_value")
