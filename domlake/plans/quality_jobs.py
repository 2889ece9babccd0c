"""Data-quality jobs over the landed register and the mart."""

from pyspark.sql import DataFrame, SparkSession

from domlake.operators import differences, quality
from domlake.operators.cleaning import clean, conform, rejects, split_conformed
from domlake.operators.dependencies import column_dependencies as find_dependencies
from domlake.operators.estimates import estimate_areas
from domlake.operators.history import house_versions
from domlake.operators.nearest import nearest_other_address as find_nearest
from domlake.operators.same_buildings import PLACE, same_buildings
from domlake.plans.current import latest_columns, latest_rows
from domlake.plans.tables import live, live_cleaned, mart, snapshots
from domlake.schema import REGISTER_COLUMNS
from domlake.workspace import checkpoint, run_dir


def duplicate_house_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Houses appearing more than once on a day: exact repeats versus conflicts."""
    return quality.duplicate_house_ids(live(spark, tables))


def exact_duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Exact repeated rows in each landed file load, superseded loads included."""
    return quality.load_duplicates(snapshots(spark, tables))


def cleaning_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and cleaned column: present, placeholder, unparsable and parsed counts."""
    return quality.cleaning_failures(live(spark, tables))


def year_rule_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, how many years each rule produced and how many stayed unknown."""
    return quality.year_rule_breakdown(live(spark, tables))


def load_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed load with its lag; late, superseded and overtaken loads flagged."""
    return quality.load_audit(snapshots(spark, tables))


def snapshot_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Houses added, removed or changed since the previous snapshot day."""
    return quality.snapshot_changes(live(spark, tables))


def building_presence(spark: SparkSession, tables: str) -> DataFrame:
    """Per house: first and last day, days seen, versions and gaps."""
    raw = snapshots(spark, tables)
    return quality.building_presence(live(spark, tables), raw.select("snapshot_date"))


def region_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Region names written in several ways."""
    return quality.region_spelling_variants(snapshots(spark, tables))


def mart_day_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, distinct houses and repeated rows per mart run_date."""
    return quality.mart_day_counts(mart(spark, tables))


def mart_conform(spark: SparkSession, tables: str) -> DataFrame:
    """Every cleaned row fitted to the mart's ranges, flagged accepted or not.

    The accepted and the rejected rows are also stored as two tables.
    """
    cleaned, run = clean(snapshots(spark, tables)), run_dir(spark, "mart_conform")
    for name, rows in zip(("accepted", "rejected"), split_conformed(cleaned)):
        rows.write.parquet(f"{run}/{name}")
    return conform(cleaned).drop("source_file", "loaded_at")


def mart_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned rows the mart cannot take, with the reason."""
    return rejects(clean(snapshots(spark, tables))).select("house_id", "snapshot_date", "source_file", "loaded_at", "reason")


def house_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of every building's values, with the days between which it held.

    Houses and days with differing rows are stored as a table of conflicts.
    """
    accepted, _ = split_conformed(live_cleaned(spark, tables))
    versions, conflicts = house_versions(accepted, snapshots(spark, tables))
    conflicts.write.parquet(f"{run_dir(spark, 'house_history')}/conflicts")
    return versions


def same_building_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Houses registered under several ids, by shared address, with one common id for each group."""
    accepted, _ = split_conformed(live_cleaned(spark, tables))
    return same_buildings(accepted)


def mart_differences(spark: SparkSession, tables: str) -> DataFrame:
    """Houses and days that late or replaced files made wrong in a mart loaded day by day.

    The rows to remove from that mart and to add to it are written to a
    ``changes`` side output, with how often each.
    """
    rows, run = snapshots(spark, tables), run_dir(spark, "mart_differences")
    loads = checkpoint(differences.counting_loads(rows))
    differences.late_changes(rows, loads).write.parquet(f"{run}/changes")
    return differences.changed_houses(rows, loads, spark.read.parquet(f"{run}/changes"))


def nearest_other_address(spark: SparkSession, tables: str) -> DataFrame:
    """For each building's current row, the nearest building with another address and its distance."""
    accepted, _ = split_conformed(live_cleaned(spark, tables))
    return find_nearest(latest_columns(accepted, "snapshot_date", ["latitude", "longitude", *PLACE]))


def column_dependencies(spark: SparkSession, tables: str) -> DataFrame:
    """Columns of the mart that determine others, alone or together, with few exceptions.

    The rows that break a rule are stored as the table ``exceptions``.
    """
    run = run_dir(spark, "column_dependencies")
    mart(spark, tables).select(*REGISTER_COLUMNS).distinct().write.parquet(f"{run}/rows")
    rules, exceptions = find_dependencies(spark.read.parquet(f"{run}/rows"), REGISTER_COLUMNS)
    exceptions.write.parquet(f"{run}/exceptions")
    return rules


def missing_area_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """The floor area of each building in its latest mart row, and an estimate of it from comparable buildings."""
    return estimate_areas(latest_rows(mart(spark, tables), "run_date")[0])
