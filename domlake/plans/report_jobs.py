"""Report jobs over the landed register: one function per report, all snapshot days at once.

Each takes the SparkSession and the folder holding the register tables and
returns the report as a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domlake.operators import reports, sketches
from domlake.operators.cleaning import clean, conform, larger_than, require, split_conformed
from domlake.plans.tables import live, live_cleaned, mart, snapshots
from domlake.sources.partitioned import replace_partitions
from domlake.workspace import run_dir


def empty_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Rows entirely empty after cleaning, per snapshot day."""
    return reports.count_empty_rows(live_cleaned(spark, tables))


def year_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Mean construction year per snapshot day, rounded half up to 2 decimals."""
    return reports.year_mean(live_cleaned(spark, tables))


def year_median(spark: SparkSession, tables: str) -> DataFrame:
    """Exact median construction year per snapshot day."""
    return reports.year_median(live_cleaned(spark, tables))


def region_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Buildings per region and snapshot day; NULL region is its own group."""
    return reports.count_by(live_cleaned(spark, tables))


def top_regions(spark: SparkSession, tables: str) -> DataFrame:
    """The ten regions with the most buildings, per snapshot day."""
    return reports.top_regions(live_cleaned(spark, tables))


def decade_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Buildings per construction decade and snapshot day."""
    return reports.decade_histogram(live_cleaned(spark, tables))


def region_decade_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Buildings per region and construction decade, per snapshot day."""
    return reports.decade_histogram(live_cleaned(spark, tables), extra=("region",), name="n_rows")


def region_year_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and region: rows, known years, mean and exact median year."""
    return reports.region_year_stats(live_cleaned(spark, tables))


def smallest_per_region(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and region, the address of the building with the least area."""
    return reports.smallest_per_region(live_cleaned(spark, tables))


def largest_per_region(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and region, the address of the building with the greatest area."""
    return reports.largest_per_region(live_cleaned(spark, tables))


def region_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and region, the smallest and largest building side by side."""
    return reports.region_extremes(live_cleaned(spark, tables))


def approx_distinct_houses(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct buildings per day and region: a HyperLogLog++ sketch, exact for small groups."""
    return sketches.approx_distinct(live_cleaned(spark, tables))


def distinct_houses_by_span(spark: SparkSession, tables: str) -> DataFrame:
    """About how many different buildings each region had over any span of snapshot days.

    Daily summaries are stored in one folder per day, so that a new or reloaded
    day replaces only its own; all spans are answered from them.
    """
    stored = f"{run_dir(spark, 'distinct_houses')}/daily"
    replace_partitions(sketches.daily_sketches(live(spark, tables)), stored, "snapshot_date")
    return sketches.distinct_by_span(spark.read.parquet(stored))


def approx_year_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate construction-year quantiles per snapshot day."""
    return sketches.approx_quantiles(live_cleaned(spark, tables))


def clean_buildings(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed row cleaned: four columns retyped, nothing dropped."""
    return clean(snapshots(spark, tables))


def filter_not_null(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned rows that have both a region and an area."""
    return require(clean(snapshots(spark, tables)), "region", "square").select(
        "house_id", "snapshot_date", "region", "address", "square"
    )


def filter_min_area(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned rows with an area strictly above 60 square metres."""
    return larger_than(clean(snapshots(spark, tables))).select("house_id", "snapshot_date", "address", "square")


def project_rename(spark: SparkSession, tables: str) -> DataFrame:
    """Region and address of every cleaned row, address renamed for the extremes report."""
    return clean(snapshots(spark, tables)).select("region", F.col("address").alias("house_with_min_square"))


def top_buildings(spark: SparkSession, tables: str) -> DataFrame:
    """Addresses of the 25 largest mart rows above 60 square metres."""
    return reports.top_buildings(mart(spark, tables))


def ranked_listing(spark: SparkSession, tables: str) -> DataFrame:
    """The 25 largest mart rows above 60 square metres, numbered from 1."""
    return reports.ranked_top_buildings(mart(spark, tables))


def top_buildings_latest(spark: SparkSession, tables: str) -> DataFrame:
    """The 25 largest distinct buildings of the mart's latest run_date.

    The latest date is read first (one scalar), so the filter reaches the
    Parquet scan as a literal and prunes row groups.
    """
    m = mart(spark, tables)
    latest = m.agg(F.max("run_date")).first()[0]
    return reports.top_distinct_buildings(m.where(F.col("run_date") == F.lit(latest)))


def mart_region_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per mart run_date and region: rows, distinct houses and mean construction year."""
    return reports.region_trend(mart(spark, tables))


def region_population(spark: SparkSession, tables: str) -> DataFrame:
    """Residents per day and region, counted on values the mart accepts (0-65,535)."""
    return reports.residents_by_region(conform(live_cleaned(spark, tables)))


def region_top_houses_by_population(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Per day and region, the ``n`` buildings with the most residents, for housing-density reports."""
    accepted, _ = split_conformed(live_cleaned(spark, tables))
    return reports.top_houses_by_population(accepted, n)


def housing_stock_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, buildings, floor area and residents of the country, its regions and localities."""
    accepted, _ = split_conformed(live_cleaned(spark, tables))
    return reports.housing_stock(accepted)
