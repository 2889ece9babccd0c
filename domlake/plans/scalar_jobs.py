"""Jobs that show each cleaning rule on the distinct texts of the register.

The distinct texts are found with a partial aggregation first, so each rule
runs once per distinct value rather than once per row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domlake.functions.cleaning import (
    decade,
    normalize_year,
    null_if_placeholder,
    parse_grouped_double,
    parse_grouped_int,
    parse_unsigned_decimal,
    year_from_short_date,
    year_from_truncated,
    year_in_text,
)
from domlake.plans.tables import snapshots


def _distinct(spark: SparkSession, tables: str, col: str) -> DataFrame:
    return snapshots(spark, tables).select(col).distinct()


def year_four_digit(spark: SparkSession, tables: str) -> DataFrame:
    """Rule 1 alone on every distinct construction-year text."""
    return _distinct(spark, tables, "maintenance_year").withColumn("year", year_in_text("maintenance_year").cast("int"))


def year_short_date(spark: SparkSession, tables: str) -> DataFrame:
    """Rule 2 alone on every distinct construction-year text."""
    return _distinct(spark, tables, "maintenance_year").withColumn("year", year_from_short_date("maintenance_year").cast("int"))


def year_three_digit(spark: SparkSession, tables: str) -> DataFrame:
    """Rule 3 alone on every distinct construction-year text."""
    return _distinct(spark, tables, "maintenance_year").withColumn("year", year_from_truncated("maintenance_year").cast("int"))


def year_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """The three year rules in order on every distinct construction-year text."""
    return _distinct(spark, tables, "maintenance_year").withColumn("year", normalize_year("maintenance_year"))


def decade_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct cleaned year with its decade."""
    years = snapshots(spark, tables).select(normalize_year("maintenance_year").alias("year")).distinct()
    return years.where(F.col("year").isNotNull()).withColumn("decade", decade("year").cast("int"))


def placeholder_to_null(spark: SparkSession, tables: str) -> DataFrame:
    """The placeholder rule on every distinct year, area and residents text."""
    raw = snapshots(spark, tables)
    texts = F.explode(
        F.array(*[F.struct(F.lit(c).alias("field_name"), F.col(c).alias("raw")) for c in ("maintenance_year", "square", "population")])
    )
    return (
        raw.select(texts.alias("t"))
        .select("t.*")
        .distinct()
        .withColumn("value", null_if_placeholder("raw"))
    )


def parse_area(spark: SparkSession, tables: str) -> DataFrame:
    """The area parser on every distinct area text."""
    return _distinct(spark, tables, "square").withColumn("area", parse_grouped_double("square"))


def parse_population(spark: SparkSession, tables: str) -> DataFrame:
    """The residents parser on every distinct residents text."""
    return (
        _distinct(spark, tables, "population")
        .select(F.col("population").alias("population_text"))
        .withColumn("population", parse_grouped_int("population_text"))
    )


def parse_service_id(spark: SparkSession, tables: str) -> DataFrame:
    """The service-id parser on every distinct service-id text."""
    return _distinct(spark, tables, "communal_service_id").withColumn("service_id", parse_unsigned_decimal("communal_service_id"))
