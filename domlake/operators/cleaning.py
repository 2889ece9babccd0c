"""Row-level operators: live rows, cleaning, filters and fitting to the mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domlake.functions.cleaning import (
    normalize_year,
    parse_grouped_double,
    parse_grouped_int,
    parse_unsigned_decimal,
)
from domlake.operators.joins import join_small
from domlake.schema import HOUSE_ID_MAX, REGISTER_COLUMNS, UINT16_MAX


def latest_loads(snapshots: DataFrame) -> DataFrame:
    """One row per landed file: its latest ``loaded_at``.

    Partial aggregation keeps this cheap however many rows a file holds.
    """
    return snapshots.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))


def live_rows(snapshots: DataFrame) -> DataFrame:
    """Rows of each landed file from its latest load only.

    A file landed again under the same ``source_file`` replaces its earlier
    load.  The latest-load table has one row per file, so it is joined back
    with a size-checked broadcast semi join: the snapshot rows are never
    shuffled, and a file holding a large share of all rows costs nothing extra.
    """
    return join_small(snapshots, latest_loads(snapshots), ["source_file", "loaded_at"], "left_semi")


def clean(raw: DataFrame) -> DataFrame:
    """Retype construction year, area, residents and service id in place.

    Every row and every other column is kept unchanged; nothing here can
    fail, whatever the text.
    """
    return raw.withColumns(
        {
            "maintenance_year": normalize_year("maintenance_year"),
            "square": parse_grouped_double("square"),
            "population": parse_grouped_int("population"),
            "communal_service_id": parse_unsigned_decimal("communal_service_id"),
        }
    )


def live_clean(snapshots: DataFrame) -> DataFrame:
    """Cleaned live rows: the input of the per-day reports."""
    return clean(live_rows(snapshots))


def require(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where every named column is not NULL (NaN counts as present)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def area_above(col: str = "square", area: float = 60):
    """``col > area`` as a database compares: NULL and NaN are not greater."""
    c = F.col(col)
    return (c > F.lit(area)) & ~F.isnan(c)


def larger_than(df: DataFrame, area: float = 60, col: str = "square") -> DataFrame:
    """Rows whose area is strictly above ``area``; NULL and NaN fail, +Infinity passes."""
    return df.where(area_above(col, area))


def all_null(cols) -> Column:
    """True when every named column is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def house_id_reason():
    """Why the mart cannot take a row, or NULL when it can."""
    hid = F.col("house_id")
    return F.when(hid.isNull(), F.lit("missing_id")).when(
        (hid < 0) | (hid > HOUSE_ID_MAX), F.lit("id_out_of_range")
    )


def conform(df: DataFrame) -> DataFrame:
    """Fit cleaned rows to the mart's types and unsigned ranges.

    Adds ``accepted``: true when ``house_id`` is present and within
    0-4,294,967,295.  Construction year and residents outside 0-65,535 become
    NULL in every row; all other columns are kept as they are, NaN and
    negatives included.
    """

    def uint16(c):
        return F.when(F.col(c).between(0, UINT16_MAX), F.col(c)).cast("int")

    return df.withColumns(
        {
            "maintenance_year": uint16("maintenance_year"),
            "population": uint16("population"),
            "accepted": house_id_reason().isNull(),
        }
    )


def split_conformed(df: DataFrame):
    """``(accepted, rejected)`` outputs of ``conform``; the flag is dropped."""
    fitted = conform(df)
    accepted = fitted.where("accepted").drop("accepted")
    rejected = fitted.where(~F.col("accepted")).drop("accepted").withColumn("reason", house_id_reason())
    return accepted, rejected


def rejects(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows the mart cannot take, each with its reason."""
    return cleaned.withColumn("reason", house_id_reason()).where(F.col("reason").isNotNull())


def mart_rows(cleaned: DataFrame, run_date=None) -> DataFrame:
    """Accepted, fitted rows in mart layout, with ``run_date`` as given or from ``snapshot_date``."""
    accepted, _ = split_conformed(cleaned)
    rd = F.col("snapshot_date") if run_date is None else F.lit(run_date).cast("date")
    return accepted.select(*REGISTER_COLUMNS, rd.alias("run_date"))
