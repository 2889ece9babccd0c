"""A one-row-per-building current table, merged from snapshot days.

Deduplication is done with aggregations only: per (house, day) the least
and greatest row decide whether the day's rows agree, and per house the
entry of the greatest day wins.  Both merge map-side, so no window collects
a house's rows and a house with very many rows still spreads over tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domlake.schema import REGISTER_COLUMNS

ROW = [c for c in REGISTER_COLUMNS if c != "house_id"]
CURRENT_COLUMNS = REGISTER_COLUMNS + ["as_of_date"]


def deciding_rows(rows: DataFrame, day: str, columns: list[str] = ROW) -> DataFrame:
    """Per house its greatest ``day`` as ``as_of_date``, with one of that day's rows, their number and whether they ``differ``.

    One aggregation per (house, day) keeps the least and the greatest row
    (struct order, NULL equal to NULL, NaN equal to NaN): when they are
    equal all of that day's rows are exact repeats of one row.  ``columns`` make up a row.
    """
    row = F.struct(*columns)
    per_day = rows.groupBy("house_id", day).agg(
        F.count("*").alias("n_rows"), F.min(row).alias("lo"), F.max(row).alias("hi")
    )
    per_day = per_day.select("house_id", day, "n_rows", (F.col("lo") != F.col("hi")).alias("differ"), F.col("lo").alias("row"))
    best = per_day.groupBy("house_id").agg(F.max(F.struct(day, "differ", "n_rows", "row")).alias("b"))
    return best.select("house_id", F.col(f"b.{day}").alias("as_of_date"), "b.differ", "b.n_rows", "b.row")


def split_conflicts(decided: DataFrame):
    """``(ok, conflicts)`` of ``deciding_rows``: a house whose deciding rows differ gives no row but a conflict (house_id, as_of_date, n_rows)."""
    ok = decided.where(~F.col("differ")).select("house_id", "row.*", "as_of_date").select(*CURRENT_COLUMNS)
    conflicts = decided.where(F.col("differ")).select("house_id", "as_of_date", F.col("n_rows").cast("bigint").alias("n_rows"))
    return ok, conflicts


def latest_rows(rows: DataFrame, day: str):
    """Per house, its row of the greatest ``day``; ``(ok, conflicts)``."""
    return split_conflicts(deciding_rows(rows, day))


def latest_columns(rows: DataFrame, day: str, columns: list[str]) -> DataFrame:
    """``house_id`` and ``columns`` of ``latest_rows`` without conflicts; a digest stands for the other columns on the way."""
    numbers = {c for c, kind in rows.dtypes if kind == "double"}
    others = [(F.col(c) + F.lit(0.0) if c in numbers else F.col(c)).alias(c) for c in ROW if c not in columns]  # makes -0.0 equal 0.0
    digest = F.unhex(F.md5(F.to_json(F.struct(*others)))).alias("_others")
    decided = deciding_rows(rows.select("house_id", day, *columns, digest), day, [*columns, "_others"])
    return decided.where(~F.col("differ")).select("house_id", *[f"row.{c}" for c in columns])


def merge_current(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` (one row per house) into ``target`` (one row per house).

    A matched house takes the source row, an unmatched source house is
    inserted, and target houses absent from the source stay as they are.
    """
    kept = target.join(source.select("house_id"), "house_id", "left_anti")
    return kept.unionByName(source.select(*CURRENT_COLUMNS))
