"""Approximate aggregates with stated error bounds.

Both sketches merge map-side, so their cost per group is fixed no matter how
many rows a group holds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domlake.operators.reports import DAY

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)

# Registers of the distinct-count sketch, as a power of two: an error of about 1%.
DISTINCT_REGISTERS = 14

# percentile_approx accuracy: the rank error is at most n / accuracy, far
# inside a 1% rank-error budget.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, col: str = "house_id", key: str = "region", by=DAY, registers: int = DISTINCT_REGISTERS) -> DataFrame:
    """Distinct non-NULL values of ``col`` per group, within a few percent; small groups come out exact."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(col, registers))
    return df.groupBy(*by, key).agg(F.coalesce(sketch, F.lit(0)).cast("bigint").alias("n_houses"))


def approx_quantiles(df: DataFrame, col: str = "maintenance_year", by=DAY, qs=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``col`` per group, one row per (group, q).

    Every returned value occurs in the data; groups without a value give no rows.
    """
    sketch = (
        df.where(F.col(col).isNotNull())
        .groupBy(*by)
        .agg(F.percentile_approx(col, list(qs), accuracy).alias("_v"))
    )
    q_values = F.array(*[F.lit(float(q)) for q in qs])
    return sketch.select(*by, F.posexplode("_v").alias("_i", "_year")).select(
        *by, F.element_at(q_values, F.col("_i") + 1).alias("q"), F.col("_year").cast("int").alias("year")
    )


def daily_sketches(rows: DataFrame, registers: int = DISTINCT_REGISTERS) -> DataFrame:
    """One small sketch of the houses of each snapshot day and region, which can be merged later."""
    return rows.groupBy(*DAY, "region").agg(F.hll_sketch_agg("house_id", registers).alias("houses"))


def distinct_by_span(sketches: DataFrame) -> DataFrame:
    """About how many different houses each region had from first_day to last_day, for any two days.

    ``sketches`` come from ``daily_sketches``.  A house seen on several days counts
    once.  Only sketches are read and merged, one per day, region and span, so the
    work does not depend on the number of rows behind them.
    """
    days = sketches.select(F.col("snapshot_date").alias("first_day")).distinct()
    spans = days.join(days.withColumnRenamed("first_day", "last_day"), F.col("first_day") <= F.col("last_day"))
    inside = F.col("snapshot_date").between(F.col("first_day"), F.col("last_day"))
    merged = sketches.join(F.broadcast(spans), inside).groupBy("first_day", "last_day", "region").agg(F.hll_union_agg("houses").alias("houses"))
    return merged.select("first_day", "last_day", "region", F.hll_sketch_estimate("houses").alias("n_houses"))
