"""Estimates of missing floor areas from the areas of comparable buildings."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domlake.operators.joins import join_small
from domlake.workspace import checkpoint

# Ever narrower groups of buildings; residents count in steps of a quarter of a doubling.
GROUPS = ["residents", "region", "locality_name"]
# Logarithms are summed as whole millionths, so that sums are exact in any order of rows.
UNIT = 1_000_000


def estimate_areas(houses: DataFrame, usual: float = 25.0, residents: int = 20, weight: int = 10) -> DataFrame:
    """``house_id``, ``square`` where it is known, and ``estimated_square`` for every house.

    ``houses`` has one row per house_id; an area is known if it is finite and above
    0.  What is estimated is the area per resident; where their number is unknown,
    ``residents`` stands for it.  The estimate is the geometric mean of all buildings,
    then of those with about as many residents, and of those that are in the same
    region and locality besides.  Each mean is drawn to the one before as if by
    ``weight`` further buildings, and the first to ``usual`` square metres.  A house's
    own area is taken out of all sums, so it does not change the house's estimate.
    """
    known = (F.col("square") > 0) & (F.col("square") < float("inf"))
    people = F.log(F.when(F.col("population") >= 0, F.greatest("population", F.lit(1))).otherwise(residents))
    rows = houses.select(
        "house_id",
        F.when(known, F.col("square")).alias("square"),
        F.when(F.col("population") > 0, F.floor(4 * F.log2("population"))).otherwise(F.when(F.col("population") == 0, -1)).alias("residents"),
        *GROUPS[1:],
        people.alias("people"),
    )
    size = F.round((F.log("square") - F.col("people")) * UNIT).cast("long")
    rows = checkpoint(rows.withColumns({"size": F.coalesce(size, F.lit(0)), "counts": F.col("square").isNotNull().cast("long")}))

    # Narrow groups add up to the wider ones, so the houses are aggregated once.
    narrow = checkpoint(rows.groupBy(*GROUPS).agg(F.sum("size").alias("sum"), F.sum("counts").alias("n")))
    total = narrow.agg(F.coalesce(F.sum("sum"), F.lit(0)).alias("sum"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()

    def drawn(prior, total, n):
        return (total - F.col("size") + weight * prior) / (n - F.col("counts") + weight)

    found = rows.withColumn("mean", drawn(F.log(F.lit(usual)) * UNIT, F.lit(total["sum"]), F.lit(total["n"])))
    for depth in range(1, len(GROUPS) + 1):
        names = GROUPS[:depth]
        groups = narrow.groupBy(*[F.col(c).alias(f"_{c}") for c in names]).agg(F.sum("sum").alias("_sum"), F.sum("n").alias("_n"))
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names])
        found = join_small(found, groups, same).withColumn("mean", drawn(F.col("mean"), F.col("_sum"), F.col("_n"))).select(*rows.columns, "mean")
    return found.select("house_id", "square", F.exp(F.col("mean") / UNIT + F.col("people")).alias("estimated_square"))
