"""Buildings that are registered under several ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domlake.functions.cleaning import fold_region
from domlake.operators.components import components

PLACE = ["region", "locality_name", "address"]


def same_buildings(rows: DataFrame) -> DataFrame:
    """One row per house_id that shares a building with others: building_id and n_ids.

    Two ids are linked if some rows of theirs have the same region, locality and
    address, whatever the case, spaces, Unicode form or ``ё``.  Links add up:
    building_id is the least id that they lead to.  Rows that lack one of the
    three texts link nothing.
    """
    places = rows.select("house_id", *PLACE).dropna().distinct()
    folded = places.select("house_id", *[fold_region(c).alias(c) for c in PLACE])
    for c in PLACE:
        folded = folded.where(F.col(c) != "")
    folded = folded.distinct()
    # Each id is linked with the least one at its address only, not with all.
    first = folded.groupBy(*PLACE).agg(F.min("house_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = components(folded.join(first, PLACE).select("house_id", "first"))
    sizes = found.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("n_ids"))
    others = found.join(sizes, "component").select(F.col("node").alias("house_id"), F.col("component").alias("building_id"), "n_ids")
    return others.union(sizes.select("component", "component", "n_ids"))
