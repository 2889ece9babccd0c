"""The nearest building with another address, however far, without comparing all pairs.

Positions are points in space, in metres from a corner of the cube around the
Earth, so neither the 180th meridian nor the poles are special.  Space is cut
into cubes with sides of powers of two:

1. each place looks for another address in the cubes that hold it, from small
   ones to large ones until it meets one; the nearest one seen limits the distance;
2. it is then compared with what lies in the few cubes that a ball of that
   radius touches, their side being at least the ball's diameter.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domlake.functions.cleaning import fold_region
from domlake.operators.joins import join_small
from domlake.operators.same_buildings import PLACE
from domlake.workspace import checkpoint

EARTH_RADIUS = 6_371_000
# Powers of two of cube sides: from 16 m; from 2^17 m on, the Earth's surface
# touches so few cubes that a table of them can be broadcast; one of 2^24 m
# holds the whole Earth and one of 2^25 m any ball that a search needs.
FINEST, COARSE, WHOLE = 4, 17, 24
# Sizes that are searched together; most places find another address in the first.
SEARCHES = [range(FINEST, 8), range(8, 12), range(12, COARSE), range(COARSE, WHOLE + 1)]
POINT = ["x", "y", "z"]
CUBE = ["level", "cx", "cy", "cz"]
SPOT = ["latitude", "longitude", "place"]
# Positions of one address in a cube from which they are kept apart, so that
# places of the same address need not be compared with them.
CROWD = 64


def _places(houses: DataFrame) -> DataFrame:
    """house_id, position and ``place``, a digest of the folded address, of houses that have both."""
    known = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    position = [(F.col(c) + F.lit(0.0)).alias(c) for c in SPOT[:2]]
    folded = houses.where(known).dropna(subset=PLACE).select("house_id", *position, *[fold_region(c).alias(c) for c in PLACE])
    for c in PLACE:
        folded = folded.where(F.col(c) != "")
    return folded.select("house_id", *SPOT[:2], F.unhex(F.md5(F.to_json(F.struct(*PLACE)))).alias("place"))


def _with_point(spots: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return spots.withColumns({name: EARTH_RADIUS * (1 + axis) for name, axis in zip(POINT, axes)})


def _in_cubes(spots: DataFrame, levels: range) -> DataFrame:
    """Each spot once per level, with the cube that holds it."""
    one = spots.withColumn("level", F.explode(F.array(*map(F.lit, levels))))
    return one.withColumns({f"c{axis}": F.floor(F.col(axis) / F.pow(F.lit(2.0), "level")) for axis in POINT})


def _ends(stored: DataFrame, levels: range) -> DataFrame:
    """The least and the greatest place of each cube, as ``one`` and ``two``."""
    sample = F.struct("place", *POINT)
    return _in_cubes(stored, levels).groupBy(*CUBE).agg(F.min(sample).alias("one"), F.max(sample).alias("two"))


def _limits(spots: DataFrame, stored: DataFrame, levels: range) -> DataFrame:
    """``spots`` that share a cube with another address, with the distance to the nearest one seen as ``reach``."""
    mixed = _ends(stored, levels).where("one.place != two.place")

    def away(other):
        squares = sum(F.pow(F.col(axis) - F.col(f"{other}.{axis}"), F.lit(2.0)) for axis in POINT)
        return F.when(F.col("place") != F.col(f"{other}.place"), F.sqrt(squares))

    seen = join_small(_in_cubes(spots, levels), mixed, CUBE)
    return seen.groupBy(*SPOT, *POINT).agg(F.min(F.least(away("one"), away("two"))).alias("reach"))


def _touched(spots: DataFrame) -> DataFrame:
    """Each spot once per cube that the ball around it touches; at most two along each axis."""
    # One metre more, as distances that round to the same metre count as equal.
    ball = spots.withColumn("reach", F.col("reach") + 1)
    ball = ball.withColumn("level", F.greatest(F.lit(FINEST), F.ceil(F.log2(2 * F.col("reach")))).cast("int"))
    side = F.pow(F.lit(2.0), "level")
    for axis in POINT:
        ends = F.floor((F.col(axis) - F.col("reach")) / side), F.floor((F.col(axis) + F.col("reach")) / side)
        ball = ball.withColumn(f"c{axis}", F.explode(F.sequence(*ends)))
    return ball.select(*SPOT, *CUBE)


def _metres(lat1, lon1, lat2, lon2):
    """Length of the great circle's arc between two positions, in whole metres."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2.0))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("bigint")


def nearest_other_address(houses: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Per house the nearest one with another address: ``house_id``, ``neighbour_id`` and ``distance_m``.

    ``houses`` has one row per house_id.  Houses without a region, locality, address
    or position take no part; latitude and longitude 0 stand for an unknown
    position.  Distances count in whole metres, and of houses equally far the least
    id is taken.  A house gives no row if all others have its address.
    """
    placed = checkpoint(_places(houses))
    spots = checkpoint(_with_point(placed.groupBy(*SPOT).agg(F.min("house_id").alias("first"))))
    # Whatever the address of who asks, one of a position's two least ids has another.
    order = F.row_number().over(Window.partitionBy(*SPOT[:2]).orderBy("first"))
    stored = checkpoint(spots.withColumn("_n", order).where("_n <= 2").drop("_n"))

    limits, alone, ends = [], spots, stored.select("place", *POINT)
    for levels in SEARCHES:
        limits.append(checkpoint(_limits(alone, ends, levels)))
        alone = checkpoint(alone.join(limits[-1], SPOT, "left_anti"))
        # Larger cubes have the same ends if only those of the cubes within them are kept.
        ends = checkpoint(_ends(ends, levels[-1:]).select(F.explode(F.array_distinct(F.array("one", "two"))).alias("end")).select("end.*"))
    asking = checkpoint(_touched(reduce(DataFrame.union, limits)))

    levels = sorted(r.level for r in asking.select("level").distinct().collect())
    held = _in_cubes(stored, levels).select(*CUBE, F.struct(*SPOT, "first").alias("other"), F.col("place").alias("apart"))
    crowds = checkpoint(held.groupBy(*CUBE, "apart").count().where(F.col("count") >= crowd).drop("count"))
    crowded = join_small(held, crowds, [*CUBE, "apart"], "left_semi")
    others = join_small(held, crowds, [*CUBE, "apart"], "left_anti").withColumn("apart", F.lit(b""))
    asked = asking.withColumn("apart", F.lit(b"")).union(join_small(asking, crowds, CUBE).where("apart != place").select(*SPOT, *CUBE, "apart"))

    pairs = asked.join(others.union(crowded.select(others.columns)), [*CUBE, "apart"]).where("place != other.place")
    distance = _metres(F.col("latitude"), F.col("longitude"), F.col("other.latitude"), F.col("other.longitude"))
    best = pairs.groupBy(*SPOT).agg(F.min(F.struct(distance.alias("distance_m"), F.col("other.first").alias("neighbour_id"))).alias("best"))
    return placed.join(best, SPOT).select("house_id", "best.neighbour_id", "best.distance_m")
