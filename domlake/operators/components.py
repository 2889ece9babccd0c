"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domlake.workspace import checkpoint


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the least of them, or to the node if that is less.

    ``links`` go from ``a`` down to ``b``.  With ``both_ways`` all neighbours
    are searched and the greater ones linked anew, else the lesser ones only.
    Minima are summed up per node first, so a node with many links is no group.
    """
    sides = links.union(links.select("b", "a")) if both_ways else links
    least = sides.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("least"))
    joined = sides.join(least, F.col("a") == F.col("node"))
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x")).select("x.*")
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each linked node that is not the least of its component: ``node``, and that least one as ``component``.

    ``links`` has two columns of node ids; nulls, loops and repeated links do
    no harm.  Two kinds of stars are formed in turn until nothing moves, which
    takes about the logarithm of the longest path's length in passes.
    """
    a, b = links.columns
    links = checkpoint(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    mark = lambda x: tuple(x.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
    before, now = None, mark(links)
    while now != before:
        links = checkpoint(_star(_star(links, True), False))
        before, now = now, mark(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
