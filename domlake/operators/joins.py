"""Join helpers that broadcast only what has been measured to be small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domlake.workspace import checkpoint

# Most bytes of values that a table may hold to be broadcast.  In memory on an
# executor it then takes up to a few times as much.
BROADCAST_MAX_BYTES = 32 << 20


def stored_small(small: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``small``, computed once and stored, marked for broadcast if its values take at most ``max_bytes``.

    Fixed-width values count as 8 bytes, all others by their length as text.
    """
    stored = checkpoint(small)
    wide = [c for c, kind in stored.dtypes if kind in ("string", "binary")]
    nested = [c for c, kind in stored.dtypes if kind.startswith(("array", "map", "struct"))]
    row = sum([F.coalesce(F.octet_length(c), F.lit(0)) for c in wide], F.lit(8 * len(stored.columns)))
    row = sum([F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0)) for c in nested], row)
    size = stored.agg(F.sum(row.cast("long"))).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it is small.

    Then the big side is never shuffled; else Spark and its adaptive execution
    plan a shuffle join.
    """
    return big.join(stored_small(small, max_bytes), on, how)


def semi_join_small(big: DataFrame, small: DataFrame, keys, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Rows of ``big`` whose ``keys`` occur in ``small``, NULL matching NULL."""
    side = stored_small(small.select(*keys), max_bytes).alias("_s")
    cond = [F.col(f"_b.{k}").eqNullSafe(F.col(f"_s.{k}")) for k in keys]
    return big.alias("_b").join(side, cond, "left_semi")
