"""Shards of nearly equal bytes, by a histogram sort.

Rows are ordered by a key of 62 bits.  Where the shards begin is found by
counting the exact bytes below candidate keys over all rows; only intervals in
which a boundary is still too uncertain are counted again, with finer
candidates.  Then every row moves once, straight to its place.

The key begins with a hash of the text and ends with one of the id.  Copies of
a text so lie side by side, mostly in one shard, yet a text that makes up a
third of all rows can still be cut.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from domlake.workspace import checkpoint

# How many bits of the key each count adds to its candidates.
PROBE_BITS = (18, 11, 11, 11, 11)
ID_BITS = 24
PART_BYTES = 64 << 20
MOST_PARTS = 1 << 16


def sort_key(text: Column, doc_id: Column) -> Column:
    """Whole numbers below 2 ** 62 that order rows by text, then by id, both hashed."""
    low = lambda x, bits: F.xxhash64(x).bitwiseAND(F.lit((1 << bits) - 1))
    return F.shiftleft(low(text, sum(PROBE_BITS) - ID_BITS), ID_BITS) + low(doc_id, ID_BITS)


def splitters(sizes: DataFrame, targets: list[int], room: float) -> list[int]:
    """For each of the ascending ``targets`` a key with about so many bytes below it.

    ``sizes`` has the columns key and size.  A splitter is off by ``room`` bytes
    at most, or by half of the bytes that share one key.
    """
    found, rows, shift = [0] * len(targets), sizes, sum(PROBE_BITS)
    intervals = {0: (0, range(len(targets)))}
    for bits in PROBE_BITS:
        shift -= bits
        counted = rows.groupBy(F.shiftright("key", shift).alias("probe")).agg(F.sum("size").alias("size")).toArrow().sort_by("probe")
        probes, inside = counted["probe"].to_numpy(), counted["size"].to_numpy()
        finer = {}
        for interval, (below, wanted) in intervals.items():
            a, b = np.searchsorted(probes, [interval << bits, interval + 1 << bits])
            if a == b:
                continue
            edges = below + np.concatenate([[0], np.cumsum(inside[a:b])])
            for i in wanted:
                at = min(int(np.searchsorted(edges, targets[i], "right")), b - a) - 1
                if edges[at + 1] - edges[at] <= 2 * room or shift == 0:
                    after = targets[i] - edges[at] > edges[at + 1] - targets[i]
                    found[i] = int(probes[a + at]) + int(after) << shift
                else:
                    finer.setdefault(int(probes[a + at]), (int(edges[at]), []))[1].append(i)
        if not finer:
            break
        intervals = finer
        rows = sizes.where(F.shiftright("key", shift).isin(list(finer)))
    return found


def _part(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``."""
    bounds = np.array(bounds, np.int64)

    @arrow_udf("int")
    def part(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    return part(key)


def sharded(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text", tolerance: float = 0.001) -> DataFrame:
    """``docs`` with size (bytes of the text plus 1), shard, and slot (place in the shard, without gaps from 0).

    The bytes of a shard differ from an equal share by about ``tolerance`` of it, or
    by a document if that is more.  Null texts have a size of 1.  Rows that repeat
    both an id and a text stay together.  Columns of ``docs`` that are already named
    size, shard or slot are replaced.  Shards are sorted and numbered in parts of
    about 64 MB, one task for each.
    """
    own = [F.col(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    keyed = docs.select(F.struct(*own).alias("row"), size.alias("size"), sort_key(F.col(text), F.col(doc_id)).alias("key"))
    sizes = checkpoint(keyed.select("key", "size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    each = min(-(-total // (shards * PART_BYTES)) or 1, max(1, MOST_PARTS // shards))
    parts = shards * each
    bounds = splitters(sizes, [total * i // parts for i in range(1, parts)], tolerance * total / shards / 2)
    part = _part(F.col("key"), bounds)

    shard = F.floor(F.col("part") / each).cast("int")
    rows = sizes.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(shard).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    moved = keyed.withColumn("part", part).repartitionById(parts, F.col("part"))
    order = Window.partitionBy("part").orderBy("key", f"row.{doc_id}")
    placed = moved.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(before), "part")
    return placed.select("row.*", "size", shard.alias("shard"), (F.col("before") + F.col("place")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 8, **options) -> None:
    """Write ``docs`` to the folders ``shard=0``, ``shard=1`` ... at ``path``; ``options`` as in ``sharded``."""
    sharded(docs, shards, **options).write.partitionBy("shard").parquet(path)
