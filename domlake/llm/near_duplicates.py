"""Near duplicates among documents, by bottom-k sketches of their shingles.

A document's sketch holds the ``KEPT`` least hashes of its word shingles.  Two
documents with a Jaccard similarity of 0.8 share about four fifths of what
their sketches hold, and ``SHARED`` of it but for one pair in ten million.
Hence it is enough to look each document up under its rarest kept hashes: of
``n`` kept ones, any ``n - SHARED * n + 1`` include a shared one.  This spares
hashes of passages that many documents contain.

Documents with equal shingle sets are one node of the graph.  In the inverted
list of a hash, every node is first compared with the node whose hashes are the
most common, which among edited copies is the one nearest to their original.
A list of copies so gives as many pairs as it has members.  Nodes of lists that
then still hold several components are looked up again, by the rarest fifth of
their whole sets, which no link between components can evade: first each with
the middle of its list, then with all of other components.  Every pair is
confirmed on the whole sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from domlake.llm.arrays import mix, shingles, slices
from domlake.operators.components import components
from domlake.operators.joins import semi_join_small
from domlake.workspace import checkpoint

KEPT = 32
SHARED = 3 / 8


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int64()))


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingle hashes of consecutive texts, ascending in each, and how many each has."""
    for data, bounds in slices(texts):
        of, found = shingles(data, bounds, width)
        yield found, np.bincount(of, minlength=len(bounds) - 1)


def sketch_batch(texts: pa.Array, width: int) -> pa.Array:
    sizes, marks, kept = [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)], []
    for found, counts in _sets(texts, width):
        ends = np.concatenate([[0], np.cumsum(counts)])
        sums = np.zeros((2, len(found) + 1), np.uint64)
        for row in range(2):
            np.cumsum(mix(found.view(np.uint64) + np.uint64(row + 1 << 63 - row)), out=sums[row, 1:])
        marks.append(np.diff(sums[:, ends]).view(np.int64))
        sizes.append(counts)
        kept.append(_lists(found[np.arange(len(found)) - np.repeat(ends[:-1], counts) < KEPT], np.minimum(counts, KEPT)))
    marks = np.concatenate(marks, 1)
    kept = pa.concat_arrays(kept) if kept else _lists([], [])
    return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes), pa.int64()), pa.array(marks[0]), pa.array(marks[1]), kept], ["size", "mark1", "mark2", "kept"])


def set_batch(texts: pa.Array, width: int) -> pa.Array:
    return pa.concat_arrays([_lists(*x) for x in _sets(texts, width)] or [_lists([], [])])


def _sketch(text: Column, width: int) -> Column:
    """The size of a text's shingle set, two checksums of the set, and the hashes kept of it."""

    @arrow_udf("struct<size: long, mark1: long, mark2: long, kept: array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        from domlake.llm.near_duplicates import sketch_batch

        return sketch_batch(texts, width)

    return sketch(text)


def _whole_set(text: Column, width: int) -> Column:
    @arrow_udf("array<long>")
    def whole(texts: pa.Array) -> pa.Array:
        from domlake.llm.near_duplicates import set_batch

        return set_batch(texts, width)

    return whole(text)


def _similar(a: str, b: str, share: float) -> Column:
    """Whether two sketches share at least ``share`` of the sketch of both sets' union, its least hashes."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)
    both = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return both >= share * F.size(union)


def _rare_keys(nodes: DataFrame, hashes: str, share: float) -> DataFrame:
    """One row with ``key`` for the rarest of each node's ``hashes`` that some other node has too.

    Two nodes that share ``share`` of either's hashes meet under one key at
    least.  weight tells how common the node's hashes are.
    """
    entries = nodes.select("node", F.explode(hashes).alias("key"))
    common = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    n = F.size(F.col(hashes))
    held = entries.join(common, "key").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("common"))
    alone = n - F.size("common")
    wanted = (F.floor((1 - share) * n + 1e-6) + 1 - alone).cast("int")
    weight = F.aggregate("common", F.lit(0.0), lambda total, x: total + x["n"]) / n
    keys = nodes.join(held, "node").where(wanted > 0).withColumn("weight", weight)
    rarest = F.transform(F.slice("common", F.lit(1), wanted), lambda x, i: F.struct(x["key"].alias("key"), (alone + i).alias("rank")))
    return keys.select(*nodes.columns, "weight", F.inline(rarest))


def _whole_sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Shingle sets of the texts of some nodes; texts are only shuffled if the nodes are too many to broadcast."""
    return semi_join_small(texts, nodes, ["node"]).select("node", _whole_set(F.col("text"), width).alias("set"))


def _with_middle(keys: DataFrame, *columns: str) -> DataFrame:
    """``keys`` with the struct ``middle`` of the node in each key's list whose hashes are the most common."""
    middle = keys.groupBy("key").agg(F.max_by(F.struct("node", *columns), F.struct("weight", "node")).alias("middle"))
    return keys.join(middle, "key").where(F.col("node") != F.col("middle.node"))


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _room(left: Column, sizes: Column, percent: int) -> Column:
    """Whether ``left`` hashes can make up the overlap that two sets of together ``sizes`` need."""
    return (100 + percent) * left >= percent * sizes


def _keys_of_mixed(keys: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Keys from the whole sets of all nodes in lists that hold several components.

    left counts the hashes of a node from the key on, in order of rarity.  At
    the rarest hash that two nodes share, it must suffice for their overlap.
    """
    mixed = keys.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("key")
    nodes = checkpoint(keys.join(mixed, "key", "left_semi").select("node", "size").distinct())
    sets = checkpoint(nodes.join(_whole_sets(texts, nodes.select("node"), width), "node"))
    found = _rare_keys(sets, "set", percent / 100)
    return checkpoint(found.select("key", "node", "size", "weight", (F.col("size") - F.col("rank")).alias("left")))


def _rest(keys: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes with a common key from different components.

    The smaller set of a pair needs an overlap that would do for two sets of its
    own size.  Its keys are picked by that before they are joined, which leaves
    out pages that share much of a template but too little to be linked.
    """
    a, b = (keys.select("key", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "size", "component", "left")]) for x in "ab")
    a = a.where(_room(F.col("left_a"), 2 * F.col("size_a"), percent))
    close = (F.struct("size_a", "node_a") < F.struct("size_b", "node_b")) & (F.col("component_a") != F.col("component_b"))
    close &= _room(F.least("left_a", "left_b"), F.col("size_a") + F.col("size_b"), percent)
    return a.join(b, "key").where(close).select(*_pair("node_a", "node_b"))


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of node ids whose whole shingle sets are similar enough."""
    pairs = checkpoint(pairs.distinct())
    wanted = checkpoint(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    sets = checkpoint(_whole_sets(texts, wanted, width))
    side = lambda name: sets.select(F.col("node").alias(name), F.col("set").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return checkpoint(pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= percent * union).select("a", "b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents are linked if ``100 * shared >= percent * all`` of their distinct
    ``width``-word shingles (fewer words make one shingle), for ``percent`` of
    80 or more.  component_id is the least id that links lead to, or the
    document's own.  Documents that are null or have no word are linked with
    nothing.  Rows with the same id count as one document; a row without an id
    has no component.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text).alias("text"))
    sketched = checkpoint(texts.select("node", _sketch(F.col("text"), width).alias("s")).select("node", "s.*"))
    same = ["size", "mark1", "mark2"]
    classes = sketched.where("size > 0 AND node IS NOT NULL").groupBy(*same).agg(F.min("node").alias("least"), F.first("kept").alias("kept"))
    classes = checkpoint(classes)
    keys = checkpoint(_rare_keys(classes.select(F.col("least").alias("node"), "size", "kept"), "kept", SHARED))

    stars = _with_middle(keys, "kept").withColumn("other", F.col("middle.kept")).where(_similar("kept", "other", SHARED))
    links = _confirmed(stars.select(*_pair("node", "middle.node")), texts, width, percent)
    found = components(links)

    label = lambda x: x.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    keys = _keys_of_mixed(label(keys), texts, width, percent)
    stars = _with_middle(label(keys), "size", "component", "left").where(F.col("component") != F.col("middle.component"))
    stars = stars.where(_room(F.least("left", "middle.left"), F.col("size") + F.col("middle.size"), percent))
    links = links.union(_confirmed(stars.select(*_pair("node", "middle.node")), texts, width, percent))
    found = components(links)
    rest = _confirmed(_rest(label(keys), percent), texts, width, percent)
    if not rest.isEmpty():
        found = components(links.union(rest))

    members = sketched.join(classes.select(*same, "least"), same, "left").join(found, F.col("least") == found["node"], "left")
    return members.select(
        sketched["node"].alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "least", sketched["node"]).alias("component_id"),
    )
