"""Hard negatives for training embeddings, by a vertical scan of the vectors.

Rows are held in blocks by dimension.  For an anchor, the dimensions are read
from the one in which it is largest in magnitude to the least.  What the unread
ones can still add to a row's inner product lies between two sums of the block's
least and greatest values, so rows that can no longer reach the wanted scores
leave the scan early.  The scores of those that stay are exact.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domlake.workspace import run_dir

BLOCK_ROWS = 1 << 13
ANCHORS = 1 << 12
DIMENSIONS_AT_ONCE = 8
POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = f"{POSITIVES}, negative_id long, negative_score long"

Wanted = Callable[[np.ndarray, np.ndarray], np.ndarray]


def whole_parts(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as columns of a matrix; missing dimensions are 0, further ones are left out."""
    lengths = vectors.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out, near = np.zeros((dimensions, len(lengths)), np.int64), place < dimensions
    out[place[near], row[near]] = vectors.flatten().to_numpy()[near]
    return out


class Block:
    """Rows stored by dimension, with the least and greatest value of each."""

    def __init__(self, rows: pa.Table, dimensions: int):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.values = _matrix(rows["vector"].combine_chunks(), dimensions)
        self.low, self.high = self.values.min(1), self.values.max(1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, wanted: Wanted) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` whose inner product with ``anchor`` is ``wanted``, and their products.

        ``wanted`` takes bounds from below and above, and tells which rows may stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor[order] * self.low[order], anchor[order] * self.high[order]], axis=0)
        unread = ends.sum(1)
        scores = np.zeros(len(rows), np.int64)
        for at in range(0, len(order), DIMENSIONS_AT_ONCE):
            now = order[at : at + DIMENSIONS_AT_ONCE]
            scores += anchor[now] @ self.values[now[:, None], rows]
            unread = unread - ends[:, at : at + DIMENSIONS_AT_ONCE].sum(1)
            stay = wanted(scores + unread[0], scores + unread[1])
            rows, scores = rows[stay], scores[stay]
        return rows, scores


def _first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, lesser ids first among equals."""
    return np.lexsort((ids, -scores))[:n]


def _best(n: int, known: np.ndarray) -> Wanted:
    """Rows that can be among the ``n`` best, given scores that are already ``known``."""

    def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        sure = np.concatenate([known, low])
        return high >= np.partition(sure, -n)[-n] if len(sure) >= n else np.ones(len(low), bool)

    return wanted


def _between(scores: np.ndarray, low: int, high: int) -> Wanted:
    """Rows that can lie between ``low`` and ``high`` percent of one of ``scores``."""
    a, b = low * scores[:, None], high * scores[:, None]
    return lambda least, most: ((100 * most >= a) & (100 * least <= b)).any(0)


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[Block]:
    held, n = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            held.append(batch.slice(at, BLOCK_ROWS))
            n += held[-1].num_rows
            if n >= BLOCK_ROWS:
                yield Block(pa.Table.from_batches(held), dimensions)
                held, n = [], 0
    if n:
        yield Block(pa.Table.from_batches(held), dimensions)


class Anchors:
    """A bounded number of anchors, for which the scans of one pass search."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors = rows["vector"].combine_chunks()
        self.dimensions = int(max(vectors.value_lengths().to_numpy(), default=0))
        self.vectors = _matrix(vectors, self.dimensions).T

    def positives(self, batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
        """The ``n`` best rows with each anchor's label, among those of one task."""
        best = [np.zeros((2, 0), np.int64) for _ in self.ids]
        for block in _blocks(batches, self.dimensions):
            for i, anchor in enumerate(self.vectors):
                rows = np.flatnonzero((block.labels == self.labels[i]) & (block.ids != self.ids[i]))
                rows, scores = block.scan(anchor, rows, _best(n, best[i][1]))
                found = np.hstack([best[i], [block.ids[rows], scores]])
                best[i] = found[:, _first(found[1], found[0], n)]
        counts = [x.shape[1] for x in best]
        if sum(counts):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.repeat(self.ids, counts), *np.hstack(best))], ["anchor_id", "positive_id", "positive_score"])

    def negatives(self, batches: Iterator[pa.RecordBatch], positives: pa.Table, n: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
        """For each anchor and positive the ``n`` best rows of other labels within the window, among those of one task."""
        of, ids, goals = (positives[c].to_numpy() for c in ("anchor_id", "positive_id", "positive_score"))
        best = [np.zeros((2, 0), np.int64) for _ in of]
        order = np.argsort(of, kind="stable")
        begin, end = (np.searchsorted(of[order], self.ids, side) for side in ("left", "right"))
        for block in _blocks(batches, self.dimensions):
            for i in np.flatnonzero(begin < end):
                pairs = order[begin[i] : end[i]]
                others = np.flatnonzero(block.labels != self.labels[i])
                rows, scores = block.scan(self.vectors[i], others, _between(goals[pairs], low, high))
                for pair in pairs:
                    inside = (100 * scores >= low * goals[pair]) & (100 * scores <= high * goals[pair])
                    found = np.hstack([best[pair], [block.ids[rows[inside]], scores[inside]]])
                    best[pair] = found[:, _first(found[1], found[0], n)]
        counts = [x.shape[1] for x in best]
        if sum(counts):
            columns = [np.repeat(x, counts) for x in (of, ids, goals)]
            names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*columns, *np.hstack(best))], names)


def _ranked(found: DataFrame, of: list[str], by: str, n: int) -> DataFrame:
    """The ``n`` best rows of each group, with their rank."""
    order = Window.partitionBy(*of).orderBy(F.desc(f"{by}_score"), f"{by}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """Hard negatives of the rows that ``anchors`` selects: anchor_id, positive_id, rank, negative_id and both scores.

    ``rows`` has id (long), label (a whole number) and vector (an array of
    whole numbers, see ``whole_parts``).  An anchor's positives are the rows of its label with the greatest
    inner products.  For each, the best rows of other labels are returned whose
    products are ``low`` to ``high`` percent of the positive's.  Ties go to
    lesser ids.  Rows with a null take no part; missing dimensions count as 0.
    If rows repeat an id, each is compared, and one of them is the anchor.

    Anchors are searched for in blocks of about 4,096, each in two passes over all rows.
    """
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).dropna()
    chosen = rows.where(anchors)
    blocks = -(-chosen.count() // ANCHORS)
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "negatives")
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x"))
        search = Anchors(part.select("id", "x.*").toArrow())
        near = rows.mapInArrow(lambda batches, search=search: search.positives(batches, positives), POSITIVES)
        near = _ranked(near, ["anchor_id"], "positive", positives).drop("rank").toArrow()
        found = rows.mapInArrow(lambda batches, search=search, near=near: search.negatives(batches, near, negatives, low, high), NEGATIVES)
        _ranked(found, ["anchor_id", "positive_id"], "negative", negatives).write.parquet(f"{folder}/block={block}")
    if not blocks:
        return spark.createDataFrame([], f"anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return spark.read.parquet(folder).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
