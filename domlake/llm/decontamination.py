"""Benchmark items inside documents, also where words of them were changed.

An item that may have ``e`` edits is cut into ``e + 1`` pieces.  An edit touches
one piece at most, so wherever the item lies in a document, one piece is there
unchanged.  Every run of words of a document is looked up among the pieces, and
what is found is confirmed by the edit distance over words: no item within the
limit is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from domlake.llm.arrays import mix, slices, words

MAX_EDITS = 0.15
BLOCK_ITEMS = 20_000
LEAKS = "array<struct<item_id: long, start: long, end: long, edits: long>>"
_LEAKS = pa.list_(pa.struct({"item_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "edits": pa.int64()}))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def room(size: int) -> int:
    """How many edits an item of ``size`` words may have."""
    return int(MAX_EDITS * size)


def keys(hashes: np.ndarray, widths: set[int]) -> dict[int, np.ndarray]:
    """For each width the keys of all runs of so many words, by their first word."""
    found, run = {}, np.zeros(len(hashes), np.uint64)
    for k in range(min(max(widths, default=0), len(hashes))):
        run = run[: len(hashes) - k] * _FACTOR + hashes[k:]
        if k + 1 in widths:
            found[k + 1] = mix(run)
    return found


def edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The least number of word edits between ``item`` and a part of ``text``, and that part's bounds."""
    cost, begin = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    steps = np.arange(len(text) + 1)
    for word in item:
        change = np.concatenate([[cost[0] + 1], cost[:-1] + (text != word)])
        start = np.concatenate([[begin[0]], begin[:-1]])
        drop = cost + 1 < change
        change, start = np.where(drop, cost + 1, change), np.where(drop, begin, start)
        # Words of the text that the item lacks: the cheapest earlier place plus the way from it.
        rank = (change - steps) * (len(text) + 1) + steps
        source = np.minimum.accumulate(rank) % (len(text) + 1)
        cost, begin = change[source] + steps - source, start[source]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


class Items:
    """A block of benchmark items with the keys of their pieces."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.ids, self.words, table = [], [], {}
        for item_id, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            found = words(data, np.array([0, len(data)]))[0]
            if not len(found):
                continue
            pieces = room(len(found)) + 1
            width, offsets = len(found) // pieces, np.arange(pieces) * len(found) // pieces
            table.setdefault(width, []).append((keys(found, {width})[width][offsets], np.full(pieces, len(self.ids)), offsets))
            self.ids.append(item_id)
            self.words.append(found)
        self.keys = {}
        for width, rows in table.items():
            found, item, offset = map(np.concatenate, zip(*rows))
            order = np.argsort(found, kind="stable")
            marks = np.zeros(1 << 20, bool)
            marks[found >> np.uint64(44)] = True
            self.keys[width] = found[order], item[order], offset[order], marks

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Rows (place, item, offset): where a piece lies among the words, and its place in its item."""
        found = [np.zeros((0, 3), np.int64)]
        for width, seen in keys(hashes, set(self.keys)).items():
            known, item, offset, marks = self.keys[width]
            at = np.flatnonzero(marks[seen >> np.uint64(44)])
            low, high = np.searchsorted(known, seen[at]), np.searchsorted(known, seen[at], "right")
            n = high - low
            rows = np.repeat(high - np.cumsum(n), n) + np.arange(n.sum())
            found.append(np.column_stack([np.repeat(at, n), item[rows], offset[rows]]))
        return np.unique(np.concatenate(found), axis=0)

    def leaks(self, data: np.ndarray, bounds: np.ndarray) -> list[list[dict]]:
        """Confirmed items in each text of a slice, with bounds in code points."""
        hashes, first, end, text = words(data, bounds)
        found, done = [[] for _ in bounds[1:]], {}
        edges = np.searchsorted(text, np.arange(len(bounds)))
        for place, item, offset in self.candidates(hashes).tolist():
            wanted, doc, after = self.words[item], int(text[place]), done.get(item, 0)
            most = room(len(wanted))
            low = max(place - offset - most, int(edges[doc]), after)
            part = hashes[low : min(place - offset + len(wanted) + 2 * most, edges[doc + 1])]
            # Each word of the item that is not there takes an edit.
            if place < after or np.count_nonzero(~np.isin(wanted, part)) > most:
                continue
            n, a, b = edits(wanted, part)
            if n <= most:
                done[item] = low + b
                points = [int(np.count_nonzero(data[bounds[doc] : x] & 0xC0 != 0x80)) for x in (first[low + a], end[low + b - 1])]
                found[doc].append({"item_id": self.ids[item], "start": points[0], "end": points[1], "edits": n})
        return found


def leaks_batch(texts: pa.Array, items: Items) -> pa.Array:
    return pa.array([leaks for x in slices(texts) for leaks in items.leaks(*x)], _LEAKS)


def _leaks(text: Column, items: Items) -> Column:
    @arrow_udf(LEAKS)
    def find(texts: pa.Array) -> pa.Array:
        from domlake.llm.decontamination import leaks_batch

        return leaks_batch(texts, items)

    return find(text)


def with_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", out: str = "leaks") -> DataFrame:
    """``docs`` with ``out``: the items that its whole text contains, with bounds in code points and word edits.

    Up to 15 % of an item's words may be edited.  Case and white space do not
    count.  Null texts contain nothing, and items without words are nowhere.  A
    column already named ``out`` is replaced.  Items are taken in blocks of
    about 20,000, each held in memory for one search through the documents.
    """
    items = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where("text IS NOT NULL").distinct()
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = [F.array().cast(LEAKS)]
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        found.append(_leaks(F.col(text), Items([tuple(r) for r in rows])))
    return docs.withColumn(out, F.concat(*found))
