"""Phrases whose words belong together, by counts kept in weighted automata.

The words from a position on, up to the end of the piece of text or five of
them, are a sequence.  A phrase occurs as often as sequences begin with it, so one
sequence per word carries the counts of all phrases.  Every slice of the texts
becomes an automaton of its sorted sequences, cut at given sequences into
ranges.  Automata of a range are united, which sums their weights and drops what
is rare.  Only phrases that begin a cut can lie in two ranges; their parts are
summed at the end.

A phrase is as rare as its rarest word.  Words are counted first, and sequences end
before a rare one.  Which words are frequent is known from a table of bits of a
fixed size; a rare word that it lets pass costs time, not correctness.  The most
common words are known to all tasks, which then exchange their numbers only.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domlake.llm.arrays import LOWER, slices, words
from domlake.llm.count_transducer import CountTransducer, pack, ranked, unpack
from domlake.workspace import checkpoint

LONGEST = 5
# Words that a task holds at once.
HELD_WORDS = 1_000_000
PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
BREAKS = PIECE_ENDS | np.isin(np.arange(256), [0x20, 0x09])
MARK_BITS = 26
RANGE_WORDS = 2_000_000
SAMPLED_DOCS, SAMPLE_STEP = 50, 200
COMMON_WORDS = 1 << 17
SHARD = "range int, common binary, other binary, sizes binary, arcs binary"


class Slice:
    """The words of a slice of texts: languages, exact words, hashes, and the piece in which each lies."""

    def __init__(self, langs: pa.Array, data: np.ndarray, bounds: np.ndarray):
        self.hashes, first, end, text = words(data, bounds, BREAKS)
        offsets = np.concatenate([[0], np.cumsum(end - first)])
        found = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[~BREAKS[data]]])])
        encoded = langs.dictionary_encode()
        self.langs, self.lang = encoded.dictionary, encoded.indices.to_numpy()[text]
        encoded = found.dictionary_encode()
        self.words, self.word = encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()
        self.piece = np.cumsum(PIECE_ENDS[data])[first] + text

    def counts(self) -> pa.Table:
        """How often each word occurs in each language, and all words (a null word)."""
        keys, at, n = np.unique(self.lang.astype(np.int64) * len(self.words) + self.word, return_index=True, return_counts=True)
        total = np.bincount(self.lang, minlength=len(self.langs))
        lang = np.concatenate([keys // max(1, len(self.words)), np.arange(len(total))])
        word = pa.concat_arrays([self.words.take(pa.array(keys % max(1, len(self.words)))), pa.nulls(len(total), pa.string())])
        mark = np.concatenate([self.hashes[at] >> np.uint64(64 - MARK_BITS), np.zeros(len(total), np.uint64)]).astype(np.int64)
        return pa.table([self.langs.take(pa.array(lang)), word, pa.array(mark), pa.array(np.concatenate([n, total]))], ["lang", "word", "mark", "n"])

    def sequences(self, frequent: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Languages and words, and for each frequent word its language and the words from it on, as 1 + places, then 0."""
        mark = self.hashes >> np.uint64(64 - MARK_BITS)
        stay = (frequent[mark >> np.uint64(6)] >> (mark & np.uint64(63)) & np.uint64(1)).astype(bool)
        piece = (self.piece + np.cumsum(~stay))[stay]
        used, word = np.unique(self.word[stay], return_inverse=True)
        names = pa.concat_arrays([self.langs, self.words.take(pa.array(used))])
        found = np.zeros((len(word), LONGEST + 1), np.int32)
        found[:, 0] = self.lang[stay] + 1
        for k in range(min(LONGEST, len(word))):
            same = piece[: len(word) - k] == piece[k:]
            found[: len(word) - k, k + 1][same] = word[k:][same] + len(self.langs) + 1
        return names, found


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Slice]:
    for batch in batches:
        at = 0
        for data, bounds in slices(batch.column(1)):
            yield Slice(batch.column(0).slice(at, len(bounds) - 1), data, bounds)
            at += len(bounds) - 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, summed over slices as long as the words fit in a small table."""
    held = []
    for part in _slices(batches):
        held.append(part.counts())
        if sum(map(len, held)) >= HELD_WORDS:
            held = [_summed(held)]
            if len(held[0]) >= HELD_WORDS // 2:
                yield from held.pop().to_batches()
    if held:
        yield from _summed(held).to_batches()


def _summed(counts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(counts).group_by(["lang", "word", "mark"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["lang", "word", "mark", "n"])


def _sorted(parts: list[tuple[pa.Array, np.ndarray]]) -> tuple[pa.Array, np.ndarray]:
    """The sequences of several slices in order, with the places of their words among all, sorted."""
    names, place = ranked(pa.concat_arrays([n for n, _ in parts]))
    place, at = np.concatenate([[0], place + 1]).astype(np.int32), 0
    for words_of, found in parts:
        found += np.where(found > 0, np.int32(at), np.int32(0))
        at += len(words_of)
    found = place[np.concatenate([f for _, f in parts])]
    # Two places make one key.
    pairs = found[:, ::2].astype(np.int64) << 32 | found[:, 1::2]
    return names, found[np.lexsort(pairs.T[::-1])]


def _runs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sorted sequences of about ``HELD_WORDS`` words each."""
    held = []
    for part in _slices(batches):
        held.append(part.sequences(frequent))
        if sum(len(found) for _, found in held) >= HELD_WORDS:
            yield _sorted(held)
            held = []
    if held:
        yield _sorted(held)


def _sequence(names: pa.Array, codes: np.ndarray) -> tuple[bytes, ...]:
    return tuple(names[int(c) - 1].as_py().encode() for c in codes if c)


def _sample(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for names, found in _runs(batches, frequent):
        rows = [[w.decode() for w in _sequence(names, codes)] for codes in found[SAMPLE_STEP // 2 :: SAMPLE_STEP]]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.string()))], ["sequence"])


def _shards(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, cuts: list[tuple[bytes, ...]], common: pa.Array) -> Iterator[pa.RecordBatch]:
    """The automata of each run of sequences, one for each range between ``cuts``."""
    for names, found in _runs(batches, frequent):
        known = pc.index_in(names, common).fill_null(-1).to_numpy()
        edges = [0]
        for cut in cuts:
            edges.append(bisect_left(range(len(found)), cut, lo=edges[-1], key=lambda i: _sequence(names, found[i])))
        for number, (a, b) in enumerate(zip(edges, [*edges[1:], len(found)])):
            if a < b:
                row = pack(CountTransducer.build(pa.array(np.arange(len(names))), found[a:b]), names, known)
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *(pa.array([x]) for x in row.values())], ["range", *row])


def _unite(rows: pa.Table, cuts: list[tuple[bytes, ...]], common: pa.Array, least: int) -> pa.Table:
    """The phrases of a range, with counts; parts of phrases that go on in the next range are kept however rare."""
    number = rows["range"][0].as_py()
    ends = [tuple(w.decode() for w in cut) for cut in cuts[max(0, number - 1) : number + 1]]
    whole = CountTransducer.union([unpack(row, common) for row in rows.to_pylist()], least, tuple(ends))
    lang, tables = whole.words.take(pa.array(whole.levels[0].word)), []
    for size, (level, phrases) in enumerate(zip(whole.levels[1:], whole.sequences()[1:]), 1):
        lang = lang.take(pa.array(level.parent))
        tables.append(pa.table({"lang": lang, "phrase": phrases, "size": np.full(len(lang), size, np.int32), "n": level.count}))
    return pa.concat_tables(tables)


def _bits(marks: DataFrame) -> np.ndarray:
    """A table of ``2 ** MARK_BITS`` bits in which the column mark is set."""
    bit = F.expr("shiftleft(1L, cast(mark & 63 AS int))")
    found = marks.groupBy(F.shiftright("mark", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << MARK_BITS - 6, np.uint64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def phrase_counts(docs: DataFrame, least: int = 100, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words with their counts (lang, phrase, size, n), and all words per language (lang, n).

    Phrases with fewer than ``least`` occurrences are left out.  Occurrences may
    overlap but not cross one of ``.,;:!?`` or a line end.  ASCII letters are
    lower-cased.  A null language is ``und``, a null text has no words.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, mark long, n long")
    counted = counted.groupBy("lang", "word").agg(F.min("mark").alias("mark"), F.sum("n").alias("n"))
    counted = checkpoint(counted.where(F.col("word").isNull() | (F.col("n") >= least)))
    totals = counted.where("word IS NULL AND n > 0").select("lang", "n")
    found = counted.where("word IS NOT NULL")
    frequent = _bits(found)
    common = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(COMMON_WORDS)
    common = common.toArrow()["word"].combine_chunks().sort()

    ranges = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS
    cuts = []
    if ranges > 1:
        share = min(1.0, SAMPLED_DOCS * ranges / docs.count())
        sample = texts.sample(share, seed=0).mapInArrow(lambda batches: _sample(batches, frequent), "sequence array<string>")
        found = sorted(tuple(w.encode() for w in row) for row in sample.toArrow()["sequence"].to_pylist())
        cuts = sorted({found[len(found) * i // ranges] for i in range(1, ranges)}) if found else []

    shards = texts.mapInArrow(lambda batches: _shards(batches, frequent, cuts, common), SHARD)
    parts = shards.groupBy("range").applyInArrow(lambda rows: _unite(rows, cuts, common, least), "lang string, phrase string, size int, n long")
    phrases = parts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return checkpoint(phrases), totals


def collocations(docs: DataFrame, least: int = 100, best: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``best`` phrases of each language by how much more often their parts meet than by chance.

    A phrase of two to five words with ``a`` occurrences can be cut into a first
    part that occurs ``l`` times and a rest that occurs ``r`` times.  Its score is
    the least ``floor(1000 * a * n / (l * r))`` of all cuts, where ``n`` counts the
    language's words; the earliest such cut gives l and r.  Phrases that only
    occur inside one longer phrase are left out.  Ties go to more occurrences,
    then to the phrase that sorts first.
    """
    phrases, totals = phrase_counts(docs, least, lang, text)
    split = F.split("phrase", " ")
    words_of = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), split.alias("w"))
    cut = words_of.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.withColumn("first", F.array_join(F.slice("w", F.lit(1), F.col("k")), " "))
    cut = cut.withColumn("rest", F.array_join(F.slice("w", F.col("k") + 1, F.col("size")), " ")).drop("w")
    part = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cut = checkpoint(cut.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]))

    # A phrase that always occurs inside a longer one does so inside one with a single word more.
    inner = [cut.where(f"{at} AND {n} = a").select("lang", F.col(name).alias("phrase")) for name, n, at in (("first", "l", "k = size - 1"), ("rest", "r", "k = 1"))]
    score = F.expr("cast(1000 * a AS decimal(19,0)) * cast(n AS decimal(19,0)) div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)))")
    scored = cut.join(F.broadcast(totals), "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("x"))
    lowest = lowest.join(inner[0].union(inner[1]).distinct(), ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "n", "x.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranks = lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranks.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
