"""Language identification by prediction by partial matching.

For every language a tree of byte contexts holds how often each byte followed
each context of up to ``ORDER`` bytes.  A text is coded under each language's
frozen counts: a byte that its longest context has not seen costs an escape to
the next shorter one.  The language with the shortest code wins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from domlake.llm.arrays import slices

ORDER = 3
UNKNOWN = "und"
# Bytes as the model sees them: lower-case letters and bytes above ASCII as they are, the rest as a space.
_SEEN = np.array([c if c > 127 or chr(c).isalpha() else 32 for c in range(256)], np.uint8)
_SEEN[65:91] += 32


def _grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it as one number; before a text lie spaces."""
    seen = _SEEN[data].astype(np.uint32)
    grams = seen.copy()
    starts = np.repeat(bounds[:-1], np.diff(bounds))
    into = np.arange(len(data)) - starts
    for back in range(1, ORDER + 1):
        previous = np.full(len(data), 32, np.uint32)
        previous[back:] = seen[:-back]
        previous[into < back] = 32
        grams |= previous << np.uint32(8 * back)
    return grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch.column(0).unique():
            texts = batch.filter(pa.compute.equal(batch.column(0), lang)).column(1)
            for data, bounds in slices(texts):
                grams, n = np.unique(_grams(data, bounds), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])


class ContextTree:
    """Frozen counts of one language, for contexts of every length."""

    def __init__(self, grams: np.ndarray, n: np.ndarray):
        self.orders = []
        for order in range(ORDER + 1):
            keys, at = np.unique(grams & (1 << 8 * (order + 1)) - 1, return_inverse=True)
            counts = np.bincount(at, n)
            contexts, at = np.unique(keys >> 8, return_inverse=True)
            self.orders.append((keys, counts, contexts, np.bincount(at, counts), np.bincount(at)))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each gram after the bytes before it."""
        cost = np.full(len(grams), 8.0)
        for order, (keys, counts, contexts, total, distinct) in enumerate(self.orders):
            wanted = grams & (1 << 8 * (order + 1)) - 1
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            seen = keys[at] == wanted
            of = np.minimum(np.searchsorted(contexts, wanted >> 8), len(contexts) - 1)
            room = total[of] + distinct[of]
            escape = np.where(contexts[of] == wanted >> 8, np.log2(room / distinct[of]), 0)
            cost = np.where(seen, np.log2(room / counts[at]), cost + escape)
        return cost


def learn(labelled: DataFrame, lang: str = "lang", text: str = "text") -> dict[str, ContextTree]:
    """A context tree for each value of ``lang``, from all its texts.

    The counts are summed on the cluster and gathered on the driver.  There is one for
    each different run of ``ORDER`` + 1 bytes, so their number follows the alphabets
    and hardly the number of texts.  Rows without a text or a language are left out.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    langs, grams, n = (table[c].to_numpy() for c in ("lang", "gram", "n"))
    places = {x: langs == x for x in sorted(set(langs))}
    return {x: ContextTree(grams[at], n[at]) for x, at in places.items()}


def judged_by_others(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame | None:
    """``docs`` with ``found``, the ``language`` of each text by what other texts taught; None if none names its language.

    A text that took part in learning would always look usual.  So the texts are
    halved by their hashes, and each half is judged by the trees of the other.  A
    language that only one half has is known to both.
    """
    half = F.pmod(F.xxhash64(text), F.lit(2))
    first, second = (learn(docs.where(half == i), lang, text) for i in (0, 1))
    if not first and not second:
        return None
    judges = [dict(sorted((first | second).items())), dict(sorted((second | first).items()))]
    parts = [docs.where(half == i).withColumn("found", language(F.col(text), trees)) for i, trees in enumerate(judges)]
    return parts[0].union(parts[1])


def usual_bits(judged: DataFrame, lang: str = "lang") -> DataFrame:
    """Per language found, the bits per byte (``usual``) that 99 of 100 of all texts that name a language stay below."""
    named = judged.where(F.col(lang).isNotNull() & F.col("found.bits").isNotNull())
    return named.groupBy(F.col("found.lang").alias("found_lang")).agg(F.percentile_approx("found.bits", 0.99).alias("usual"))


def predict_batch(texts: pa.Array, trees: dict[str, ContextTree]) -> pa.Array:
    best, scores, lengths = [], [], []
    for data, bounds in slices(texts):
        grams, at = np.unique(_grams(data, bounds), return_inverse=True)
        bits = np.empty((len(trees), len(bounds) - 1))
        for row, tree in enumerate(trees.values()):
            sums = np.concatenate([[0], np.cumsum(tree.bits(grams.astype(np.int64))[at])])
            bits[row] = np.diff(sums[bounds])
        best.append(bits.argmin(0))
        lengths.append(bits.min(0) / np.maximum(np.diff(bounds), 1))
        scores.append(1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0))
    names = pa.array(list(trees), pa.string())
    best = pa.array(np.concatenate(best) if best else [], pa.int64())
    numbers = [pa.array(np.concatenate(x) if x else [], pa.float64()) for x in (scores, lengths)]
    return pa.StructArray.from_arrays([names.take(best), *numbers], ["lang", "score", "bits"])


def language(text: Column, trees: dict[str, ContextTree]) -> Column:
    """The language of a whole text, its share (0 to 1) of all languages' probability, and its code length in bits per byte.

    A text that is null or has no letter, or any text if nothing was learned,
    is ``und`` with a score of 0 and no length.  Ties go to the language that sorts first.
    """
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits"))
    if not trees:
        return none

    @arrow_udf("struct<lang: string, score: double, bits: double>")
    def predict(texts: pa.Array) -> pa.Array:
        from domlake.llm.language_id import predict_batch

        return predict_batch(texts, trees)

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(none)
