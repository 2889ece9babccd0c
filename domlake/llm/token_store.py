"""A store of token ids for training: concatenated ids with coded boundaries.

The store is a Parquet table of blocks.  A block holds the ids of consecutive
documents as one array of 16- or 32-bit numbers, the documents' ids, and their
boundaries in the array as an Elias-Fano sequence, so that one document is read
without a table of 64-bit offsets.  Blocks are numbered in document order.
"""

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from domlake.llm.arrays import runs, slices
from domlake.llm.elias_fano import EliasFano
from domlake.llm.pieces import PieceIds, cut

BLOCK_BYTES = 1 << 22
CACHED_WORDS = 1_000_000
# What surely separates words: other white space is left to the tokenizer.
GAPS = np.isin(np.arange(256), [0x20, 0x0A])
BLOCK = pa.schema(
    {
        "part": pa.int32(), "block": pa.int32(), "start": pa.int64(), "docs": pa.list_(pa.int64()), "n_ids": pa.int64(),
        "id_bytes": pa.int32(), "ids": pa.binary(),
        "width": pa.int32(), "low": pa.binary(), "high": pa.binary(), "samples": pa.binary(),
    }
)
DOCUMENT = pa.schema({"part": pa.int32(), "doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()})


class WordEncoder:
    """Ids of texts from those of their white-space separated words, each encoded once.

    Only for tokenizers that drop white space: a text's ids are then those of
    its words in order.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.id_bytes = 2 if self.model.get_vocab_size() <= 1 << 16 else 4
        self.words = PieceIds(self.encode_words, CACHED_WORDS)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has: many words are one text, told apart by offsets."""
        ids, counts = [], []
        groups = [words[i : i + 1000] for i in range(0, len(words), 1000)]
        for found, group in zip(self.model.encode_batch([" ".join(g) for g in groups], add_special_tokens=False), groups):
            starts = np.cumsum([0, *(len(w) + 1 for w in group[:-1])])
            places = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
            ids.append(np.array(found.ids, np.uint32))
            counts.append(np.bincount(np.searchsorted(starts, places, "right") - 1, minlength=len(group)))
        return np.concatenate(ids), np.concatenate(counts)

    def encode(self, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice of texts, ``end_id`` after each text, and where each text ends among them."""
        first, end = runs(data, bounds, GAPS)
        ids, counts = self.words(cut(data[~GAPS[data]], np.concatenate([[0], np.cumsum(end - first)])))
        before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(first, bounds[1:])]
        return np.insert(ids, before, end_id), before + np.arange(1, len(bounds))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _write_blocks(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Blocks of one partition, whose rows are in document order."""
    from pyspark import TaskContext

    words, part, start, block = encoder(path), TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        docs = batch.column(0)
        for data, bounds in slices(batch.column(1), BLOCK_BYTES):
            ids, ends = words.encode(data, bounds, end_id)
            coded = EliasFano.encode(ends)
            row = {
                "part": part, "block": block, "start": start, "docs": docs[: len(ends)].to_pylist(), "n_ids": len(ids),
                "id_bytes": words.id_bytes, "ids": ids.astype(f"<u{words.id_bytes}").tobytes(),
                "width": coded.width, "low": coded.low, "high": coded.high, "samples": coded.samples,
            }
            yield pa.RecordBatch.from_pylist([row], BLOCK)
            docs, start, block = docs[len(ends) :], start + len(ids), block + 1


def _ends(block: dict) -> EliasFano:
    return EliasFano(len(block["docs"]), *(block[k] for k in ("width", "low", "high", "samples")))


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of each block, its ids as 32-bit little-endian numbers."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.slice(row, 1).to_pylist()[0]
            docs = block["docs"]
            ends = _ends(block).values()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}").astype("<u4")
            texts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
            columns = [[block["part"]] * len(docs), docs, starts + block["start"], ends - starts, texts]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, DOCUMENT.types)], schema=DOCUMENT)


def write_store(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 1) -> None:
    """Encode ``docs`` in ascending ``doc_id`` order and write them as a store at ``path``.

    ``tokenizer`` is the path of a tokenizers file whose tokenizer drops white
    space.  ``end_id`` ends each document; a null text is an end alone.  Rows
    with a null id come first, rows with equal ids follow each other.
    """
    ordered = docs.select(F.col(doc_id).cast("long"), text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    ordered.mapInArrow(lambda batches: _write_blocks(batches, tokenizer, end_id), from_arrow_schema(BLOCK)).write.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: doc_id, start (ids before it), n_tokens and its ids as 32-bit numbers.

    Blocks know their start within the partition that wrote them; the starts of
    the partitions are summed over one row for each.
    """
    store = spark.read.parquet(path)
    sizes = store.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    docs = store.mapInArrow(_read_blocks, from_arrow_schema(DOCUMENT))
    return docs.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The token ids (doc_id, ids) of a few documents of a store, each found in its block by two selects."""
    wanted = set(doc_ids)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ends, size = _ends(block), block["id_bytes"]
                for i in (i for i, doc in enumerate(block["docs"]) if doc in wanted):
                    a, b = ends.select(i - 1) if i else 0, ends.select(i)
                    ids = np.frombuffer(block["ids"], f"<u{size}", b - a, a * size).astype("<u4").tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([block["docs"][i]]), pa.array([ids])], ["doc_id", "ids"])

    blocks = spark.read.parquet(path).where(F.arrays_overlap("docs", F.array(*map(F.lit, wanted)).cast("array<long>")))
    return blocks.mapInArrow(find, "doc_id long, ids binary")
