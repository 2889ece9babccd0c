"""The operators of this package on a folder of Parquet tables.

Each job takes ``(spark, tables)``, runs over the whole table and returns one
row per document or page.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domlake.llm.byte_pair import bpe_decode, bpe_encode
from domlake.llm.collocations import collocations
from domlake.llm.decontamination import with_leaks
from domlake.llm.hard_negatives import hard_negatives, whole_parts
from domlake.llm.language_id import language, learn
from domlake.llm.near_duplicates import near_duplicates
from domlake.llm.personal_data import digest, personal_spans
from domlake.llm.quality_rules import measures, reject_hosts
from domlake.llm.sharding import write_shards
from domlake.llm.token_counts import token_count
from domlake.llm.token_store import read_store, write_store
from domlake.llm.url_reputation import host_and_path, judge
from domlake.plans.tables import read_table
from domlake.workspace import checkpoint, run_dir

# Sites and languages that are decided by hand.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Rule counts of every document, and whether it and its source pass.

    A document fails with fewer than 50 words, or if more than half of its
    words lie in repeated 3-word windows.  Sources whose documents mostly fail
    are dropped whole.
    """
    docs = read_table(spark, tables, "documents")
    counted = docs.select("doc_id", "source", measures(F.col("text")).alias("m")).select("doc_id", "source", "m.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = reject_hosts(checkpoint(counted.withColumn("base_failed", failed)), "source", "base_failed")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept"),
    )


def document_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = read_table(spark, tables, "documents")
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model", tokenizers)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_token_store(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's token ids to a store in document order, and read back where each lies.

    ids_crc32 is the checksum of a document's ids as 32-bit numbers.
    """
    path = run_dir(spark, "token-store")
    write_store(read_table(spark, tables, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers))
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a language.

    held_out marks the other fifth, chosen by a checksum of the document's id.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables, "documents")
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), learn(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where personal data lies in every document, with counts and a checksum for the four basic kinds."""
    kinds = ("email", "ip", "card", "phone")
    found = read_table(spark, tables, "documents").select("doc_id", personal_spans(F.col("text")).alias("s"))
    count = lambda kind: F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, kinds), F.sha2(digest(F.col("s"), kinds), 256).alias("base_sha256"), digest(F.col("s")).alias("spans"))


def document_byte_pairs(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes decoded from them, as checksums."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    ids = read_table(spark, tables, "documents").select("doc_id", bpe_encode(F.col("text"), ranks).alias("ids"))
    decoded = ids.withColumn("text", bpe_decode(F.col("ids"), ranks))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates of every document, by 4-word shingles; the first of each group is kept."""
    found = near_duplicates(read_table(spark, tables, "documents"), width=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document: where it lies and how many of its words were edited."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, tables, "benchmark")).select("doc_id", F.inline("leaks"))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether every page's url is allowed: by the longest rule that fits, else by its host's reputation.

    A page is labelled if the document made from it is; its path ends in the
    document's number.
    """
    number = F.regexp_extract("path", r"/([0-9]{1,18})(?:\.[a-z]+)?/?$", 1)
    pages = read_table(spark, tables, "pages").select("page_id", host_and_path(F.col("url")).alias("u")).select("page_id", "u.*")
    pages = pages.withColumn("doc_id", F.when(number != "", number).cast("long"))
    labels = read_table(spark, tables, "labels").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    return judge(pages.join(labels, "doc_id", "left"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to eight shards of nearly equal bytes, and read back where each lies."""
    path = run_dir(spark, "shards")
    write_shards(read_table(spark, tables, "documents"), path)
    return spark.read.parquet(path).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together, among those found 100 times."""
    return collocations(read_table(spark, tables, "documents"))


def embedding_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Every seventh row has its label moved on by one, so that labels also differ between close vectors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), whole_parts(F.col("embedding")).alias("vector"))
    return hard_negatives(rows, F.col("id") % 100 == 0)
