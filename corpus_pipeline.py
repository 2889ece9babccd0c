"""From collected documents to token ids for training, in five stages.

Each stage is a function of (spark, docs, tables folder).  All but the last
return the columns of the documents table: doc_id, text, lang, source, n_chars.
"""

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domlake.llm.byte_pair import bpe_encode
from domlake.llm.decontamination import with_leaks
from domlake.llm.language_id import UNKNOWN, judged_by_others, usual_bits
from domlake.llm.near_duplicates import near_duplicates
from domlake.llm.personal_data import without_personal_data
from domlake.operators.joins import join_small, stored_small
from domlake.plans.tables import read_table
from domlake.workspace import run_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(stage):
    """``stage``, with whole texts going to Python 1,000 rows at a time unless the session asks for fewer.

    Batches lie in memory on both sides, for every task of an executor.
    """

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_ROWS)) <= 1000:
            spark.conf.set(BATCH_ROWS, 1000)
        return stage(spark, docs, tables)

    return run_stage


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents written in a language, as learned from those that name theirs.

    Texts without a letter go, and texts that are coded with half as many bits per
    byte again as usual in their language, 128 bits aside, which short texts may
    need.  If no document names its language, all stay.
    """
    judged = judged_by_others(docs)
    if judged is None:
        return docs
    # Stored, so that texts are coded once for what is usual and for the choice.
    folder = f"{run_dir(spark, 'languages')}/judged"
    judged.write.parquet(folder)
    judged = spark.read.parquet(folder).withColumn("found_lang", F.col("found.lang"))
    rows = join_small(judged, usual_bits(judged), "found_lang", "left")
    fits = F.col("usual").isNull() | (F.col("found.bits") <= 1.5 * F.col("usual") + 128 / F.octet_length("text"))
    return rows.where((F.col("found_lang") != UNKNOWN) & fits).select(docs.columns)


@in_small_batches
def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity of 0.8.

    Rows that repeat a doc_id are one document, of which one row stays.  Rows
    without one are told apart by their texts, and give way to copies with one.
    """
    # Numbers made from texts lie above those that documents are given.
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    numbered = docs.withColumn("_number", F.coalesce(F.col("doc_id").cast("long"), made))
    copies = near_duplicates(numbered, doc_id="_number").where("doc_id <> component_id").select(F.col("doc_id").alias("_number"))
    rest = numbered.join(stored_small(copies), "_number", "left_anti")
    # Whole rows are only compared where a number is repeated.
    repeated = stored_small(numbered.groupBy("_number").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_number"))
    once = rest.join(repeated, "_number", "left_anti").select(docs.columns)
    first = rest.join(repeated, "_number", "left_semi").groupBy("_number").agg(F.min(F.struct(*docs.columns)).alias("_row"))
    return once.union(first.select("_row.*"))


@in_small_batches
def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return with_leaks(docs, read_table(spark, tables, "benchmark")).where(F.size("leaks") == 0).drop("leaks")


@in_small_batches
def masked(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with personal data replaced by the name of its kind."""
    return docs.withColumn("text", without_personal_data(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


@in_small_batches
def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of each document, as 32-bit numbers."""
    ids = bpe_encode(F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("personal_data", masked),
    ("tokens", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages on the documents table; each stage's result is stored before the next one reads it."""
    docs, folder = read_table(spark, tables, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
