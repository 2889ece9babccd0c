"""Operators that take one text at a time, against plain versions of the same rules."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from domlake.llm.byte_pair import bpe_decode, bpe_encode
from domlake.llm.elias_fano import EliasFano
from domlake.llm.language_id import language, learn
from domlake.llm.personal_data import mask, personal_spans, spans, without_personal_data
from domlake.llm.quality_rules import host_rates, measures, reject_hosts
from domlake.llm.token_counts import count_batch, parts, token_count
from domlake.llm.token_store import read_store, write_store

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts: nothing, blanks, repeats, other scripts, endings after apostrophes, one very long text.
TEXTS = [
    None, "", " \n\t ", "a", "a b c a b c\na b c\n\na b c", "it's 'twas they'll ''s d'accord",
    "Straße 12.5 € été\xa0x\x85y\x1cz  end  ", "语言 模型\r\nнет 𝟙𝟚", "<|endoftext|> </s> #&*", "one two three four " * 9000,
]


def quality(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures(docs):
    rows = docs(*TEXTS).select("text", measures(F.col("text")).alias("m")).collect()
    assert [tuple(r.m) for r in rows] == [quality(t) for t in TEXTS]


def test_long_texts_have_no_false_repeats(docs):
    # Made-up text: the hashes of "w226347 b c" and "w1968348 b c" differ in their last 21 bits only.
    n = 1 << 20
    text = "w226347 b c p " + "x " * n + "q w1968348 b c"
    assert docs(text).select(measures(F.col("text"))["n_repeat_words"]).first()[0] == n


def test_hosts_that_mostly_fail_are_rejected(spark):
    rows = [("bad", i % 10 > 0) for i in range(200)] + [("good", i % 10 == 0) for i in range(200)]
    rows += [("new", True), (None, True), ("none", None)]
    pages = spark.createDataFrame(rows, "source string, failed boolean").withColumn("host", F.lit(1))
    found = reject_hosts(pages, "source", "failed").select("source", "host_rejected", "host").distinct().collect()
    assert {r.source for r in found if r.host_rejected} == {"bad"} and len(found) == 5
    assert host_rates(pages.limit(0), "source", "failed").count() == 0


def test_token_counts(docs, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = docs(*TEXTS).select(token_count(F.col("text"), path).alias("n")).collect()
    assert [r.n for r in rows] == [len(model.encode(t or "")) for t in TEXTS]
    assert count_batch([], path).tolist() == []
    assert parts("ab  cd e f", 2) == ["ab  cd", "e f"] and parts("x" * 9, 2) == ["x" * 9]


def test_token_store_keeps_documents_in_order(spark, docs, tokenizers, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    write_store(docs(*TEXTS).orderBy(F.desc("doc_id")).repartition(3), f"{tmp_path}/store", path)
    start = 0
    for row, text in zip(read_store(spark, f"{tmp_path}/store").orderBy("doc_id").collect(), TEXTS, strict=True):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_store(docs().limit(0), f"{tmp_path}/empty", path)
    assert read_store(spark, f"{tmp_path}/empty").count() == 0


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 500])
def test_elias_fano(n):
    values = np.cumsum(np.random.default_rng(n).integers(0, 3000, n))
    coded = EliasFano.encode(values)
    assert coded.values().tolist() == [coded.select(i) for i in range(n)] == values.tolist()


def test_byte_pairs_round_trip(docs, tokenizers):
    import tiktoken

    from domlake.llm.byte_pair import vocabulary

    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    model = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=vocabulary(path).whole, special_tokens={})
    random.seed(1)
    texts = TEXTS + ["".join(random.choices("abst'''  \n\t1é9re.vlm,", k=30)) for _ in range(300)] + ["abcz" * 200, " " * 300]
    rows = docs(*texts).select(bpe_encode(F.col("text"), path).alias("ids")).select("ids", bpe_decode("ids", path).alias("t")).collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [model.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.t) for r in rows] == [(t or "").encode() for t in texts]


def test_languages(docs, spark):
    # Two made-up languages.
    text = lambda words, k: " ".join(random.Random(k).choices(words, k=12))
    known = [("aa", text(["kanu", "toki", "maro"], k)) for k in range(40)] + [("bb", text(["schel", "wrft", "dreng"], k)) for k in range(40)]
    trees = learn(spark.createDataFrame([*known, (None, "x"), ("aa", None)], "lang string, text string"))
    texts = ["toki maro kanu toki", "Dreng, wrft!", "12 # 3", "", None]
    found = [r.x for r in docs(*texts).select(language(F.col("text"), trees).alias("x")).collect()]
    assert [x.lang for x in found] == ["aa", "bb", "und", "und", "und"]
    assert all(0.9 < x.score <= 1 for x in found[:2]) and found[2].score == 0
    assert learn(docs().withColumn("lang", F.lit("aa")).limit(0)) == {}
    assert docs("a").select(language(F.col("text"), {})["lang"]).first()[0] == "und"


def test_personal_data(docs):
    # Made-up people, numbers and passwords.
    text = "é a.b@mail.example.com, 10.0.0.1 999.1.1.1, 4111 1111 1111 1111, +1 (212) 555-0100 ftp://joe:pw@host/ IBAN GB82 WEST 1234 5698 7654 32"
    found = {kind: text[a:b] for kind, a, b in spans(text)}
    assert found == {
        "email": "a.b@mail.example.com", "ip": "10.0.0.1", "card": "4111 1111 1111 1111",
        "phone": "+1 (212) 555-0100", "login": "joe:pw", "iban": "GB82 WEST 1234 5698 7654 32",
    }
    assert mask("call +1 212 555 0100 now", spans("call +1 212 555 0100 now")) == "call [phone] now"
    rows = docs(None, "", text).select(personal_spans(F.col("text")).alias("s"), without_personal_data(F.col("text")).alias("t")).collect()
    assert [len(r.s) for r in rows] == [0, 0, 6] and [r.t for r in rows[:2]] == [None, ""] and "@mail" not in rows[2].t


def test_personal_data_equals_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    random.seed(2)
    for _ in range(5000):
        text = "".join(random.choices("0123456789..--  +@@ab()", k=50))
        want = {(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text)}
        want = {s for s in want if s[0] == "email" or 9 <= sum(map(str.isdigit, text[s[1] : s[2]])) <= 15}
        assert {s for s in spans(text) if s[0] in plain} == want
