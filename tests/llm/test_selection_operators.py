"""Shards, phrases and hard negatives against plain versions, on small made-up tables."""

import random
import re
import zlib
from collections import Counter, defaultdict
from math import floor

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from domlake.llm import collocations, hard_negatives, jobs, sharding
from domlake.llm.count_transducer import CountTransducer, ranked


def texts_of(n, seed):
    pick = random.Random(seed)
    return [pick.choice(["copy " * 9, "é" * pick.randrange(40), "x" * pick.randrange(400)]) for _ in range(n)]


def test_shards_hold_equal_bytes_and_each_document_once(docs):
    texts = ["hot text"] * 400 + texts_of(600, 1) + [None, "", "y" * 3000]
    rows = sharding.sharded(docs(*texts), shards=4).collect()
    assert sorted((r.doc_id, r.text, r.source) for r in rows) == [(i, t, "src") for i, t in enumerate(texts)]
    assert all(r["size"] == len((r.text or "").encode()) + 1 for r in rows)
    total, longest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for shard in range(4):
        mine = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - total / 4) <= longest + total / 1000


def test_splitters_stand_where_the_exact_sums_say(spark):
    pick = random.Random(3)
    keys = [pick.getrandbits(62) for _ in range(300)] + [7 << 40 | i for i in range(500)] + [5] * 50
    sizes = spark.createDataFrame([(k, pick.randrange(1, 90)) for k in keys], "key long, size long")
    rows = sizes.collect()
    targets = [sum(r["size"] for r in rows) * i // 6 for i in range(1, 6)]
    for target, cut in zip(targets, sharding.splitters(sizes, targets, 0)):
        below = sum(r["size"] for r in rows if r.key < cut)
        assert abs(below - target) <= max(90, 50 * 90 * (abs(cut - 5) <= 1))


def test_no_documents_make_no_shards(docs):
    assert sharding.sharded(docs().limit(0)).count() == 0


def test_united_automata_count_as_one(spark):
    pick = random.Random(5)
    parts, counts = [], Counter()
    for _ in range(4):
        rows = [[pick.choice("abcd") for _ in range(pick.randrange(1, 4))] for _ in range(60)]
        names, place = ranked(pa.array([w for row in rows for w in row]))
        codes, at = np.zeros((60, 3), int), 0
        for i, row in enumerate(rows):
            codes[i, : len(row)] = place[at : at + len(row)] + 1
            at += len(row)
            counts.update(tuple(row[:k]) for k in range(1, len(row) + 1))
        parts.append(CountTransducer.build(names, codes[np.lexsort(codes.T[::-1])]))
    whole = CountTransducer.union(parts, 9, (("a", "b", "zz"),))
    found, paths = {}, [()]
    for level in whole.levels:
        paths = [(*paths[p if len(paths) > 1 or level is not whole.levels[0] else 0], whole.words[int(w)].as_py()) for p, w in zip(level.parent, level.word)]
        found.update(zip(paths, level.count.tolist()))
    assert found == {k: n for k, n in counts.items() if n >= 9 or len(k) == 1 or k == ("a", "b")}


def plain_collocations(rows, least, best):
    counts, totals, found = Counter(), Counter(), defaultdict(list)
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(len(words), i + 5) + 1))
    phrases = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    for (lang, p), a in phrases.items():
        score, k = min((1000 * a * totals[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
        inside = (q for (other, q), b in phrases.items() if other == lang and len(q) > len(p) and b >= a)
        if not any(q[i : i + len(p)] == p for q in inside for i in range(len(q))):
            found[lang].append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return sorted((lang, i, p.decode(), -a, l, r, totals[lang], -score) for lang, x in found.items() for i, (score, a, p, l, r) in enumerate(sorted(x)[:best], 1))


@pytest.mark.parametrize("range_words", [10**6, 400])
def test_phrases_equal_a_plain_count(spark, monkeypatch, range_words):
    monkeypatch.setattr(collocations, "RANGE_WORDS", range_words)
    monkeypatch.setattr(collocations, "SAMPLE_STEP", 7)
    pick = random.Random(1)
    word = lambda: pick.choice(["a", "B", "cé", "d", "e e e", "x y z", "rare%d" % pick.randrange(999)]) + pick.choice([" "] * 12 + ["\t", ". ", "\n", ", ", "  "])
    rows = [(pick.choice(["en", "de", None, "und"]), "".join(word() for _ in range(pick.randrange(200)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("fr", " . "), ("fr", "a")]
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(3), least=20, best=30)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 20, 30)


def test_no_texts_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def plain_negatives(rows, is_anchor):
    dot, found = lambda a, b: sum(x * y for x, y in zip(a, b)), []
    for anchor, label, vector in rows:
        if is_anchor(anchor):
            scored = sorted((-dot(vector, v), i, other) for i, other, v in rows if i != anchor)
            for p, positive, _ in [x for x in scored if x[2] == label][:5]:
                near = [x for x in scored if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p][:5]
                found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near, 1)]
    return sorted(found)


def test_hard_negatives_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    pick = random.Random(2)
    centres = [[pick.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = [(i, pick.randrange(3), [round(40 * (c + pick.gauss(0, 0.2))) for c in pick.choice(centres)]) for i in range(400)]
    rows += [(400 + i, i % 2, rows[0][2]) for i in range(60)] + [(500, 1, [0] * 20)]
    table = spark.createDataFrame([*rows, (None, 1, [1]), (600, None, [1]), (700, 1, None)], "id long, label int, vector array<long>")
    found = hard_negatives.hard_negatives(table, F.col("id") % 20 == 0).collect()
    assert found and sorted(map(tuple, found)) == plain_negatives(rows, lambda i: i % 20 == 0)


def test_vectors_with_gaps_have_no_whole_parts(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([],)], "v array<float>")
    assert [r.v for r in rows.select(hard_negatives.whole_parts(F.col("v")).alias("v")).collect()] == [[128, -1], None, None, None, None, []]


def test_hard_negatives_of_no_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], "id long, label int, vector array<long>"), F.lit(True)).count() == 0


@pytest.fixture
def tables(spark, tmp_path):
    """Small made-up tables of documents and embeddings."""
    pick = random.Random(8)
    documents = [(i, text, "en") for i, text in enumerate([None, "", *texts_of(40, 8)])]
    spark.createDataFrame(documents, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    vectors = [(i, [pick.gauss(0, 0.1) + (k == i % 5) for k in range(8)], i % 3) for i in range(300)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def test_shards_of_the_documents_table(spark, tables):
    rows = jobs.document_shards(spark, tables).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert {r.doc_id: (r["size"], r.text_crc32, r.law, r.grown_shard) for r in rows} == {i: (len(t) + 1, zlib.crc32(t), "bytes", None) for i, t in texts.items()}


def test_negatives_of_the_embeddings_table(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    plain = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [floor(256 * x) for x in r.embedding]) for r in rows]
    found = jobs.embedding_negatives(spark, tables).collect()
    assert found and sorted(map(tuple, found)) == plain_negatives(plain, lambda i: i % 100 == 0)
