"""Operators that compare documents, pages or messages with each other, on small made-up tables."""

import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from domlake.operators.components import components
from domlake.llm.decontamination import with_leaks
from domlake.llm.language_id import judged_by_others, learn, usual_bits
from domlake.llm.near_duplicates import _rare_keys, _rest, near_duplicates
from domlake.llm.quotation_links import reply_order
from domlake.llm.url_reputation import host_and_path, judge, registered


def words(n, seed):
    return random.Random(seed).choices([f"w{i}" for i in range(900)], k=n)


def edited(text, n, seed):
    text, pick = list(text), random.Random(seed)
    for _ in range(n):
        text[pick.randrange(len(text))] = f"e{pick.randrange(10**6)}"
    return text


def test_near_duplicates_equal_all_pairs(docs):
    bases = [words(80, i) for i in range(6)] + [words(5, 9), words(3, 10)]
    texts = [edited(b, n, 10 * i + n) for i, b in enumerate(bases) for n in (0, 0, 1, 2, 3, 5)]
    texts = [" ".join(t).upper() if i % 3 else "\n".join(t) for i, t in enumerate(texts)] + [None, "", " ", "", "x"]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in group:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = near_duplicates(docs(*texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), g) for s, g in zip(sets, group)]


def test_pages_of_one_template_make_no_pairs(spark):
    # Sets made up for the test: 85 common hashes and 15 of each page's own, a similarity of 0.74; and two that are similar.
    sets = [[*range(85), *range(1000 * i, 1000 * i + 15)] for i in range(1, 61)] + [[*range(90), 91], [*range(89), 92]]
    rows = spark.createDataFrame([(i, x, len(x)) for i, x in enumerate(sets)], "node long, set array<long>, size int")
    keys = _rare_keys(rows, "set", 0.8).select("key", "node", "size", (F.col("size") - F.col("rank")).alias("left"))
    pairs = _rest(keys.withColumn("component", F.col("node")), 80).distinct().collect()
    similar = {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if 100 * len({*a} & {*b}) >= 80 * len({*a, *b})}
    assert (60, 61) in similar and similar <= {tuple(p) for p in pairs} and not [p for p in pairs if p.b < 60]


def test_near_duplicates_of_odd_rows(docs, spark):
    assert near_duplicates(docs().limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "A  b")], "doc_id long, text string")
    assert sorted(near_duplicates(rows).collect(), key=str) == sorted([(None, 1, 1), (1, 1, 1), (1, 1, 1), (2, 1, 1)], key=str)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 51), (51, 51), (None, 3), (51, 50)]
    found = components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 41)} | {(51, 50)}


def test_benchmark_items_are_found_with_edits(docs, spark):
    item = words(40, 1)
    changed = edited(item, 3, 2)
    around = lambda text: " ".join([*words(30, 3), *text, *words(30, 4)])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, " ")], "item_id long, text string")
    texts = [around(item), around(changed), around(words(40, 5)), " ".join(item), "", None]
    rows = with_leaks(docs(*texts).withColumn("leaks", F.lit(1)), items).orderBy("doc_id").collect()
    assert [[(x.item_id, x.edits) for x in r.leaks] for r in rows] == [[(7, 0)], [(7, len([1 for a, b in zip(item, changed) if a != b]))], [], [(7, 0)], [], []]
    assert texts[0][rows[0].leaks[0].start : rows[0].leaks[0].end] == " ".join(item)
    assert with_leaks(docs("a"), items.limit(0)).first().leaks == []


def test_benchmark_items_of_every_length_are_found_at_the_edit_limit(docs, spark):
    items = [(n, " ".join(words(n, n))) for n in range(7, 70)]
    texts = []
    for n, text in items:
        text = text.split()
        # Text made up for the test: the first word and others at even distances are replaced.
        for k in range(15 * n // 100):
            text[k * n // (15 * n // 100)] = f"e{k}"
        texts.append(" ".join([*words(20, 100 + n), *text, *words(20, 200 + n)]))
    rows = with_leaks(docs(*texts), spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    assert [[x.item_id for x in r.leaks] for r in rows] == [[n] for n, _ in items]


def test_url_verdicts(spark):
    urls = [f"http://Bad.net/x/{i}?q" for i in range(60)] + [f"http://good.net/y/{i}" for i in range(60)]
    urls += ["https://a.com/no/1", "https://a.com/ok#/no/", "https://new.net", "a.com/no/", None]
    rows = [(u, "Bad" not in u if u and "/x/" in u or u and "/y/" in u else None) for u in urls]
    pages = spark.createDataFrame(rows, "url string, good boolean").select("url", "good", host_and_path(F.col("url")).alias("u"))
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge(pages.select("url", "good", "u.*"), [("com/", "allow"), ("a.com/no/", "block")]).collect()}
    assert found["http://Bad.net/x/0?q"] == ("bad.net", "/x/0", None, "block")
    assert found["http://good.net/y/0"][3] == "allow"
    assert found["https://a.com/no/1"] == ("a.com", "/no/1", "a.com/no/", "block")
    assert found["https://a.com/ok#/no/"] == ("a.com", "/ok", "com/", "allow")
    assert found["https://new.net"][:3] == ("new.net", "", None)
    assert found["a.com/no/"][:3] == found[None][:3] == ("", "", None)
    assert judge(pages.select("url", "good", "u.*").limit(0), []).count() == 0


def test_registered_domains(spark):
    known = {
        "a.b.example.com": ("example.com", "com"), "x.example.gov.uk:80": ("example.gov.uk", "gov.uk"), "a.example.co.kr.": ("example.co.kr", "co.kr"),
        "co.uk": ("co.uk", "co.uk"), "www.com.de": ("www.com.de", "com.de"), "10.0.0.1:8080": ("10.0.0.1", "[]"), "[::1]:80": ("[::1]", "[]"), "": ("", ""), "localhost": ("localhost", "localhost"),
    }
    rows = spark.createDataFrame([(h,) for h in known], "host string").select("host", registered(F.col("host")).alias("r"))
    assert {r.host: tuple(r.r) for r in rows.collect()} == known


def test_replies_are_ordered_and_lose_their_quotes(spark):
    # A made-up exchange: 3 answers 1 and not 2; 4 answers 3 and carries its quotes along.
    rows = [
        (1, 1, "Shall we meet?\nOn Monday."), (1, 2, "Other news."), (1, 3, "> shall  we meet?\n> On Monday.\nYes."),
        (1, 4, ">> Shall we meet?\n> Yes.\n\nGood."), (2, 1, "> Yes.\nUnrelated."), (None, 1, None), (1, None, "> Yes."), (1, 2, "Other news."),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string").withColumn("depth", F.lit("x"))
    found = [(r.conv_id, r.turn, r.text, r.root, r.parent, r.depth) for r in reply_order(messages).collect()]
    assert found == [
        (None, 1, None, 1, None, 0), (1, None, "", None, None, 0),
        (1, 1, "Shall we meet?\nOn Monday.", 1, None, 0), (1, 3, "Yes.", 1, 1, 1), (1, 4, "Good.", 1, 3, 2),
        (1, 2, "Other news.", 2, None, 0), (1, 2, "Other news.", 2, None, 0), (2, 1, "Unrelated.", 1, None, 0),
    ]
    assert reply_order(messages.limit(0)).count() == 0


def test_replies_answer_the_quoted_message_though_greetings_repeat(spark):
    # A made-up exchange in which one person greets and signs each message alike.
    mail = lambda *lines: ["Hi all,", *lines, "Regards,", "Bob"]
    quote = lambda lines: [f"> {line}" for line in lines]
    texts = {
        1: mail("The roof leaks."), 2: ["Thanks."], 3: mail("The lift is stuck."), 4: [*quote(mail("The lift is stuck.")), "I will call."],
        5: [*quote(mail("The roof leaks.")), "Again?"], 6: [*quote(["Hi all,", "The roof leaks.", "Regards,"]), "Since May."],
        7: ["> Hi all,", "Hello.", "> The roof leaks.", "Badly.", "> Regards,", "> Bob", "Bye."], 8: ["Thanks."], 9: ["> Thanks.", "Welcome."],
        3000: ["> Hi all, the lift", "> is stuck. Regards, Bob", "Still."], 3001: ["> Thanks.", "Sure."],
    }
    rows = [(1, turn, "\n".join(lines)) for turn, lines in texts.items()]
    found = reply_order(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert {r.turn: r.parent for r in found} == {1: None, 2: None, 3: None, 4: 3, 5: 1, 6: 1, 7: 1, 8: None, 9: 8, 3000: 3, 3001: 8}


def test_pipeline_stages_take_effect(spark, tmp_path):
    # Made-up documents: two copies, a benchmark passage, an address, and one without a letter.
    text = [" ".join(words(60, i)) for i in range(4)]
    rows = [(1, text[0]), (2, text[0]), (3, text[1]), (4, text[2] + " a@b.example.com"), (5, "12 34"), (6, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, text[1][40:200])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append({r.doc_id: r.text for r in docs.collect()})
    assert [sorted(x) for x in seen] == [[1, 2, 3, 4], [1, 3, 4], [1, 4], [1, 4]]
    assert re.search(r"\[email\]$", seen[-1][4])
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 4}


def test_repeated_rows_are_one_document(spark):
    # Made-up documents, one loaded twice, others without a number.
    text = [" ".join(words(60, i)) for i in range(3)]
    rows = [(1, text[0]), (1, text[0]), (None, text[0]), (None, text[1]), (None, text[1]), (2, text[2]), (3, None), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.one_of_each(spark, docs, "")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, text[0]), (None, text[1]), (2, text[2]), (3, None), (None, None)], key=str)


def test_language_stage_keeps_what_it_cannot_judge(docs, spark):
    # Two made-up languages, and bytes that follow the habits of neither.
    text = lambda letters, k: " ".join("".join(random.Random(k * 99 + i).choices(letters, k=4)) for i in range(60))
    texts = [text("kanutoi", k) for k in range(30)] + [text("schlwrft", k) for k in range(30)]
    named = docs(*texts, "жщюя " * 90, "12 3", None).withColumn("lang", F.when(F.col("doc_id") < 60, F.floor(F.col("doc_id") / 30).cast("string")))
    judged = judged_by_others(named)
    usual = {r.found_lang: r.usual for r in usual_bits(judged).collect()}
    found = {r.doc_id: r.found for r in judged.collect()}
    assert all(found[i].bits < 1.2 * usual[found[i].lang] for i in range(60)) and found[61].bits is None
    assert found[60].bits > 1.5 * max(usual.values())
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, named, "").collect()} == set(range(60))
    assert corpus_pipeline.known_language(spark, named.drop("lang").withColumn("lang", F.lit(None).cast("string")), "").count() == 63


def test_languages_are_learned_from_all_texts(spark):
    texts = spark.range(900).selectExpr("'aa' lang", "concat('kanu ', id) text")
    tree = learn(texts)["aa"]
    assert tree.orders[0][1].sum() == texts.selectExpr("sum(octet_length(text))").first()[0]
