"""Mart loads: append doubles, replace_day does not, other days are kept, rows stay sorted."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from domlake.plans.current import latest_columns, latest_rows, merge_current
from domlake.schema import MART_SCHEMA
from domlake.sources.mart import TOP_BUILDINGS_SQL, load_mart, query_mart, read_mart

D1, D2 = dt.date(2026, 11, 30), dt.date(2026, 12, 8)


def rows(day, ids, square=100.0):
    # Made-up mart rows: only the id, area, address and day are set.
    return [(i, None, None, None, square + i, None, None, None, f"addr {i}", None, None, None, day) for i in ids]


def test_append_twice_doubles_and_replace_day_does_not(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/mart"
    old = spark.createDataFrame(rows(D1, [1, 2]), MART_SCHEMA)
    new = spark.createDataFrame(rows(D2, [5, 3, 4]), MART_SCHEMA)
    load_mart(old, path)
    load_mart(new, path)
    load_mart(new, path)
    assert read_mart(spark, path).where(F.col("run_date") == D2).count() == 6
    load_mart(new, path, "replace_day")
    load_mart(new, path, "replace_day")
    m = read_mart(spark, path)
    assert m.where(F.col("run_date") == D2).count() == 3
    assert m.where(F.col("run_date") == D1).count() == 2
    assert m.schema == MART_SCHEMA


def test_files_are_sorted_by_house_id(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/mart"
    load_mart(spark.createDataFrame(rows(D2, [9, 3, 7, 1, 5, 2]), MART_SCHEMA).repartition(3), path)
    per_file = spark.read.parquet(path).withColumn("f", F.input_file_name()).groupBy("f").agg(F.collect_list("house_id").alias("ids"))
    for r in per_file.collect():
        assert r.ids == sorted(r.ids)


def test_default_query_text(spark):
    df = spark.createDataFrame(rows(D1, [1, 2, 3]) + [(9, None, None, None, float("nan"), None, None, None, "nan", None, None, None, D1)], MART_SCHEMA)
    got = [r.address for r in query_mart(df, TOP_BUILDINGS_SQL, "some_name").collect()]
    assert got == ["addr 3", "addr 2", "addr 1"]


def test_merge_updates_inserts_and_keeps(spark):
    schema = MART_SCHEMA
    target_rows = rows(D1, [1, 2]) + [(3, None, None, None, 1.0, None, None, None, "x", None, None, None, D1),
                                      (3, None, None, None, 2.0, None, None, None, "y", None, None, None, D1)]
    target, conflicts = latest_rows(spark.createDataFrame(target_rows, schema), "run_date")
    assert [r.house_id for r in conflicts.collect()] == [3]
    source_rows = [(2, None, None, None, 7.0, None, None, None, "new", None, None, None, D2)] * 2 + rows(D2, [4])
    source, _ = latest_rows(spark.createDataFrame(source_rows, schema), "run_date")
    merged = {r.house_id: (r.square, r.as_of_date) for r in merge_current(target, source).collect()}
    assert merged == {1: (101.0, D1), 2: (7.0, D2), 4: (104.0, D2)}
    again = {r.house_id: (r.square, r.as_of_date) for r in merge_current(merge_current(target, source), source).collect()}
    assert again == merged


def test_backfill_twice_gives_the_same_mart(spark):
    from compare import data_dir
    from compare import rows_of
    from domlake.plans import daily
    from domlake.plans.tables import live_cleaned, mart

    folder = data_dir("sf0.001")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    load_mart(mart(spark, folder), f"{path}/mart")
    cleaned = live_cleaned(spark, folder)
    daily.backfill(cleaned, f"{path}/mart", f"{path}/rejects")
    once = rows_of(read_mart(spark, f"{path}/mart").collect())
    daily.backfill(cleaned, f"{path}/mart", f"{path}/rejects")
    assert rows_of(read_mart(spark, f"{path}/mart").collect()) == once
    days = {r.snapshot_date for r in cleaned.select("snapshot_date").distinct().collect()}
    kept = mart(spark, folder).where(~F.col("run_date").isin(list(days))).count()
    assert read_mart(spark, f"{path}/mart").where(~F.col("run_date").isin(list(days))).count() == kept


def test_some_columns_of_the_latest_rows(spark):
    # Made-up rows: house 1 differs in a column that is not asked for, house 2 only in the sign of a zero.
    blank = dict.fromkeys(MART_SCHEMA.fieldNames()) | {"run_date": D2, "address": "a"}
    rows = [blank | x for x in ({"house_id": 1, "description": "x"}, {"house_id": 1}, {"house_id": 2, "square": 0.0}, {"house_id": 2, "square": -0.0})]
    found = latest_columns(spark.createDataFrame([tuple(r.values()) for r in rows], MART_SCHEMA), "run_date", ["address"])
    assert [tuple(r) for r in found.collect()] == [(2, "a")]
