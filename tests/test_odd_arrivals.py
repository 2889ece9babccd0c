"""Archives and loads that are odd but must not lose rows; all content is made up for the tests."""

import io
import os
import tempfile
import zipfile
from datetime import date, datetime

from pyspark.sql import Row

from domlake import cli
from domlake.operators.sketches import approx_distinct
from domlake.schema import MART_COLUMNS, MART_SCHEMA, REGISTER_COLUMNS
from domlake.sources import archives as arc
from domlake.sources.files import scan_folders
from domlake.sources.mart import load_mart, query_mart, read_mart
from domlake.sources.raw_csv import audit_text, read_raw
from domlake.streaming import archive_loader

DAY = date(2026, 12, 9)


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def csv_of(*ids, before=()):
    """A register file with one line per house id, after some columns that nobody asked for."""
    lines = [",".join([*before, *REGISTER_COLUMNS])]
    lines += [",".join(["x"] * len(before) + [str(i), "1", "2", "1980", "70", "3", "R", "L", f"A{i}", "F", "9", "D"]) for i in ids]
    return ("\r\n".join(lines) + "\r\n").encode("utf-16")


def zipped(name, data=b""):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr(name, data)
    return out.getvalue()


def inbox(spark, *archives):
    rows = [(f"inbox/{i}.zip", DAY, datetime(2026, 12, 9, hour), content) for i, hour, content in archives]
    return spark.createDataFrame(rows, "archive_path string, snapshot_date date, received_at timestamp, content binary")


def test_hidden_and_pattern_names_and_wide_headers_are_read(spark):
    lake, extra = folder(), [f"extra{i}" for i in range(25)]
    files = {"_a.csv": csv_of(1), ".b.csv": csv_of(2), "h[1].csv": csv_of(3), "d.csv": csv_of(4, before=extra)}
    _, manifest = arc.land_raw(inbox(spark, *[(i, 1, zipped(*f)) for i, f in enumerate(files.items())]), lake)
    assert manifest.count() == 4
    rows = read_raw(spark, scan_folders(lake, "raw"), raw_root=lake).collect()
    assert {(r.house_id, r.address, r.description, r.raw_path) for r in rows} == {
        (i, f"A{i}", "D", f"raw/20261209/{name}") for i, name in enumerate(files, 1)
    }


def test_damaged_archives_are_listed_and_the_others_land(spark):
    good = zipped("a.csv", csv_of(1))
    damaged = zipped("b.csv", b"0123456789").replace(b"0123456789", b"0123456780")
    given = inbox(spark, (0, 1, good), (1, 1, damaged), (2, 1, zipped("data/")), (3, 1, good[:40]))
    plan, manifest = arc.land_raw(given, folder())
    assert {r.archive_path: r.status for r in plan.collect()} == {
        "inbox/0.zip": "landed", "inbox/1.zip": "unreadable", "inbox/2.zip": "unreadable", "inbox/3.zip": "unreadable",
    }
    assert [r.raw_path for r in manifest.collect()] == ["raw/20261209/a.csv"]
    members, errors = arc.extract_archives(given)
    # An entry that is a folder has a name, but no bytes.
    assert {r.member: bytes(r.content) for r in members.collect()} == {"a.csv": csv_of(1), "data/": b""}
    assert errors.count() == 3
    known = {r.archive_path: (r.n_members, r.first_member) for r in arc.directory(given).collect()}
    assert known == {"inbox/0.zip": (1, "a.csv"), "inbox/1.zip": (1, "b.csv"), "inbox/2.zip": (1, "data/"), "inbox/3.zip": (0, None)}


def test_a_day_without_rows_replaces_the_old_rows(spark):
    path = folder() + "/mart"
    row = dict.fromkeys(MART_COLUMNS) | {"house_id": 1}
    rows = lambda *days: spark.createDataFrame([Row(**row | {"run_date": d}) for d in days], MART_SCHEMA)
    load_mart(rows(DAY, date(2026, 12, 8)), path)
    load_mart(rows(), path, "replace_day", [DAY])
    assert [r.run_date for r in read_mart(spark, path).collect()] == [date(2026, 12, 8)]


def test_stream_keeps_only_the_latest_archive_of_a_member(spark):
    root = folder()
    source, lake, mart, state = (f"{root}/{x}" for x in ("source", "lake", "mart", "state"))

    def arrive(*archives):
        inbox(spark, *archives).write.mode("append").parquet(source)
        stream = spark.readStream.schema(inbox(spark, *archives).schema).parquet(source)
        archive_loader.start(stream, lake, mart, state, f"{root}/progress").awaitTermination()
        return {r.house_id for r in archive_loader.read_loaded_mart(spark, mart).collect()}

    assert arrive((0, 2, zipped("h[1].csv", csv_of(1, 2)))) == {1, 2}
    assert arrive((1, 1, zipped("h[1].csv", csv_of(3)))) == {1, 2}
    with open(f"{lake}/raw/20261209/h[1].csv", "rb") as f:
        assert f.read() == csv_of(1, 2)
    assert arrive((2, 3, zipped("h[1].csv", csv_of()))) == set()


def test_line_audit_counts_long_fields_and_lone_line_feeds():
    text = ",".join(REGISTER_COLUMNS) + "\r\n" + "x" * 200_000 + "\nsame line,2\r\n"
    assert audit_text(text.encode("utf-16")) == (1, 1, 0, 0, 0, False)


def test_distinct_houses_of_small_and_empty_groups(spark):
    df = spark.createDataFrame([("a", i % 12) for i in range(40)] + [("b", None)], "region string, house_id long")
    assert {r.region: r.n_houses for r in approx_distinct(df, by=()).collect()} == {"a": 12, "b": 0}


def test_mart_sql_may_hold_braces(spark):
    df = spark.createDataFrame([("12",), ("x",)], "region string")
    assert query_mart(df, "SELECT * FROM {table} WHERE region RLIKE '^[0-9]{2}$'", "houses").count() == 1


def test_daily_command_keeps_its_days(spark):
    root = folder()
    for day, house in (("20261209", 1), ("20261210", 2)):
        os.makedirs(f"{root}/inbox/{day}")
        with open(f"{root}/inbox/{day}/a.zip", "wb") as f:
            f.write(zipped("a.csv", csv_of(house)))
        cli.main(["daily", f"{root}/inbox", f"{root}/lake", "--date", f"{day[:4]}-{day[4:6]}-{day[6:]}"])
    assert {(r.house_id, r.run_date.day) for r in read_mart(spark, f"{root}/lake/mart").collect()} == {(1, 9), (2, 10)}
