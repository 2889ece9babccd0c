"""Archives, the raw zone, UTF-16 CSV and staging on files made at test time."""

import io
import os
import tempfile
import zipfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from domlake.schema import REGISTER_COLUMNS
from domlake.sources import archives as arc
from domlake.sources.raw_csv import audit_text, describe_schema, read_raw
from domlake.sources.stage import read_stage, write_stage

HEADER = ",".join(REGISTER_COLUMNS)
# Made-up register lines: a quoted line break, comma, doubled quote and Cyrillic text,
# a line of commas only, a blank line, a short line and a long line.
BODY = [
    '1,55.5,37.5,1975,"1 234.5",12,Область,г. Город,"ул. Ленина, д. 1","full","7","Дом ""Новый"",\r\nвторой корпус"',
    ",,,,,,,,,,,",
    "",
    "2,1,2,1980,50",
    "3,1,2,1990,70,5,R,L,A,F,9,D,extra,fields",
]


def utf16(text: str, order: str) -> bytes:
    body = text.encode("utf-16-le" if order == "le" else "utf-16-be")
    return (b"\xff\xfe" if order == "le" else b"\xfe\xff") + body


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write(folder, name, data: bytes):
    path = os.path.join(folder, "raw", "20261209", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    return path


@pytest.mark.parametrize("order", ["le", "be"])
def test_utf16_read_by_header(spark, folder, order):
    text = "\r\n".join([HEADER, *BODY]) + "\r\n"
    write(folder, "a.csv", utf16(text, order))
    rows = read_raw(spark, f"{folder}/raw", raw_root=folder).orderBy(F.col("house_id").asc_nulls_first()).collect()
    assert len(rows) == 4
    empty, first, short, long_ = rows
    assert all(empty[c] is None for c in REGISTER_COLUMNS)
    assert first.address == "ул. Ленина, д. 1"
    assert first.description == 'Дом "Новый",\r\nвторой корпус'
    assert first.square == "1 234.5" and first.house_id == 1 and first.latitude == 55.5
    assert short.square == "50" and short.population is None and short.description is None
    assert long_.description == "D"
    assert first.raw_path == "raw/20261209/a.csv"
    assert audit_text(utf16(text, order)) == (4, 1, 1, 1, 1, False)


def test_reordered_header_binds_by_name(spark, folder):
    cols = list(reversed(REGISTER_COLUMNS))
    line = ["D", "9", "F", "A", "L", "R", "5", "70", "1990", "2", "1", "3"]
    write(folder, "b.csv", utf16("\r\n".join([",".join(cols), ",".join(line)]) + "\r\n", "le"))
    write(folder, "c.csv", utf16("\r\n".join([HEADER, ",".join(reversed(line))]) + "\r\n", "be"))
    rows = read_raw(spark, f"{folder}/raw").collect()
    assert len(rows) == 2
    assert {(r.house_id, r.region, r.description) for r in rows} == {(3, "R", "D")}


def test_schema_report(spark, folder):
    write(folder, "a.csv", utf16("\r\n".join([HEADER, *BODY]) + "\r\n", "le"))
    types = {r.name: r.type for r in describe_schema(spark, f"{folder}/raw").collect()}
    assert types["house_id"] == "int" and types["latitude"] == "double"
    assert types["square"] == "string" and types["region"] == "string"


def zip_bytes(*members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def inbox(spark, rows):
    return spark.createDataFrame(rows, "archive_path string, snapshot_date date, received_at timestamp, content binary")


def test_archives_extract_and_land(spark, folder):
    day = date(2026, 12, 9)
    rows = [
        ("inbox/1.zip", day, datetime(2026, 12, 9, 1), zip_bytes(("b.csv", b"bbb"), ("a.csv", b"aaaa"))),
        ("inbox/2.zip", day, datetime(2026, 12, 9, 2), zip_bytes()),
        ("inbox/3.zip", day, datetime(2026, 12, 9, 3), zip_bytes(("../x.csv", b"x"))),
        ("inbox/4.zip", day, datetime(2026, 12, 9, 4), zip_bytes(("b.csv", b"newer"))),
    ]
    members, errors = arc.extract_archives(inbox(spark, rows))
    got = {r.archive_path: (r.member, bytes(r.content)) for r in members.collect()}
    assert got == {"inbox/1.zip": ("b.csv", b"bbb"), "inbox/3.zip": ("../x.csv", b"x"), "inbox/4.zip": ("b.csv", b"newer")}
    assert [r.archive_path for r in errors.collect()] == ["inbox/2.zip"]

    plan, manifest = arc.land_raw(inbox(spark, rows), folder)
    assert [(r.raw_path, r.n_bytes) for r in manifest.collect()] == [("raw/20261209/b.csv", 5)]
    status = {r.archive_path: r.status for r in plan.collect()}
    assert status == {"inbox/1.zip": "landed", "inbox/2.zip": "empty", "inbox/3.zip": "unsafe_name", "inbox/4.zip": "landed"}
    with open(f"{folder}/raw/20261209/b.csv", "rb") as f:
        assert f.read() == b"newer"
    assert not os.path.exists(f"{folder}/x.csv")

    # Landing again on the same date replaces the file.
    again = [("inbox/5.zip", day, datetime(2026, 12, 10), zip_bytes(("b.csv", b"again!")))]
    arc.land_raw(inbox(spark, again), folder)[1].collect()
    with open(f"{folder}/raw/20261209/b.csv", "rb") as f:
        assert f.read() == b"again!"


def test_stage_round_trip_and_overwrite(spark, folder):
    from domlake.schema import CLEAN_SCHEMA

    # Made-up cleaned rows with awkward text and doubles.
    rows = [
        (1, float("nan"), float("inf"), 1975, -0.5, 7, "", "  padded  ", 'quote "q"', "line\nbreak", 3000000000.0, "\\N"),
        (2, None, None, None, None, None, None, "007", "a,b", "", None, None),
    ]
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    path = write_stage(df, folder, "2026-12-08")
    back = read_stage(spark, path).collect()
    def norm(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
    assert sorted(map(norm, back), key=str) == sorted(map(norm, df.collect()), key=str)
    write_stage(df.limit(1), folder, "2026-12-08")
    assert read_stage(spark, path).count() == 1


def test_header_with_extra_columns(spark, folder):
    cols = ["note", *REGISTER_COLUMNS[:6], "extra", *REGISTER_COLUMNS[6:]]
    line = ["n", "8", "1", "2", "1975", "50", "3", "x", "R", "L", "A", "F", "7", "D"]
    write(folder, "e.csv", utf16("\r\n".join([",".join(cols), ",".join(line)]) + "\r\n", "le"))
    (r,) = read_raw(spark, f"{folder}/raw").collect()
    assert (r.house_id, r.population, r.region, r.description) == (8, "3", "R", "D")
    types = {x.name: x.type for x in describe_schema(spark, f"{folder}/raw").collect()}
    assert types["note"] == "string" and types["extra"] == "string" and types["house_id"] == "int"


def test_read_inbox_from_storage(spark, folder):
    first = zip_bytes(("x.csv", b"1"))
    for day, name, data in [("20261209", "a.zip", first), ("20261210", "b.zip", zip_bytes())]:
        os.makedirs(f"{folder}/inbox/{day}", exist_ok=True)
        with open(f"{folder}/inbox/{day}/{name}", "wb") as f:
            f.write(data)
    with open(f"{folder}/inbox/20261209/notes.txt", "w") as f:
        f.write("not an archive")
    rows = {r.archive_path.rsplit("/", 1)[-1]: r for r in arc.read_inbox(spark, f"{folder}/inbox").collect()}
    assert set(rows) == {"a.zip", "b.zip"}
    assert rows["a.zip"].snapshot_date == date(2026, 12, 9) and rows["b.zip"].snapshot_date == date(2026, 12, 10)
    assert bytes(rows["a.zip"].content) == first
    assert rows["a.zip"].received_at is not None
