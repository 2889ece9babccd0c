"""Error reports and overdue alerts on small made-up deliveries."""

import datetime as dt
import io
import random
import zipfile

from domlake.plans.delivery_jobs import report_errors
from domlake.streaming import overdue_files

INBOX = "archive_path string, snapshot_date date, received_at timestamp, content binary"


def packed(name, text=""):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr(name, text.encode("utf-16"))
    return out.getvalue()


def day(n):
    return dt.date(2026, 12, n)


def at(n, hour=0):
    return dt.datetime(2026, 12, n, hour, tzinfo=dt.UTC)


def test_errors_name_record_column_and_text(spark, tmp_path):
    lines = [
        "house_id,latitude,square,population,maintenance_year,description",
        '1,"55,75",12.5,70000,1975,"two\r\nlines, one record"',
        "",
        ",,,,,",
        'ЖД-15,55.75,—, 12.7,"19 ""75",',
        "4294967296,1,1 m,—,975,",
        "-1",
    ]
    text = "\r\n".join(lines)
    inbox = spark.createDataFrame([
        ("a.zip", day(1), at(1), packed("m.csv", text)), ("b.zip", day(1), at(2), packed("m.csv", text)),
        ("c.zip", day(1), at(3), packed("m.csv", lines[0])), ("d.zip", day(1), at(3), b"cut"), ("e.zip", day(1), at(3), packed("../m.csv", text)),
    ], INBOX)
    values, unusable = report_errors(inbox, str(tmp_path))
    expected = {
        (1, "latitude", "55,75"), (1, "population", "70000"), (3, "house_id", "ЖД-15"), (3, "maintenance_year", '19 "75'),
        (4, "house_id", "4294967296"), (4, "square", "1 m"), (5, "house_id", "-1"),
    }
    assert sorted(tuple(r) for r in values.collect()) == sorted((path, *e) for path in ("a.zip", "b.zip") for e in expected)
    assert {r.archive_path for r in unusable.collect()} == {"d.zip", "e.zip"}


# x is expected from day 1 and y from day 2; z comes in no usable archive.
ARRIVALS = [
    ("1", day(1), at(1, 9), packed("x")), ("2", day(2), at(3, 0), packed("x")), ("3", day(2), at(2, 23), packed("y")),
    ("4", day(2), at(2, 8), b"cut"), ("5", day(3), at(3, 8), packed("y")), ("6", day(3), at(4, 1), packed("/z")), ("7", day(5), at(5, 1), packed("x")),
    ("8", day(2), at(4, 2), packed("x")),
]
OVERDUE = [(day(2), "x", at(3), at(3)), (day(3), "x", at(4), None)]


def found(rows):
    utc = lambda t: t and t.astimezone(dt.UTC)
    return sorted((r.snapshot_date, r.member, utc(r.due_at), utc(r.arrived_at)) for r in rows.collect())


def test_alerts_survive_restarts_and_any_order(spark, tmp_path):
    for seed in (None, 3):
        arrivals, home = list(ARRIVALS), f"{tmp_path}/{seed}"
        if seed:
            random.Random(seed).shuffle(arrivals)
        for part, rows in enumerate((arrivals[:3], arrivals[3:6], arrivals[6:])):
            spark.createDataFrame(rows, INBOX).coalesce(1).write.parquet(f"{home}/inbox/{part}")
            stream = spark.readStream.schema(INBOX).parquet(f"{home}/inbox/*")
            overdue_files.start(stream, f"{home}/state", f"{home}/checkpoint").awaitTermination()
        assert found(overdue_files.read_overdue(spark, f"{home}/state")) == OVERDUE
        raised = [(r.snapshot_date, r.member) for r in overdue_files.read_alerts(spark, f"{home}/state").collect()]
        assert len(raised) == len(set(raised)) and set(raised) >= {(d, m) for d, m, *_ in OVERDUE}
