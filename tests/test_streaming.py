"""Streaming jobs on hand-made arrivals: reloads, late files, restarts, replaced archives."""

import io
import tempfile
import zipfile
from datetime import date, datetime

from pyspark.sql import functions as F

from compare import rows_of
from domlake.schema import MART_SCHEMA, RAW_SCHEMA, REGISTER_COLUMNS
from domlake.streaming import archive_loader, current_houses, region_counts

SNAPSHOT_DDL = ", ".join(
    [f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields] + ["snapshot_date date", "source_file string", "loaded_at timestamp"]
)


def row(hid, region, day, file, loaded, square="100"):
    # Made-up landed register row.
    d = dict.fromkeys(RAW_SCHEMA.fieldNames())
    d.update(house_id=hid, region=region, square=square, address=f"a{hid}")
    return (*[d[c] for c in RAW_SCHEMA.fieldNames()], day, file, loaded)


D1, D2 = date(2026, 12, 1), date(2026, 12, 2)
T = [datetime(2026, 12, 1, 3), datetime(2026, 12, 2, 3), datetime(2026, 12, 4, 3), datetime(2026, 12, 5, 3)]
LOADS = [
    # day 1, first load
    [row(1, "A", D1, "raw/20261201/f.csv", T[0]), row(2, "A", D1, "raw/20261201/f.csv", T[0]), row(3, "B", D1, "raw/20261201/f.csv", T[0])],
    # day 2
    [row(1, "A", D2, "raw/20261202/f.csv", T[1], "150"), row(4, "B", D2, "raw/20261202/f.csv", T[1])],
    # day 1 reloaded later: house 2 is gone, house 3 changed
    [row(1, "A", D1, "raw/20261201/f.csv", T[2]), row(3, "B", D1, "raw/20261201/f.csv", T[2], "90")],
    # a stale copy of the first day-1 load arrives last: it must change nothing
    [row(1, "A", D1, "raw/20261201/f.csv", T[0]), row(2, "A", D1, "raw/20261201/f.csv", T[0]), row(3, "B", D1, "raw/20261201/f.csv", T[0])],
]


def stream_all(spark, loads, start_fn, **kw):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, load in enumerate(loads):
        spark.createDataFrame(load, SNAPSHOT_DDL).coalesce(1).write.parquet(f"{run}/inbox/{i:04d}")
        # Restart after every file: progress must carry over.
        stream = spark.readStream.schema(SNAPSHOT_DDL).option("maxFilesPerTrigger", 1).parquet(f"{run}/inbox/*")
        start_fn(stream, f"{run}/state", f"{run}/checkpoint", **kw).awaitTermination()
    return run


def test_region_counts_follow_reloads_and_ignore_stale_files(spark):
    run = stream_all(spark, LOADS, region_counts.start)
    got = {(r.snapshot_date, r.region): r.objects_count for r in region_counts.read_counts(spark, f"{run}/state").collect()}
    assert got == {(D1, "A"): 1, (D1, "B"): 1, (D2, "A"): 1, (D2, "B"): 1}


def test_each_load_updates_the_region_counts_however_many_arrive_together(spark):
    expected = [(T[0], D1, "A", 2), (T[0], D1, "B", 1), (T[1], D2, "A", 1), (T[1], D2, "B", 1), (T[2], D1, "A", 1)]
    for loads in (LOADS, [sum(LOADS[:3], [])]):
        run = stream_all(spark, loads, region_counts.start)
        found = spark.read.parquet(f"{run}/state/updates").select("loaded_at", "snapshot_date", "region", "objects_count")
        assert sorted(map(tuple, found.collect())) == expected


def test_current_houses_of_loads_that_arrive_together(spark):
    late = [row(1, "A", D1, "raw/20261201/late.csv", T[3], "7"), row(4, "B", D2, "raw/20261202/late.csv", T[3], "8")]
    emptied = [row(1, "A", D1, "raw/20261202/f.csv", T[3], "9")]
    run = stream_all(spark, [sum(LOADS, []), late, emptied], current_houses.start)
    got = {r.house_id: (r.square, r.as_of_date) for r in current_houses.read_current(spark, f"{run}/state").collect()}
    # The reload of day 2 takes house 4's differing row away, and leaves three rows of house 1 on day 1.
    assert got == {3: (90.0, D1), 4: (8.0, D2)}
    assert [(r.house_id, r.n_rows) for r in current_houses.read_conflicts(spark, f"{run}/state").collect()] == [(1, 3)]


def test_current_houses_newest_day_wins(spark):
    run = stream_all(spark, LOADS, current_houses.start)
    got = {r.house_id: (r.square, r.as_of_date) for r in current_houses.read_current(spark, f"{run}/state").collect()}
    # house 2 vanished with the reload; house 3 keeps its reloaded day-1 row
    assert got == {1: (150.0, D2), 3: (90.0, D1), 4: (100.0, D2)}


def test_a_reload_with_only_rejected_rows_replaces_the_file(spark):
    first, rejected = "raw/20261201/f.csv", row(-1, "A", D1, "raw/20261201/f.csv", T[2])
    loads = [[row(-5, "A", D1, "raw/20261201/g.csv", T[0])], [row(1, "A", D1, first, T[0])], [row(2, "A", D2, "raw/20261202/f.csv", T[1])], [rejected]]
    run = stream_all(spark, loads, current_houses.start)
    assert [r.house_id for r in current_houses.read_current(spark, f"{run}/state").collect()] == [2]


def test_current_houses_conflicts_are_reported(spark):
    loads = [[row(7, "A", D1, "raw/x.csv", T[0], "10"), row(7, "A", D1, "raw/x.csv", T[0], "20")]]
    run = stream_all(spark, loads, current_houses.start)
    assert current_houses.read_current(spark, f"{run}/state").count() == 0
    assert [r.house_id for r in current_houses.read_conflicts(spark, f"{run}/state").collect()] == [7]


def member_csv(rows):
    # Made-up UTF-16 register file with a BOM and CRLF row ends.
    lines = [",".join(REGISTER_COLUMNS)] + [f"{h},1.0,2.0,1975,{sq},5,R,L,a{h},F,7,D" for h, sq in rows]
    return b"\xff\xfe" + ("\r\n".join(lines) + "\r\n").encode("utf-16-le")


def zipped(name, data):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(name, data)
    return buf.getvalue()


def test_archive_stream_later_archive_replaces_earlier(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = date(2026, 12, 9)
    arrivals = [
        ("inbox/20261209/a.zip", day, datetime(2026, 12, 9, 1), zipped("h.csv", member_csv([(1, "100"), (2, "200")]))),
        ("inbox/20261209/b.zip", day, datetime(2026, 12, 9, 2), zipped("other.csv", member_csv([(5, "50")]))),
        ("inbox/20261209/c.zip", day, datetime(2026, 12, 10, 1), zipped("h.csv", member_csv([(3, "300")]))),
        ("inbox/20261209/d.zip", day, datetime(2026, 12, 10, 2), zipped("../evil.csv", member_csv([(9, "9")]))),
    ]
    ddl = "archive_path string, snapshot_date date, received_at timestamp, content binary"
    archive_loader.seed_mart(spark.createDataFrame([], MART_SCHEMA), f"{run}/mart")
    for i, a in enumerate(arrivals):
        spark.createDataFrame([a], ddl).coalesce(1).write.parquet(f"{run}/inbox/{i:04d}")
        stream = spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1).parquet(f"{run}/inbox/*")
        archive_loader.start(stream, f"{run}/lake", f"{run}/mart", f"{run}/state", f"{run}/checkpoint").awaitTermination()
    mart = archive_loader.read_loaded_mart(spark, f"{run}/mart")
    assert sorted(r.house_id for r in mart.collect()) == [3, 5]
    assert mart.where(F.col("run_date") != F.lit(day)).count() == 0
    failed = spark.read.parquet(f"{run}/state/failed")
    assert [r.status for r in failed.collect()] == ["unsafe_name"]
    with open(f"{run}/lake/raw/20261209/h.csv", "rb") as f:
        assert rows_of([(f.read(),)]) == rows_of([(member_csv([(3, "300")]),)])


def test_each_archived_row_is_parsed_once(spark, monkeypatch):
    run, day, parsed = tempfile.mkdtemp(prefix="run-", dir="/tmp"), date(2026, 12, 9), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    clean = archive_loader.clean
    monkeypatch.setattr(archive_loader, "clean", lambda raw: clean(raw.mapInArrow(count, raw.schema)))
    ddl = "archive_path string, snapshot_date date, received_at timestamp, content binary"
    archives = [(f"inbox/{i}.zip", day, datetime(2026, 12, 9, i), zipped(f"{i}.csv", member_csv([(i, "100"), (-1, "200")]))) for i in (1, 2)]
    spark.createDataFrame(archives, ddl).write.parquet(f"{run}/inbox")
    archive_loader.seed_mart(spark.createDataFrame([], MART_SCHEMA), f"{run}/mart")
    stream = spark.readStream.schema(ddl).parquet(f"{run}/inbox")
    archive_loader.start(stream, f"{run}/lake", f"{run}/mart", f"{run}/state", f"{run}/checkpoint").awaitTermination()
    assert sorted(r.house_id for r in archive_loader.read_loaded_mart(spark, f"{run}/mart").collect()) == [1, 2]
    assert spark.read.parquet(f"{run}/state/rejects").count() == 2
    assert parsed.value == 4
