"""Inbox jobs and sketches against brute-force Python versions over the same tables."""

import csv
import io
import os
import zipfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import data_dir, rows_of
from domlake.plans import ingest_jobs, load_jobs, report_jobs
from domlake.schema import RAW_SCHEMA, REGISTER_COLUMNS

TABLES = ["sf0.01", "odd"]


def archives_of(folder):
    return pd.read_parquet(os.path.join(folder, "house_archives.parquet")).sort_values("received_at")


def first_member(content):
    infos = zipfile.ZipFile(io.BytesIO(content)).infolist()
    return (infos[0], zipfile.ZipFile(io.BytesIO(content)).read(infos[0])) if infos else (None, None)


def unsafe(name):
    return name.startswith("/") or ".." in name.replace("\\", "/").split("/")


def parse_member(data: bytes):
    """Register rows of a member, the way a careful person would read it."""
    records = list(csv.reader(io.StringIO(data.decode("utf-16"), newline="")))
    header, out = records[0], []
    for rec in records[1:]:
        if not rec:
            continue
        rec = (rec + [""] * len(header))[: len(header)]
        d = {h: (v if v != "" else None) for h, v in zip(header, rec)}

        def num(v, kind):
            try:
                return kind(v) if v is not None else None
            except ValueError:
                return None

        out.append(
            tuple(
                num(d.get(c), int) if c == "house_id" else num(d.get(c), float) if c in ("latitude", "longitude") else d.get(c)
                for c in REGISTER_COLUMNS
            )
        )
    return out


@pytest.mark.parametrize("tables", TABLES)
def test_zip_extract_and_ingest(spark, tables):
    folder = data_dir(tables)
    arch = archives_of(folder)
    want, ingest = {}, {}
    for path, day, content in zip(arch.archive_path, arch.snapshot_date, arch.content):
        info, data = first_member(content)
        if info is not None:
            want[path] = (info.filename, data)
        status = "empty" if info is None else "unsafe_name" if unsafe(info.filename) else "landed"
        raw = f"raw/{pd.Timestamp(day).strftime('%Y%m%d')}/{info.filename}" if status == "landed" else None
        ingest[path] = (info.filename if info else None, raw, len(data) if status == "landed" else None, status)
    got = {r.archive_path: (r.member, bytes(r.content)) for r in ingest_jobs.zip_extract(spark, folder).collect()}
    assert got == want
    got_ingest = {r.archive_path: (r.member, r.raw_path, r.n_bytes, r.status) for r in ingest_jobs.archive_ingest(spark, folder).collect()}
    assert got_ingest == ingest


@pytest.mark.parametrize("tables", TABLES)
def test_raw_landing_holds_later_archive_bytes(spark, tables):
    folder = data_dir(tables)
    arch = archives_of(folder)
    latest = {}
    for day, content in zip(arch.snapshot_date, arch.content):
        info, data = first_member(content)
        if info is not None and not unsafe(info.filename):
            latest[f"raw/{pd.Timestamp(day).strftime('%Y%m%d')}/{info.filename}"] = data
    got = {r.path: r.n_bytes for r in ingest_jobs.raw_landing(spark, folder).collect()}
    assert got == {p: len(d) for p, d in latest.items()}


@pytest.mark.parametrize("tables", TABLES)
def test_csv_scan_matches_python_reading(spark, tables):
    folder = data_dir(tables)
    arch = archives_of(folder)
    latest = {}
    for day, content in zip(arch.snapshot_date, arch.content):
        info, data = first_member(content)
        if info is not None and not unsafe(info.filename):
            latest[f"raw/{pd.Timestamp(day).strftime('%Y%m%d')}/{info.filename}"] = data
    want = Counter()
    for path, data in latest.items():
        want.update(rows_of([(*r, path) for r in parse_member(data)]))
    df = ingest_jobs.csv_scan_utf16(spark, folder)
    assert df.columns == RAW_SCHEMA.fieldNames() + ["raw_path"]
    assert rows_of(df.collect()) == want


@pytest.mark.parametrize("tables", TABLES)
def test_archive_audit_and_line_audit(spark, tables):
    folder = data_dir(tables)
    arch = archives_of(folder)
    seen = {}
    expected = {}
    for path, content in zip(arch.archive_path, arch.content):
        infos = zipfile.ZipFile(io.BytesIO(content)).infolist()
        first = infos[0].filename if infos else None
        status = "empty" if not infos else "unsafe" if unsafe(first) else "ok"
        dup = seen.get(content)
        seen.setdefault(content, path)
        n_rows = len(parse_member(first_member(content)[1])) if status == "ok" else None
        expected[path] = (len(infos), first, status, max(len(infos) - 1, 0), dup, n_rows)
    got = {r.archive_path: (r.n_members, r.first_member, r.status, r.extra_members, r.duplicate_of, r.n_rows) for r in ingest_jobs.archive_audit(spark, folder).collect()}
    assert got == expected
    lines = {r.archive_path: r.n_rows for r in ingest_jobs.csv_line_audit(spark, folder).collect()}
    assert lines == {p: e[5] for p, e in expected.items() if e[2] == "ok"}


def test_schema_report_positions_follow_each_header(spark):
    folder = data_dir("sf0.01")
    df = ingest_jobs.schema_report(spark, folder)
    per_file = {}
    for r in df.collect():
        per_file.setdefault(r.raw_path, {})[r.position] = (r.name, r.type)
    for cols in per_file.values():
        assert sorted(cols) == list(range(1, 13))
        names = {n: t for n, t in cols.values()}
        assert set(names) == set(REGISTER_COLUMNS)
        assert names["latitude"] == "double" and names["description"] == "string"


@pytest.mark.parametrize("tables", TABLES)
def test_daily_load_is_parsed_cleaned_fitted_rows(spark, tables):
    from domlake.operators.cleaning import clean, split_conformed

    folder = data_dir(tables)
    arch = archives_of(folder)
    day = "2026-12-09"
    latest = {}
    for d, content in zip(arch.snapshot_date, arch.content):
        info, data = first_member(content)
        if str(pd.Timestamp(d).date()) == day and info is not None and not unsafe(info.filename):
            latest[info.filename] = data
    raw = [r for data in latest.values() for r in parse_member(data)]
    accepted, _ = split_conformed(clean(spark.createDataFrame(raw, RAW_SCHEMA)))
    want = accepted.select(*REGISTER_COLUMNS, F.lit(day).cast("date").alias("run_date"))
    got = load_jobs.daily_building_load(spark, folder, day)
    assert rows_of(got.collect()) == rows_of(want.collect())


@pytest.mark.parametrize("tables", TABLES)
def test_approx_distinct_within_five_percent(spark, tables):
    folder = data_dir(tables)
    from domlake.plans.tables import live_cleaned

    exact = {
        (r.snapshot_date, r.region): r.n
        for r in live_cleaned(spark, folder).groupBy("snapshot_date", "region").agg(F.countDistinct("house_id").alias("n")).collect()
    }
    got = {(r.snapshot_date, r.region): r.n_houses for r in report_jobs.approx_distinct_houses(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", TABLES)
def test_approx_quantiles_rank_error(spark, tables):
    folder = data_dir(tables)
    from domlake.plans.tables import live_cleaned

    years = {}
    for r in live_cleaned(spark, folder).where(F.col("maintenance_year").isNotNull()).select("snapshot_date", "maintenance_year").collect():
        years.setdefault(r.snapshot_date, []).append(r.maintenance_year)
    got = report_jobs.approx_year_quantiles(spark, folder).collect()
    assert {(r.snapshot_date, r.q) for r in got} == {(d, q) for d in years for q in (0.1, 0.25, 0.5, 0.75, 0.9)}
    for r in got:
        ys = years[r.snapshot_date]
        n = len(ys)
        assert r.year in ys
        assert sum(y < r.year for y in ys) <= r.q * n + 0.01 * n
        assert sum(y <= r.year for y in ys) >= r.q * n - 0.01 * n


def test_daily_run_outputs(spark):
    import tempfile

    from domlake.operators import reports
    from domlake.operators.cleaning import clean, split_conformed
    from domlake.plans import daily
    from domlake.plans.tables import archives, mart
    from domlake.sources.mart import copy_mart

    folder = data_dir("sf0.01")
    day = "2026-12-09"
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    copy_mart(mart(spark, folder), f"{run}/mart")
    out = daily.run_daily(spark, archives(spark, folder), f"{run}/lake", f"{run}/mart", day, f"{run}/work")

    arch = archives_of(folder)
    todays = arch[arch.snapshot_date.astype(str) == day]
    statuses, latest = {}, {}
    for path, content in zip(todays.archive_path, todays.content):
        info, data = first_member(content)
        statuses[path] = "empty" if info is None else "unsafe_name" if unsafe(info.filename) else "landed"
        if statuses[path] == "landed":
            latest[info.filename] = data
    assert {r.archive_path: r.status for r in out["failed"].collect()} == {p: s for p, s in statuses.items() if s != "landed"}

    cleaned = clean(spark.createDataFrame([r for d in latest.values() for r in parse_member(d)], RAW_SCHEMA))
    want = {
        "empty_rows": reports.count_empty_rows(cleaned, by=()),
        "year_stats": reports.year_stats(cleaned, by=()),
        "top_regions": reports.top_regions(cleaned, by=()),
        "region_extremes": reports.region_extremes(cleaned, by=()),
        "decades": reports.decade_histogram(cleaned, by=()),
    }
    for name, df in want.items():
        assert rows_of(out["reports"][name].collect()) == rows_of(df.collect()), name

    accepted, _ = split_conformed(cleaned)
    whole = mart(spark, folder).select(*REGISTER_COLUMNS, "run_date").unionByName(
        accepted.select(*REGISTER_COLUMNS, F.lit(day).cast("date").alias("run_date"))
    )
    assert [tuple(r) for r in out["top_buildings"].orderBy("rank").collect()] == [
        tuple(r) for r in reports.ranked_top_buildings(whole).orderBy("rank").collect()
    ]
    stage = f"{run}/lake/stg/20261209"
    first_file = next(p for p in sorted(os.listdir(stage)) if p.endswith(".csv"))
    with open(f"{stage}/{first_file}", "rb") as f:
        assert f.readline().decode("utf-8").rstrip("\n") == ",".join(REGISTER_COLUMNS)


def records_of(text: str):
    """Split CSV text into records of fields by hand: quotes protect commas and line breaks."""
    records, fields, field, quoted, i = [], [], [], False, 0
    while i < len(text):
        ch = text[i]
        if quoted:
            if ch == '"' and text[i + 1 : i + 2] == '"':
                field.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                field.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            fields.append("".join(field))
            field = []
        elif ch in "\r\n":
            if ch == "\r" and text[i + 1 : i + 2] == "\n":
                i += 1
            fields.append("".join(field))
            records.append(fields)
            fields, field = [], []
        else:
            field.append(ch)
        i += 1
    if field or fields:
        fields.append("".join(field))
        records.append(fields)
    return records


@pytest.mark.parametrize("tables", TABLES)
def test_csv_line_audit_by_hand(spark, tables):
    folder = data_dir(tables)
    arch = archives_of(folder)
    want = {}
    for path, content in zip(arch.archive_path, arch.content):
        info, data = first_member(content)
        if info is None or unsafe(info.filename):
            continue
        header, *lines = records_of(data.decode("utf-16"))
        blank = [r for r in lines if r == [""]]
        filled = [r for r in lines if r != [""]]
        want[path] = (
            len(filled),
            sum(len(r) < len(header) for r in filled),
            sum(len(r) > len(header) for r in filled),
            sum(all(f == "" for f in r) for r in filled),
            len(blank),
            header != REGISTER_COLUMNS,
        )
    got = {r.archive_path: (r.n_rows, r.n_short, r.n_long, r.n_empty, r.n_blank, r.header_reordered) for r in ingest_jobs.csv_line_audit(spark, folder).collect()}
    assert got == want


def narrowest(values):
    import re

    vals = [v for v in values if v is not None]
    if not vals:
        return "string"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) for v in vals):
        if all(-(2**31) <= int(v) < 2**31 for v in vals):
            return "int"
        if all(-(2**63) <= int(v) < 2**63 for v in vals):
            return "bigint"
    number = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity"
    if all(re.fullmatch(number, v) for v in vals):
        return "double"
    return "string"


def test_schema_report_by_hand(spark):
    folder = data_dir("sf0.01")
    arch = archives_of(folder)
    want = {}
    for day, content in zip(arch.snapshot_date, arch.content):
        info, data = first_member(content)
        if info is None or unsafe(info.filename):
            continue
        header, *lines = [r for r in records_of(data.decode("utf-16")) if r != [""]]
        raw_path = f"raw/{pd.Timestamp(day).strftime('%Y%m%d')}/{info.filename}"
        for pos, name in enumerate(header):
            col = [(r[pos] if pos < len(r) and r[pos] != "" else None) for r in lines]
            want[(raw_path, pos + 1)] = (name, narrowest(col))
    got = {(r.raw_path, r.position): (r.name, r.type) for r in ingest_jobs.schema_report(spark, folder).collect()}
    assert got == want
