"""The command-line runner finds every job and writes its result."""

import tempfile

from compare import data_dir
from domlake import cli


def test_every_job_is_listed():
    names = set(cli.jobs())
    assert {"region_extremes", "daily_building_load", "mart_upsert_current", "csv_scan_utf16", "year_normalize"} <= names
    assert len(names) >= 55


def test_runs_a_job_with_a_date(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/result"
    cli.main(["stage_write", data_dir("sf0.001"), out, "--date", "2026-12-02"])
    written = spark.read.parquet(out)
    assert written.count() > 0 and "description" in written.columns
