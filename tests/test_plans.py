"""The physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import re

import pytest

from domlake.plans import report_jobs

from compare import data_dir


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_live_rows_broadcast_the_load_table(spark, tables):
    text = plan(report_jobs.region_counts(spark, tables))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "SortMergeJoin" not in text


def test_scan_reads_only_needed_columns(spark, tables):
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan(report_jobs.region_counts(spark, tables)))
    assert schemas
    assert all("description" not in s and "full_address" not in s and "square" not in s for s in schemas)


def test_cleaning_has_no_python_udf(spark, tables):
    text = plan(report_jobs.clean_buildings(spark, tables))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "* Project" in text  # "*" marks operators inside whole-stage code generation


def test_top_buildings_is_a_top_k(spark, tables):
    text = plan(report_jobs.top_buildings(spark, tables))
    assert "TakeOrderedAndProject" in text


def test_latest_mart_filter_reaches_the_scan(spark, tables):
    text = plan(report_jobs.top_buildings_latest(spark, tables))
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date," in text


def test_extremes_use_one_aggregation_without_join(spark, tables):
    text = plan(report_jobs.region_extremes(spark, tables))
    assert "SortMergeJoin" not in text
    assert len(re.findall(r"Arguments: hashpartitioning\(snapshot_date", text)) == 1
    assert text.count("HashAggregate") + text.count("SortAggregate") + text.count("ObjectHashAggregate") >= 2


def test_median_is_exact(spark, tables):
    text = plan(report_jobs.year_median(spark, tables))
    assert "median(" in text or "percentile(" in text
    assert "approx_percentile" not in text and "percentile_approx" not in text
