"""Every job with reference SQL gives exactly the rows DuckDB computes from the same tables."""

import pytest

from domlake.plans import ingest_jobs, load_jobs, quality_jobs, report_jobs, scalar_jobs
from domlake.plans.reference import reference_names, reference_sql

from compare import assert_same_rows, data_dir, duck_rows

MODULES = (report_jobs, scalar_jobs, quality_jobs, ingest_jobs, load_jobs)
STREAMING = {"region_counts_stream", "current_houses_stream"}


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in reference_names() if n not in STREAMING])
def test_job_matches_reference_sql(spark, name, tables):
    folder = data_dir(tables)
    cols, expected = duck_rows(folder, reference_sql(name))
    assert_same_rows(job(name)(spark, folder), cols, expected)
