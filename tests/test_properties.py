"""Properties of cleaning and reports on generated text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from domlake.functions.cleaning import decade, normalize_year
from domlake.operators import reports
from domlake.operators.cleaning import clean
from domlake.schema import RAW_SCHEMA

TEXT = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.-— ,eE+NaInfty г", max_size=14),
    st.text(max_size=10),
)


def raw_rows(values):
    n = len(RAW_SCHEMA.fieldNames())
    rows = []
    for i, (y, s, p, c) in enumerate(values):
        row = [None] * n
        row[0], row[3], row[4], row[5], row[10] = i, y, s, p, c
        row[6] = "R" + str(i % 3)
        rows.append(tuple(row))
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT), min_size=1, max_size=40))
def test_cleaning_never_fails_and_keeps_rows(spark, values):
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        raw = spark.createDataFrame(raw_rows(values), RAW_SCHEMA)
        out = clean(raw).collect()
        assert len(out) == len(values)
        assert all(r.maintenance_year is None or 1800 <= r.maintenance_year <= 2025 for r in out)
    spark.conf.set("spark.sql.ansi.enabled", "true")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=60), st.integers(min_value=1, max_value=7))
def test_decade_counts_sum_to_known_years_in_any_partitioning(spark, years, parts):
    df = spark.createDataFrame([(y,) for y in years], "maintenance_year string").repartition(parts)
    cleaned = df.select(normalize_year("maintenance_year").alias("maintenance_year"))
    known = cleaned.where(F.col("maintenance_year").isNotNull()).count()
    hist = reports.decade_histogram(cleaned, by=())
    assert (hist.agg(F.sum("count_per_decade")).first()[0] or 0) == known
    assert hist.where(F.col("decade") % 10 != 0).count() == 0
    one = df.coalesce(1).select(normalize_year("maintenance_year").alias("y"), decade(normalize_year("maintenance_year")).alias("d"))
    assert sorted(map(tuple, one.collect()), key=str) == sorted(
        map(tuple, cleaned.select(F.col("maintenance_year").alias("y"), decade("maintenance_year").alias("d")).collect()), key=str
    )
