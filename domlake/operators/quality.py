"""Data-quality reports on landed rows and on the mart.

Distinct-row counts are done in aggregation steps: where exact repeats must
share a narrow key (a load and house, a day and house), rows are counted per
key first and only rows of repeated keys are grouped by their whole content;
otherwise rows are grouped by their whole content directly (map-side combine
collapses repeats where they are), then versions are counted per key over
the narrow result.  Nothing collects a group of rows into an array, so a key
holding a third of all rows still splits across tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domlake.functions.cleaning import (
    PLACEHOLDER,
    fold_region,
    year_rule,
)
from domlake.operators.cleaning import clean
from domlake.operators.joins import join_small, semi_join_small
from domlake.schema import CLEAN_SCHEMA, CLEANED_TEXT_COLUMNS, MART_COLUMNS, REGISTER_COLUMNS
from domlake.workspace import checkpoint


def _versions(df: DataFrame, keys, row_cols=REGISTER_COLUMNS, extra_aggs=()) -> DataFrame:
    """One row per distinct (keys, row) with how often it occurs."""
    row = [c for c in row_cols if c not in keys]
    return df.groupBy(*keys, *row).agg(F.count("*").alias("_n"), *extra_aggs)


def load_duplicates(snapshots: DataFrame) -> DataFrame:
    """Per landed load (source_file, loaded_at): rows, distinct rows and exact repeats.

    Exact repeats share their house_id, so rows are first counted per
    (load, house_id) on narrow columns; a row whose key occurs once is
    distinct by itself.  Only rows of repeated keys (NULL ids included) are
    grouped by their whole content.
    """
    loads = ["source_file", "loaded_at"]
    keys = [*loads, "house_id"]
    keyed = snapshots.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("snapshot_date").alias("_d"))
    per_load = keyed.groupBy(*loads).agg(
        F.min("_d").alias("snapshot_date"),
        F.sum("_n").alias("n_rows"),
        F.count_if(F.col("_n") == 1).alias("_single"),
    )
    candidates = semi_join_small(snapshots, keyed.where(F.col("_n") > 1), keys)
    repeated = _versions(candidates, loads).groupBy(*loads).agg(F.count("*").alias("_multi"))
    return (
        per_load.join(repeated, loads, "left")
        .withColumn("n_distinct", F.col("_single") + F.coalesce(F.col("_multi"), F.lit(0)))
        .select(*loads, "snapshot_date", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"))
    )


def duplicate_house_ids(live: DataFrame) -> DataFrame:
    """Houses with more than one live row on a day: rows and distinct rows among them.

    Rows are first counted per (day, house) on the two key columns alone;
    only the rows of houses seen more than once are then grouped by their
    whole content, so the wide shuffle covers the duplicates, not the table.
    """
    keys = ["snapshot_date", "house_id"]
    rows = live.where(F.col("house_id").isNotNull())
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > 1)
    candidates = join_small(rows, repeated.select(*keys), keys, "left_semi")
    n_distinct = _versions(candidates, keys).groupBy(*keys).agg(F.count("*").alias("n_distinct"))
    return repeated.join(n_distinct, keys)


def mart_day_counts(mart: DataFrame) -> DataFrame:
    """Per run_date: rows, distinct houses and repeated whole rows.

    A house appears once per run_date unless an append was repeated, so
    rows are counted per (run_date, house_id) first; only rows of repeated
    keys are grouped by their whole content (NaN equal to NaN).
    """
    keys = ["run_date", "house_id"]
    keyed = mart.groupBy(*keys).agg(F.count("*").alias("_n"))
    per_day = keyed.groupBy("run_date").agg(
        F.sum("_n").alias("n_rows"),
        F.count("house_id").alias("n_houses"),
        F.count_if(F.col("_n") == 1).alias("_single"),
    )
    candidates = semi_join_small(mart, keyed.where(F.col("_n") > 1), keys)
    repeated = _versions(candidates, ["run_date"], row_cols=MART_COLUMNS).groupBy("run_date").agg(F.count("*").alias("_multi"))
    n_distinct = F.col("_single") + F.coalesce(F.col("_multi"), F.lit(0))
    return per_day.join(repeated, "run_date", "left").select(
        "run_date", "n_rows", "n_houses", (F.col("n_rows") - n_distinct).alias("n_repeated")
    )


def cleaning_failures(live: DataFrame) -> DataFrame:
    """Per day and cleaned column: present, placeholder, unparsable and parsed counts.

    One pass computes all sixteen counts, then the result is unpivoted.
    """
    cleaned = clean(live.select("snapshot_date", *[F.col(c).alias(f"raw_{c}") for c in CLEANED_TEXT_COLUMNS], *CLEANED_TEXT_COLUMNS))
    aggs = []
    for c in CLEANED_TEXT_COLUMNS:
        raw, val = F.col(f"raw_{c}"), F.col(c)
        aggs += [
            F.count(raw).alias(f"{c}__n_present"),
            F.count_if(raw == PLACEHOLDER).alias(f"{c}__n_placeholder"),
            F.count_if(raw.isNotNull() & (raw != PLACEHOLDER) & val.isNull()).alias(f"{c}__n_failed"),
            F.count(val).alias(f"{c}__n_parsed"),
        ]
    wide = cleaned.groupBy("snapshot_date").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("field_name"),
                    *[F.col(f"{c}__{m}").cast("bigint").alias(m) for m in ("n_present", "n_placeholder", "n_failed", "n_parsed")],
                )
                for c in CLEANED_TEXT_COLUMNS
            ]
        )
    )
    return wide.select("snapshot_date", rows.alias("r")).select("snapshot_date", "r.*")


def year_rule_breakdown(live: DataFrame) -> DataFrame:
    """Per day, how many years each rule produced and how many stayed unknown."""
    return (
        live.select("snapshot_date", year_rule("maintenance_year").alias("rule"))
        .groupBy("snapshot_date", "rule")
        .agg(F.count("*").alias("n_rows"))
    )


def load_audit(snapshots: DataFrame) -> DataFrame:
    """Every landed load with its lag, and whether it was late, superseded or overtaken.

    ``superseded``: the file has a later load.  ``overtaken``: some load of a
    later snapshot day was landed earlier.  Loads and days are small tables
    (one row per load, per day); the only pass over the rows is the count.
    """
    # One row per load, checkpointed: the only pass over the rows.
    loads = checkpoint(
        snapshots.groupBy("source_file", "loaded_at").agg(F.min("snapshot_date").alias("snapshot_date"), F.count("*").alias("n_rows"))
    )
    latest = loads.groupBy("source_file").agg(F.max("loaded_at").alias("_latest"))
    days = loads.groupBy("snapshot_date").agg(F.min("loaded_at").alias("_first_load"))
    # Earliest landing among all later snapshot days, per day: a window over
    # the per-day table, which holds one row per snapshot day.
    w = Window.orderBy(F.unix_date("snapshot_date")).rangeBetween(1, Window.unboundedFollowing)
    days = days.select("snapshot_date", F.min("_first_load").over(w).alias("_later_first"))
    lag = (F.unix_micros("loaded_at") - F.unix_date("snapshot_date").cast("bigint") * 86_400_000_000) / F.lit(3_600_000_000.0)
    out = join_small(join_small(loads, latest, "source_file"), days, "snapshot_date", "left")
    return out.select(
        "source_file",
        "loaded_at",
        "snapshot_date",
        "n_rows",
        lag.alias("lag_hours"),
        (lag >= 24).alias("is_late"),
        (F.col("_latest") > F.col("loaded_at")).alias("superseded"),
        F.coalesce(F.col("_later_first") < F.col("loaded_at"), F.lit(False)).alias("overtaken"),
    )


def _day_steps(days: DataFrame) -> DataFrame:
    """Each snapshot day with the previous day present (NULL for the first)."""
    w = Window.orderBy("snapshot_date")
    return days.select("snapshot_date", F.lag("snapshot_date").over(w).alias("prev_date"))


def snapshot_changes(live: DataFrame) -> DataFrame:
    """Houses added, removed or changed between each day and the previous one.

    A house's rows on a day form a set of distinct register rows.  Every row
    is also carried forward to the next day present (a broadcast join with
    the small day table); one aggregation over (day, row) then marks each
    version as seen now, seen the day before, or both, collapsing repeats
    map-side.  Per (day, house), three counts decide: versions now, versions
    before and versions in both; equal sets give no row.  Whole rows are
    shuffled once, and no group is ever collected.
    """
    rows = live.where(F.col("house_id").isNotNull()).select("snapshot_date", *REGISTER_COLUMNS)
    # One row per day, checkpointed so the rows are scanned for it only once.
    steps = checkpoint(_day_steps(rows.select("snapshot_date").distinct()))
    nxt = steps.where(F.col("prev_date").isNotNull()).select(F.col("prev_date").alias("snapshot_date"), F.col("snapshot_date").alias("_next"))
    cur = rows.withColumn("_cur", F.lit(1)).withColumn("_prev", F.lit(0))
    carried = (
        join_small(rows, nxt, "snapshot_date")
        .select(F.col("_next").alias("snapshot_date"), *REGISTER_COLUMNS)
        .withColumn("_cur", F.lit(0))
        .withColumn("_prev", F.lit(1))
    )
    per_version = cur.unionByName(carried).groupBy("snapshot_date", *REGISTER_COLUMNS).agg(
        F.max("_cur").alias("c"), F.max("_prev").alias("p")
    )
    per_house = per_version.groupBy("snapshot_date", "house_id").agg(
        F.sum("c").alias("n_cur"), F.sum("p").alias("n_prev"), F.sum(F.col("c") * F.col("p")).alias("n_both")
    )
    firsts = steps.where(F.col("prev_date").isNull()).select("snapshot_date")
    change = (
        F.when(F.col("n_prev") == 0, F.lit("added"))
        .when(F.col("n_cur") == 0, F.lit("removed"))
        .when((F.col("n_both") != F.col("n_cur")) | (F.col("n_both") != F.col("n_prev")), F.lit("changed"))
    )
    return (
        join_small(per_house, firsts, "snapshot_date", "left_anti")
        .select("snapshot_date", "house_id", change.alias("change"))
        .where(F.col("change").isNotNull())
    )


def building_presence(live: DataFrame, all_days: DataFrame) -> DataFrame:
    """Per house: first and last day seen, days seen, distinct versions, and gaps.

    ``gaps`` is true when a day of ``all_days`` between the first and last
    sighting has no row for the house: the count of table days in that span
    exceeds the days seen.  Day positions come from the small day table.
    """
    rows = live.where(F.col("house_id").isNotNull())
    seen = rows.groupBy("house_id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.countDistinct("snapshot_date").cast("int").alias("n_days"),
    )
    n_versions = _versions(rows, ["house_id"]).groupBy("house_id").agg(F.count("*").alias("n_versions"))
    pos = checkpoint(all_days.distinct().select("snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("_pos")))
    first_pos = pos.select(F.col("snapshot_date").alias("first_seen"), F.col("_pos").alias("_p0"))
    last_pos = pos.select(F.col("snapshot_date").alias("last_seen"), F.col("_pos").alias("_p1"))
    out = join_small(join_small(seen.join(n_versions, "house_id"), first_pos, "first_seen"), last_pos, "last_seen")
    return out.select(
        "house_id",
        "first_seen",
        "last_seen",
        "n_days",
        "n_versions",
        ((F.col("_p1") - F.col("_p0") + 1) > F.col("n_days")).alias("gaps"),
    )


def region_spelling_variants(df: DataFrame) -> DataFrame:
    """Region names written in several ways (case, spaces, yo, Unicode form).

    Rows are first counted per raw name with partial aggregation; the
    Python folding then runs once per distinct name, not once per row.
    """
    names = df.where(F.col("region").isNotNull()).groupBy("region").agg(F.count("*").alias("n_rows"))
    folded = names.withColumn("folded", fold_region("region"))
    w = Window.partitionBy("folded")
    return (
        folded.withColumn("_variants", F.count("*").over(w))
        .where(F.col("_variants") >= 2)
        .select("folded", "region", "n_rows")
    )


# What reads as a number: digits as a whole, for doubles also a fraction and an exponent.
WHOLE_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
NUMBER_TYPES = ("int", "bigint", "double")


def type_drift(cleaned: DataFrame, days: DataFrame) -> DataFrame:
    """Per day of ``days`` the columns whose values have another type than declared.

    A column's type on a day is the narrowest of int, bigint, double and string
    that reads all its values, and string if it has none.  A narrower number in a
    wider column is no drift.  Flags of all columns come from one aggregation, and
    combine over files, so no day is read by itself.
    """
    declared = {field.name: field.dataType.simpleString() for field in CLEAN_SCHEMA}
    fits = {
        "int": lambda c: c.rlike(WHOLE_TEXT) & c.try_cast("int").isNotNull(),
        "bigint": lambda c: c.rlike(WHOLE_TEXT) & c.try_cast("bigint").isNotNull(),
        "double": lambda c: c.rlike(NUMBER_TEXT),
    }
    flags = []
    for name, kind in declared.items():
        if kind == "string":
            flags += [F.bool_and(F.when(F.col(name).isNotNull(), test(F.col(name)))).alias(f"{name} {number}") for number, test in fits.items()]
        else:
            flags.append(F.max(F.col(name).isNotNull()).alias(f"{name} filled"))
    found = days.join(cleaned.groupBy("snapshot_date").agg(*flags), "snapshot_date", "left")

    def inferred(name, kind):
        if kind != "string":
            return F.when(F.col(f"{name} filled"), kind).otherwise("string")
        return F.coalesce(*(F.when(F.col(f"{name} {number}"), number) for number in NUMBER_TYPES), F.lit("string"))

    columns = [F.struct(F.lit(n).alias("name"), F.lit(k).alias("declared_type"), inferred(n, k).alias("inferred_type")) for n, k in declared.items()]
    return found.select("snapshot_date", F.inline(F.array(*columns))).where("declared_type <> inferred_type")
