"""Reports over cleaned register rows.

Each report groups by ``by`` (default: the snapshot day) so one job covers
every day at once; pass ``by=()`` to report on a single snapshot.  All are
built-in aggregations with map-side partial aggregation: no report collects a
group into one task, so a region holding a large share of rows is harmless.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domlake.functions.cleaning import decade, fold_region
from domlake.operators.cleaning import all_null, area_above, require
from domlake.schema import REGISTER_COLUMNS

DAY = ("snapshot_date",)


def _keys(by, *more):
    return [*by, *more]


def count_empty_rows(df: DataFrame, by=DAY) -> DataFrame:
    """Rows in which all twelve register columns are NULL, per group (0 when none)."""
    return df.groupBy(*by).agg(F.count_if(all_null(REGISTER_COLUMNS)).cast("bigint").alias("empty_rows"))


def rounded_mean(col: str) -> Column:
    """Mean of an integer column, rounded half up to 2 decimals from the exact quotient.

    The rounding is done in integers, ``(200*sum + n) div (2*n) / 100``, so no
    binary floating-point quotient is ever rounded.  No values give NULL.
    """
    return F.expr(f"(200 * sum(cast({col} as bigint)) + count({col})) div nullif(2 * count({col}), 0)") / F.lit(100.0)


def exact_median(col: str) -> Column:
    """Exact median: the middle value, or the mean of the two middle values.

    Spark's ``median`` keeps a count per distinct value, and there are at
    most a few hundred distinct years, so its state stays small.
    """
    return F.median(col).cast("double")


def year_stats(df: DataFrame, by=DAY, col: str = "maintenance_year") -> DataFrame:
    """Mean (rounded half up to 2 places) and exact median year per group."""
    return df.groupBy(*by).agg(
        rounded_mean(col).alias("mean_year"),
        F.round(exact_median(col), 2).alias("median_year"),
    )


def year_mean(df: DataFrame, by=DAY, col: str = "maintenance_year") -> DataFrame:
    return df.groupBy(*by).agg(rounded_mean(col).alias("mean_year"))


def year_median(df: DataFrame, by=DAY, col: str = "maintenance_year") -> DataFrame:
    return df.groupBy(*by).agg(F.round(exact_median(col), 2).alias("median_year"))


def region_year_stats(df: DataFrame, by=DAY, key: str = "region", col: str = "maintenance_year") -> DataFrame:
    """Per group and region: rows, rows with a known year, mean and exact median year."""
    return df.groupBy(*_keys(by, key)).agg(
        F.count("*").alias("n_rows"),
        F.count(col).alias("n_with_year"),
        rounded_mean(col).alias("mean_year"),
        exact_median(col).alias("median_year"),
    )


def count_by(df: DataFrame, key: str = "region", by=DAY) -> DataFrame:
    """Rows per key (exact text; NULL is a group of its own)."""
    return df.groupBy(*_keys(by, key)).agg(F.count("*").alias("objects_count"))


def top_regions(df: DataFrame, n: int = 10, key: str = "region", by=DAY) -> DataFrame:
    """The ``n`` keys with the most rows per group, ties by key ascending, NULL first.

    The window runs over the per-region counts, which are tiny; Spark trims
    each partition to the top ``n`` before the final sort.
    """
    counts = count_by(df, key, by)
    w = Window.partitionBy(*by).orderBy(F.col("objects_count").desc(), F.col(key).asc_nulls_first())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(*by, "rank", key, "objects_count")
    )


def decade_histogram(df: DataFrame, by=DAY, extra=(), col: str = "maintenance_year", name: str = "count_per_decade") -> DataFrame:
    """Rows per decade of a known year; unknown years and empty decades are absent."""
    keys = _keys(by, *extra, "decade")
    return (
        df.withColumn("decade", decade(col).cast("int"))
        .where(F.col("decade").isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias(name))
    )


def _smallest_key(square: str, address: str):
    # Ascending square (Spark orders NaN above every number), then address
    # ascending with NULL first, which is how struct fields compare.
    return F.struct(F.col(square).alias("k"), F.col(address).alias("a"))


def _largest_key(square: str, address: str):
    # Descending square with NaN on top, then address ascending, NULL first:
    # NaN rows get 0 in the first field, all others 1, then -square ascending.
    sq = F.col(square)
    return F.struct(
        F.when(F.isnan(sq), F.lit(0)).otherwise(F.lit(1)).alias("n"),
        F.when(F.isnan(sq), F.lit(0.0)).otherwise(-sq).alias("k"),
        F.col(address).alias("a"),
    )


def _extreme_inputs(df: DataFrame, key: str, square: str) -> DataFrame:
    return require(df, key, square)


def smallest_per_region(df: DataFrame, by=DAY, key: str = "region", square: str = "square", address: str = "address") -> DataFrame:
    """Address of the building with the least area per group and region."""
    return (
        _extreme_inputs(df, key, square)
        .groupBy(*_keys(by, key))
        .agg(F.min(_smallest_key(square, address))["a"].alias("house_with_min_square"))
    )


def largest_per_region(df: DataFrame, by=DAY, key: str = "region", square: str = "square", address: str = "address") -> DataFrame:
    """Address of the building with the greatest area; ties still go to the least address."""
    return (
        _extreme_inputs(df, key, square)
        .groupBy(*_keys(by, key))
        .agg(F.min(_largest_key(square, address))["a"].alias("house_with_max_square"))
    )


def region_extremes(df: DataFrame, by=DAY, key: str = "region", square: str = "square", address: str = "address") -> DataFrame:
    """Smallest and largest building side by side, sorted by group and region.

    Both picks come from one aggregation over the same rows, so the two
    per-region results need no join and the rows are read and shuffled once.
    """
    keys = _keys(by, key)
    return (
        _extreme_inputs(df, key, square)
        .groupBy(*keys)
        .agg(
            F.min(_smallest_key(square, address))["a"].alias("house_with_min_square"),
            F.min(_largest_key(square, address))["a"].alias("house_with_max_square"),
        )
        .orderBy(*keys)
    )


def by_area_desc(square: str = "square", address: str = "address"):
    """Largest area first, ties by address ascending (code points), NULL first."""
    return [F.col(square).desc(), F.col(address).asc_nulls_first()]


def top_buildings(df: DataFrame, n: int = 25, area: float = 60, square: str = "square", address: str = "address") -> DataFrame:
    """Addresses of the ``n`` largest rows with area above ``area``.

    Planned as a top-k (each partition keeps its best ``n``), not a full sort.
    """
    return df.where(area_above(square, area)).orderBy(*by_area_desc(square, address)).limit(n).select(address)


def ranked(top: DataFrame, order) -> DataFrame:
    """Number an already limited result from 1 in ``order``.

    The input holds at most the limit's rows, so one window partition is fine.
    """
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w))


def ranked_top_buildings(df: DataFrame, n: int = 25, area: float = 60) -> DataFrame:
    """The ``n`` largest buildings above ``area``, numbered from 1."""
    top = df.where(area_above("square", area)).orderBy(*by_area_desc()).limit(n).select("square", "address")
    return ranked(top, by_area_desc()).select("rank", "address")


def top_distinct_buildings(mart: DataFrame, n: int = 25, area: float = 60) -> DataFrame:
    """The ``n`` largest distinct buildings: one candidate per house.

    Each house's candidate is its greatest area (NaN on top, so a NaN area
    fails the filter), with the least address among rows at that area.
    """
    best = (
        mart.where(F.col("square").isNotNull())
        .groupBy("house_id")
        .agg(F.min(_largest_key("square", "address")).alias("best"), F.max("square").alias("square"))
        .select("house_id", F.col("best")["a"].alias("address"), "square")
    )
    order = [*by_area_desc(), F.col("house_id").asc()]
    top = best.where(area_above("square", area)).orderBy(*order).limit(n)
    return ranked(top, order).select("rank", "house_id", "address", "square")


def region_trend(mart: DataFrame, key: str = "region", col: str = "maintenance_year") -> DataFrame:
    """Per mart run_date and region: rows, distinct houses and mean construction year."""
    return mart.groupBy("run_date", key).agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("house_id").alias("n_houses"),
        rounded_mean(col).alias("mean_year"),
    )


def residents_by_region(df: DataFrame, by=DAY, key: str = "region", col: str = "population") -> DataFrame:
    """Per group and region: rows with a resident count, their total and mean (half up, 2 places)."""
    return df.groupBy(*_keys(by, key)).agg(
        F.count(col).alias("n_with_population"),
        F.sum(F.col(col).cast("bigint")).alias("total_population"),
        rounded_mean(col).alias("mean_population"),
    )


def top_houses_by_population(df: DataFrame, n: int = 10, by=DAY, key: str = "region") -> DataFrame:
    """The ``n`` buildings with the most residents per group and region, numbered from 1.

    A house counts once, with its greatest population and the least address
    among its rows with it.  Ties go to the least address (NULL first), then to
    the least house_id.  Spark keeps the best ``n`` of each region before it
    shuffles, so a region with very many buildings does no harm.
    """
    keys = _keys(by, key)
    best = F.min(F.struct((-F.col("population")).alias("less"), "address"))
    houses = require(df, key, "population").groupBy(*keys, "house_id").agg(best.alias("best"))
    houses = houses.select(*keys, "house_id", "best.address", (-F.col("best.less")).alias("population"))
    order = [F.col("population").desc(), F.col("address").asc_nulls_first(), F.col("house_id").asc()]
    ranks = houses.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranks.where(F.col("rank") <= n).select(*keys, "rank", "house_id", "address", "population")


def housing_stock(df: DataFrame) -> DataFrame:
    """Rows, floor area, residents and area per resident of the country, each region and each locality, per day.

    Names are folded, so that spellings of one place add up; this is done on
    sums per spelling, not on every row.  Areas count if finite and above 0;
    area_per_resident takes only rows that have both an area and residents.
    """
    area = F.when((F.col("square") > 0) & (F.col("square") < float("inf")), F.col("square"))
    people = F.col("population").cast("bigint")
    sums = {
        "n_rows": F.lit(1),
        "total_area": area,
        "residents": people,
        "shared_area": F.when(people.isNotNull(), area),
        "sharing": F.when(area.isNotNull(), people),
    }
    spelled = df.groupBy("snapshot_date", "region", "locality_name").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    places = spelled.withColumns({c: fold_region(c) for c in ("region", "locality_name")})
    levels = [["snapshot_date"], ["snapshot_date", "region"], ["snapshot_date", "region", "locality_name"]]
    totals = places.groupingSets(levels, *levels[-1]).agg(F.grouping_id().alias("summed_up"), *[F.sum(name).alias(name) for name in sums])
    return totals.select(
        "snapshot_date",
        F.when(F.col("summed_up") == 0, "locality").when(F.col("summed_up") == 1, "region").otherwise("country").alias("level"),
        "region", "locality_name", "n_rows", "total_area", "residents",
        (F.col("shared_area") / F.nullif("sharing", F.lit(0))).alias("area_per_resident"),
    )
