"""A one-row-per-building current table fed by landed snapshot rows as a stream.

Stored state, all Parquet under one folder:

- ``rows``: distinct accepted register rows with their load and day,
  partitioned by house bucket and batch id;
- ``files``: a narrow index (file, load, house, day), partitioned by file bucket
  and batch id, and ``loads``: one row per landed load;
- ``current`` and ``conflicts``: the results, partitioned by house bucket.

Per micro-batch, which may hold any number of loads:

1. the batch's rows are cleaned, fitted to the mart (rejected rows
   dropped) and written under the batch's id, so a batch replayed after a
   failure overwrites exactly its own output;
2. a house that the batch brings for a later day than is known of it is decided
   by the batch's rows alone; one brought for an earlier day stays as it is;
3. only where the deciding day itself may have changed - more rows came for it,
   or a reload replaces the file that gave it - are all stored rows of the
   house looked at, those of each file's latest load counting;
4. a house takes the row of its greatest snapshot day, exact repeats
   collapsing; if that day holds differing rows, it is a conflict;
5. only the buckets of houses that change are rewritten in ``current`` and
   ``conflicts`` (dynamic partition overwrite), after a reliable checkpoint
   cuts the read-before-write.

A late file with an older day cannot win over a newer day, houses missing
from later days keep their last row, and the result is the same in any
arrival order, because every decision follows from the stored rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from domlake.operators.cleaning import clean, split_conformed
from domlake.operators.joins import join_small, stored_small
from domlake.plans.current import CURRENT_COLUMNS, deciding_rows, split_conflicts
from domlake.schema import CLEAN_SCHEMA, REGISTER_COLUMNS
from domlake.sources.files import exists
from domlake.sources.partitioned import replace_partitions
from domlake.workspace import checkpoint

# Hash buckets of house_id (current table, stored rows) and of source_file
# (file index).  A batch rewrites only the buckets it touches; size this so a
# bucket holds a few hundred megabytes at the register's full size.
BUCKETS = 16
LOAD_KEYS = ["source_file", "loaded_at"]

CURRENT_STORED = T.StructType(
    CLEAN_SCHEMA.fields + [T.StructField("as_of_date", T.DateType()), T.StructField("hb", T.IntegerType())]
)
ROWS_STORED = T.StructType(
    CLEAN_SCHEMA.fields
    + [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("hb", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
FILES_STORED = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("house_id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("fb", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
LOADS_STORED = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType()), T.StructField("batch_id", T.LongType())]
)
CONFLICTS_STORED = T.StructType(
    [
        T.StructField("house_id", T.LongType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("hb", T.IntegerType()),
    ]
)


def bucket_of(col: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def accepted_rows(batch: DataFrame) -> DataFrame:
    """Distinct accepted register rows of a batch, with their load and day."""
    accepted, _ = split_conformed(clean(batch))
    return accepted.select(*REGISTER_COLUMNS, "snapshot_date", *LOAD_KEYS).distinct()


def _in_buckets(df: DataFrame, col: str, buckets) -> DataFrame:
    return df.where(F.col(col).isin(buckets))


def _changes(came: DataFrame, replaced: DataFrame, known: DataFrame) -> DataFrame:
    """Houses that a batch can change; ``again`` is true for those that need all their stored rows.

    ``came`` has the days of the batch's rows, ``replaced`` those of earlier rows from
    the same files, and ``known`` the deciding day of each house before the batch.
    """
    newest = [days.groupBy("house_id").agg(F.max(day).alias(name)) for days, day, name in (
        (came, "snapshot_date", "came"), (replaced, "snapshot_date", "replaced"), (known, "as_of_date", "known")
    )]
    days = newest[0].join(newest[1], "house_id", "full").join(newest[2], "house_id", "left")
    first = F.col("known").isNull() & F.col("replaced").isNull()
    newer = F.coalesce(first | (F.col("came") > F.col("known")), F.lit(False))
    # After a stop between the two results' writes, a house may be missing from both.
    undone = F.col("replaced").isNotNull() & (F.col("known").isNull() | (F.col("replaced") >= F.col("known")))
    again = ~newer & (undone | F.coalesce(F.col("came") == F.col("known"), F.lit(False)))
    return days.select("house_id", again.alias("again"), newer.alias("newer")).where("again or newer").drop("newer")


def _batch_writer(state: str, buckets: int):
    rows_path, files_path, loads_path = f"{state}/rows", f"{state}/files", f"{state}/loads"
    current_path, conflicts_path = f"{state}/current", f"{state}/conflicts"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = accepted_rows(batch).withColumn("hb", bucket_of("house_id", buckets)).withColumn("batch_id", F.lit(batch_id))
        replace_partitions(new, rows_path, "hb", "batch_id")
        stored = spark.read.schema(ROWS_STORED).parquet(rows_path)
        new = stored.where(F.col("batch_id") == batch_id)
        index = new.select(*LOAD_KEYS, "house_id", "snapshot_date").distinct().withColumn("fb", bucket_of("source_file", buckets))
        replace_partitions(index.withColumn("batch_id", F.lit(batch_id)), files_path, "fb", "batch_id")
        # Loads without an accepted row count too: they replace what the file held before.
        loads = checkpoint(batch.select(*LOAD_KEYS).distinct())
        replace_partitions(loads.withColumn("batch_id", F.lit(batch_id)), loads_path, "batch_id")

        touched = loads.select("source_file").distinct().withColumn("fb", bucket_of("source_file", buckets))
        touched_fb = sorted({r.fb for r in touched.select("fb").distinct().collect()})
        if not touched_fb:
            return
        latest = spark.read.schema(LOADS_STORED).parquet(loads_path).groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
        latest = stored_small(latest)
        new = new.join(latest, LOAD_KEYS, "left_semi")
        files = _in_buckets(spark.read.schema(FILES_STORED).parquet(files_path), "fb", touched_fb).where(F.col("batch_id") < batch_id)
        replaced = join_small(files, touched.select("source_file"), "source_file", "left_semi")
        results = [(conflicts_path, CONFLICTS_STORED), (current_path, CURRENT_STORED)]
        known = spark.createDataFrame([], "house_id bigint, as_of_date date")
        for path, schema in results:
            if exists(path):
                known = known.union(spark.read.schema(schema).parquet(path).select("house_id", "as_of_date"))
        affected = checkpoint(_changes(new, replaced, known).withColumn("hb", bucket_of("house_id", buckets)))
        touched_hb = affected.select("hb", "again").distinct().collect()
        hot, reread = sorted({r.hb for r in touched_hb}), sorted({r.hb for r in touched_hb if r.again})
        if not hot:
            return

        live = new.join(affected.where("not again"), "house_id", "left_semi")
        if reread:
            before = _in_buckets(stored, "hb", reread).join(latest, LOAD_KEYS, "left_semi")
            live = live.union(join_small(before, affected.where("again").select("house_id"), "house_id", "left_semi").select(live.columns))
        fresh, fresh_conflicts = split_conflicts(checkpoint(deciding_rows(live, "snapshot_date")))

        # One marker row (NULL house_id) per rewritten bucket, so a bucket that
        # ends up empty is still replaced; readers drop the markers.
        markers = spark.createDataFrame([(b,) for b in hot], "hb int")

        # Conflicts come first: a house is then in one of the results whenever the job stops.
        for (path, schema), part in zip(results, (fresh_conflicts, fresh)):
            cols = [f.name for f in schema.fields]
            out = part.withColumn("hb", bucket_of("house_id", buckets)).select(*cols)
            if exists(path):
                old = _in_buckets(spark.read.schema(schema).parquet(path), "hb", hot).where(F.col("house_id").isNotNull())
                out = old.join(affected.select("house_id"), "house_id", "left_anti").select(*cols).unionByName(out)
            replace_partitions(checkpoint(out.unionByName(markers, allowMissingColumns=True)), path, "hb")

    return write


def start(rows: DataFrame, state: str, checkpoint: str, available_now: bool = True, buckets: int = BUCKETS, name: str = None) -> StreamingQuery:
    """Start maintaining ``<state>/current`` from the landed-rows stream ``rows``.

    Conflicting houses are written to ``<state>/conflicts``.
    """
    writer = rows.writeStream.foreachBatch(_batch_writer(state, buckets)).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current(spark, state: str) -> DataFrame:
    """The current table: one row per accepted house."""
    stored = spark.read.schema(CURRENT_STORED).parquet(f"{state}/current")
    return stored.where(F.col("house_id").isNotNull()).select(*CURRENT_COLUMNS)


def read_conflicts(spark, state: str) -> DataFrame:
    """Houses left out of the current table because their deciding day disagrees."""
    stored = spark.read.schema(CONFLICTS_STORED).parquet(f"{state}/conflicts")
    return stored.where(F.col("house_id").isNotNull()).drop("hb")
