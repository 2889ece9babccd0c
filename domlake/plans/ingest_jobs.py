"""Inbox jobs: extract archives, land members in the raw zone, read and audit the CSV.

Jobs that write files run their side effects exactly once (an action that
writes the result table), then return that stored result, so collecting the
returned DataFrame twice never repeats the writes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domlake.operators.joins import join_small
from domlake.sources.files import scan_folders
from domlake.plans.tables import archives
from domlake.sources import archives as arc
from domlake.sources.raw_csv import audit_members, describe_schema, read_raw
from domlake.workspace import checkpoint, run_dir


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def land(spark: SparkSession, inbox: DataFrame, run: str):
    """Land every usable archive of ``inbox`` in the lake ``<run>/lake``.

    Returns ``(plan, manifest)``, both stored under ``run``.
    """
    plan, manifest = arc.land_raw(inbox, f"{run}/lake")
    manifest = _store(manifest, f"{run}/manifest")
    plan = _store(plan, f"{run}/plan")
    return plan, manifest


def zip_extract(spark: SparkSession, tables: str) -> DataFrame:
    """First member (name and exact bytes) of every inbox archive that has one.

    Empty or unreadable archives give no row; they are written to an
    ``errors`` side output and the others are still processed.
    """
    run = run_dir(spark, "zip_extract")
    members, errors = arc.extract_archives(archives(spark, tables))
    _store(errors, f"{run}/errors")
    return _store(members, f"{run}/members")


def raw_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Land first members at raw/yyyyMMdd/<member> and list each stored file with its size.

    Unsafe member names are not landed; they are written to a ``refused``
    side output.
    """
    run = run_dir(spark, "raw_landing")
    plan, manifest = land(spark, archives(spark, tables), run)
    _store(plan.where(F.col("status") == "unsafe_name").select("archive_path", "first_member"), f"{run}/refused")
    return manifest.select(F.col("raw_path").alias("path"), "n_bytes")


def archive_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Per inbox archive: its first member, where it landed, its size and status."""
    run = run_dir(spark, "archive_ingest")
    plan, _ = land(spark, archives(spark, tables), run)
    landed = F.col("status") == "landed"
    return plan.select(
        "archive_path",
        F.col("first_member").alias("member"),
        "raw_path",
        F.when(landed, F.col("member_bytes")).alias("n_bytes"),
        "status",
    )


def archive_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Classify every inbox archive: ok, empty, unsafe (name), extra members, duplicate copy.

    ``duplicate_of`` compares SHA-256 digests and lengths of the whole
    archive bytes; ``n_rows`` counts the data rows of the first member of
    usable archives.  Archives that are damaged or begin with a folder are
    classified by what is known of them; a ``damaged`` side output has the reason.
    """
    inbox = archives(spark, tables)
    d = checkpoint(arc.directory(inbox))
    _store(d.where("error <> 'empty'").select("archive_path", "error"), f"{run_dir(spark, 'archive_audit')}/damaged")
    status = (
        F.when(F.col("n_members") == 0, F.lit("empty"))
        .when(arc.unsafe_name("first_member"), F.lit("unsafe"))
        .otherwise(F.lit("ok"))
    )
    d = d.withColumn("status", status)
    digests = inbox.select(
        "archive_path", "received_at", F.sha2("content", 256).alias("_sha"), F.length("content").alias("_len")
    )
    first_copy = digests.groupBy("_sha", "_len").agg(
        F.min(F.struct("received_at", "archive_path"))["archive_path"].alias("_first")
    )
    dup = join_small(digests, first_copy, ["_sha", "_len"]).select(
        "archive_path", F.when(F.col("_first") != F.col("archive_path"), F.col("_first")).alias("duplicate_of")
    )
    ok = d.where(F.col("status") == "ok").select("archive_path")
    members, _ = arc.extract_archives(join_small(inbox, ok, "archive_path", "left_semi"))
    rows = audit_members(members).select("archive_path", "n_rows")
    out = d.join(dup, "archive_path", "left").join(rows, "archive_path", "left")
    return out.select(
        "archive_path",
        "snapshot_date",
        F.coalesce("n_members", F.lit(0)).cast("int").alias("n_members"),
        "first_member",
        "status",
        F.greatest(F.coalesce("n_members", F.lit(0)) - 1, F.lit(0)).cast("int").alias("extra_members"),
        "duplicate_of",
        F.when(F.col("status") == "ok", F.col("n_rows")).cast("bigint").alias("n_rows"),
    )


def csv_line_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per usable archive member: short, long, all-empty and blank lines, and header order."""
    inbox = archives(spark, tables)
    d = checkpoint(arc.directory(inbox))
    ok = d.where(F.col("error").isNull() & ~arc.unsafe_name("first_member")).select("archive_path")
    members, _ = arc.extract_archives(join_small(inbox, ok, "archive_path", "left_semi"))
    return audit_members(members)


def _landed_raw(spark: SparkSession, tables: str, name: str):
    run = run_dir(spark, name)
    land(spark, archives(spark, tables), run)
    return f"{run}/lake"


def csv_scan_utf16(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed CSV member read into the raw twelve-column schema, bound by header name."""
    lake = _landed_raw(spark, tables, "csv_scan_utf16")
    return read_raw(spark, scan_folders(lake, "raw"), raw_root=lake)


def schema_report(spark: SparkSession, tables: str) -> DataFrame:
    """Inferred type of every header column of every landed CSV file."""
    lake = _landed_raw(spark, tables, "schema_report")
    return describe_schema(spark, scan_folders(lake, "raw"), raw_root=lake)
