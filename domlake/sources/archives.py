"""Inbox archives: list, extract and land their first members in the raw zone.

An archive is one row (path, snapshot day, arrival time, the whole ZIP as
bytes).  Work is parallel across archives: the Parquet scan already splits
the table into tasks of bounded bytes, and every step below runs inside
those tasks with ``mapInPandas``.  Member bytes are never shuffled: the
small per-path decisions are made on metadata and broadcast back.
"""

import io
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domlake.operators.joins import join_small
from domlake.sources.files import resolve, scan_path
from domlake.workspace import checkpoint

DIRECTORY_SCHEMA = "archive_path string, n_members int, first_member string, member_bytes bigint, error string"
MEMBER_SCHEMA = "archive_path string, member string, content binary"
LANDED_SCHEMA = "archive_path string, raw_path string, n_bytes bigint"


# What reading a damaged, encrypted or oddly packed archive can raise.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError)


def _first(content):
    """Number of entries, name and bytes of the first one, and what is wrong with the archive.

    What is known before the damage is kept.  A folder has no bytes.
    """
    n, name = 0, None
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = archive.infolist()
        if not entries:
            return 0, None, None, "empty"
        n, name = len(entries), entries[0].filename
        return n, name, archive.read(entries[0]), "the first entry is a folder" if entries[0].is_dir() else None
    except UNREADABLE as exc:
        return n, name, None, f"unreadable: {exc}"


def _directory(batches):
    """Entries per archive, and name and size of the first, which is read to find damage."""
    for pdf in batches:
        out = []
        for path, content in zip(pdf["archive_path"], pdf["content"]):
            n, name, data, error = _first(content)
            out.append((path, n, name, None if data is None else len(data), error))
        yield pd.DataFrame(out, columns=["archive_path", "n_members", "first_member", "member_bytes", "error"]).astype({"member_bytes": "Int64"})


def _first_members(batches):
    """The first member, in archive order, of each archive from which it can be read."""
    for pdf in batches:
        found = ((path, *_first(content)[1:3]) for path, content in zip(pdf["archive_path"], pdf["content"]))
        yield pd.DataFrame([x for x in found if x[2] is not None], columns=["archive_path", "member", "content"])


def read_inbox(spark, path: str) -> DataFrame:
    """ZIP files stored under ``path`` (``.../yyyyMMdd/<name>.zip``) in the archive layout.

    The snapshot day comes from the dated folder, the arrival time from the
    file's modification time.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    day = F.regexp_extract(F.col("path"), r"/([0-9]{8})/[^/]+$", 1)
    return files.select(
        F.col("path").alias("archive_path"),
        F.to_date(day, "yyyyMMdd").alias("snapshot_date"),
        F.col("modificationTime").alias("received_at"),
        "content",
    )


def directory(archives: DataFrame) -> DataFrame:
    """Per archive: members, first member name and size, or why it cannot be used."""
    facts = archives.select("archive_path", "content").mapInPandas(_directory, DIRECTORY_SCHEMA)
    return archives.drop("content").join(facts, "archive_path")


def unsafe_name(member):
    """True when a member name is absolute or has a '..' segment."""
    m = F.col(member) if isinstance(member, str) else member
    return m.startswith("/") | m.startswith("\\") | m.rlike(r"^[A-Za-z]:") | F.array_contains(F.split(m, r"[\\/]"), "..")


def extract_archives(archives: DataFrame):
    """First member of each archive, and the archives that have none.

    Returns ``(members, errors)``: ``members`` has (archive_path, member,
    content) for every archive with at least one entry, unsafe names
    included (refusing them is the landing's duty); ``errors`` lists each
    empty or unreadable archive with the reason.  Later entries are ignored.
    """
    members = archives.select("archive_path", "content").mapInPandas(_first_members, MEMBER_SCHEMA)
    errors = directory(archives).where(F.col("error").isNotNull()).select("archive_path", "error")
    return members, errors


def raw_path_of(member, day="snapshot_date"):
    """``raw/yyyyMMdd/<member>`` for a member landed for snapshot ``day``."""
    return F.concat(F.lit("raw/"), F.date_format(F.col(day), "yyyyMMdd"), F.lit("/"), F.col(member))


def landing_plan(archives: DataFrame) -> DataFrame:
    """Per archive: its first member, target raw path, status and whether it wins its path.

    status is 'empty', 'unreadable', 'unsafe_name' or 'landed'.  When
    several archives land on one path, the later received one (ties: the
    greater archive path) is the one whose bytes the file holds.
    """
    d = directory(archives)
    status = (
        F.when(F.col("error") == "empty", F.lit("empty"))
        .when(F.col("error").isNotNull(), F.lit("unreadable"))
        .when(unsafe_name("first_member"), F.lit("unsafe_name"))
        .otherwise(F.lit("landed"))
    )
    plan = d.withColumn("status", status).withColumn(
        "raw_path", F.when(F.col("status") == "landed", raw_path_of("first_member"))
    )
    winners = (
        plan.where(F.col("status") == "landed")
        .groupBy("raw_path")
        .agg(F.max(F.struct("received_at", "archive_path"))["archive_path"].alias("archive_path"))
        .withColumn("wins", F.lit(True))
    )
    return join_small(plan, winners, ["raw_path", "archive_path"], "left").withColumn(
        "wins", F.coalesce("wins", F.lit(False))
    )


def _writer(root: str):
    def write(batches):
        filesystem, base = resolve(root)
        base = base.rstrip("/")
        for pdf in batches:
            out = []
            for path, content, raw_path in zip(pdf["archive_path"], pdf["content"], pdf["raw_path"]):
                data = _first(content)[2]
                for name in dict.fromkeys([raw_path, scan_path(raw_path)]):
                    filesystem.create_dir(f"{base}/{name}".rsplit("/", 1)[0], recursive=True)
                    with filesystem.open_output_stream(f"{base}/{name}") as f:
                        f.write(data)
                out.append((path, raw_path, len(data)))
            yield pd.DataFrame(out, columns=["archive_path", "raw_path", "n_bytes"])

    return write


def land_raw(archives: DataFrame, root: str):
    """Land the first member of every usable archive at ``<root>/raw/yyyyMMdd/<member>``.

    Each stored file is the member's exact bytes, replacing any earlier
    file.  Only the winning archive of each path is written, so concurrent
    tasks never race on a file, and a retried task rewrites identical bytes.
    Returns ``(plan, manifest)``: the per-archive plan (see
    ``landing_plan``) and one row per written path with its size.
    """
    # The plan is metadata only (one small row per archive); checkpointing it
    # means the archives' bytes are opened for their directories once, not
    # once for the writes and again for the returned plan.
    plan = checkpoint(landing_plan(archives))
    return plan, write_members(archives, plan.where("wins"), root)


def write_members(archives: DataFrame, chosen: DataFrame, root: str) -> DataFrame:
    """Write the first members of the ``chosen`` archives to their raw_path; one row per file written."""
    to_write = join_small(archives.select("archive_path", "content"), chosen.select("archive_path", "raw_path"), "archive_path")
    return to_write.mapInPandas(_writer(root), LANDED_SCHEMA)
