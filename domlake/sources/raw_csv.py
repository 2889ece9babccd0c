"""Landed UTF-16 CSV files: read by header name, infer their schema, audit their lines.

The files are headed CSV in UTF-16 with a byte-order mark (either order),
CRLF row ends and quoted fields that may span lines, with a doubled quote
standing for a quote.  Files may list the twelve register columns in any
order, so columns are bound by each file's own header:

1. a cheap probe reads the first line of every file (a few kilobytes each,
   distributed over the files);
2. one Spark CSV scan reads all files positionally, dropping each header;
3. the per-file header (one small row per file) is joined back with a
   size-checked broadcast, and each register column is picked by position.

The scan runs once, and no row is shuffled.  Multi-line CSV cannot be split
inside a file, so one file is one task: land many moderate files rather
than one huge one.
"""

import codecs
import csv
import io
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domlake.operators.joins import join_small
from domlake.schema import RAW_SCHEMA, REGISTER_COLUMNS
from domlake.sources.files import PLAIN, RAW, resolve
from domlake.workspace import checkpoint

ENCODING = "UTF-16"
HEADER_SCHEMA = "file string, header array<string>"

# Probe size for a header line; grows until a line break is found.
HEADER_PROBE_BYTES = 64 * 1024


# Row end of the landed files.  Naming it explicitly also keeps line breaks
# inside quoted fields exactly as written (CRLF stays CRLF).
LINE_END = "\r\n"


def csv_options(encoding: str = ENCODING, escape: str = '"', line_end: str = LINE_END) -> dict:
    """Reader options for the landed files.

    ``escape='"'`` reads a doubled quote inside quotes as one quote; Spark's
    default backslash escape would misread it.
    """
    return {
        "multiLine": "true",
        "encoding": encoding,
        "lineSep": line_end,
        "quote": '"',
        "escape": escape,
        "mode": "PERMISSIVE",
    }


def _records(text: str):
    """The records of a CSV text, whose fields may have any length.

    A line feed or carriage return alone does not end a row, so it is replaced
    by a character that means nothing to the parser.
    """
    csv.field_size_limit((1 << 31) - 1)
    return csv.reader(io.StringIO(re.sub(r"\r(?!\n)|(?<!\r)\n", "\ufffd", text), newline=""))


def _probe_headers(encoding: str):
    def probe(batches):
        for pdf in batches:
            out = []
            for path in pdf["path"]:
                filesystem, p = resolve(path)
                size = HEADER_PROBE_BYTES
                with filesystem.open_input_file(p) as f:
                    total = f.size()
                    while True:
                        data = f.read_at(min(size, total), 0)
                        text = codecs.decode(data[: len(data) - len(data) % 2], encoding.lower(), errors="replace")
                        if LINE_END in text or len(data) >= total:
                            break
                        size *= 4
                header = next(_records(text.split(LINE_END, 1)[0]), [])
                out.append((path, header))
            yield pd.DataFrame(out, columns=["file", "header"])

    return probe


def list_files(spark: SparkSession, paths) -> DataFrame:
    """Every file under ``paths``; only paths are read, never contents."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths).select("path")


def read_headers(spark: SparkSession, paths, encoding: str = ENCODING) -> DataFrame:
    """Per file: its header fields, in file order."""
    return list_files(spark, paths).mapInPandas(_probe_headers(encoding), HEADER_SCHEMA)


def _width(headers: DataFrame) -> int:
    """Fields of the widest header; later fields of a line belong to no column."""
    return max(headers.agg(F.max(F.size("header"))).first()[0] or 0, 1)


def _positional(spark: SparkSession, paths, encoding: str, escape: str, width: int) -> DataFrame:
    columns = [f"_c{i}" for i in range(width)]
    schema = ", ".join(f"{c} string" for c in columns)
    return (
        spark.read.schema(schema)
        .options(**csv_options(encoding, escape))
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("recursiveFileLookup", "true")
        .csv(paths)
        .select(file_path().alias("file"), F.array(*columns).alias("_fields"))
    )


def _by_header(col: str):
    return F.get(F.col("_fields"), F.array_position(F.col("header"), F.lit(col)).cast("int") - 1)


def read_raw(
    spark: SparkSession, paths, encoding: str = ENCODING, escape: str = '"', raw_root: str = None, partitions: int = None
) -> DataFrame:
    """Read landed CSV files into the raw twelve-column schema, plus ``raw_path``.

    Fields are bound by header name; an empty field is NULL, a line of commas
    only is an all-NULL row, a blank line gives no row, missing trailing
    fields are NULL and extra fields are dropped.  ``house_id``, latitude and
    longitude are parsed (unparsable values give NULL); text stays untrimmed.
    ``raw_path`` is the file path relative to ``raw_root`` when given.

    A multi-line CSV file is read by one task; when a few large files hold
    the day, ``partitions`` spreads the parsed rows over that many tasks for
    the work that follows (one round-robin shuffle).
    """
    headers = checkpoint(read_headers(spark, paths, encoding))
    rows = _positional(spark, paths, encoding, escape, _width(headers))
    bound = join_small(rows, headers, "file")
    cols = []
    for field in RAW_SCHEMA.fields:
        text = _by_header(field.name)
        cols.append((text if field.dataType.simpleString() == "string" else text.try_cast(field.dataType)).alias(field.name))
    out = bound.select(*cols, _relative(F.col("file"), raw_root).alias("raw_path"))
    return out.repartition(partitions) if partitions else out


def read_texts(spark: SparkSession, paths, columns, raw_root: str = None) -> DataFrame:
    """The fields of ``columns`` as they stand in the files, with ``raw_path`` and ``record_no``.

    Records count from 1 in the order of their file; blank lines are none.
    """
    headers = checkpoint(read_headers(spark, paths))
    # One task reads a whole file, so ids that increase within a task follow its order.
    rows = checkpoint(_positional(spark, paths, ENCODING, '"', _width(headers)).withColumn("_id", F.monotonically_increasing_id()))
    bound = join_small(rows, headers.join(rows.groupBy("file").agg(F.min("_id").alias("_first")), "file"), "file")
    number = (F.col("_id") - F.col("_first") + 1).alias("record_no")
    return bound.select(_relative(F.col("file"), raw_root).alias("raw_path"), number, *[_by_header(c).alias(c) for c in columns])


def typed(texts: DataFrame) -> DataFrame:
    """``texts`` with the register columns it has in the types of raw rows; what cannot be read is NULL."""
    kinds = {f.name: f.dataType for f in RAW_SCHEMA.fields if f.name in texts.columns}
    return texts.withColumns({c: F.col(c).try_cast(kind) for c, kind in kinds.items()})


def file_path():
    """The scanned file's path, decoded to match the file listing.

    Spark percent-encodes the scan's file path the way a URI does; '+' is
    kept literal, so it is protected before decoding.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _relative(file_col, root):
    """Path of a file relative to ``root`` (the whole path when ``root`` is None)."""
    if root is None:
        return file_col
    _, root_path = resolve(root)
    marker = "/" + root_path.strip("/") + "/"
    start = F.instr(file_col, marker)
    below = F.when(start > 0, F.substr(file_col, start + F.lit(len(marker)))).otherwise(file_col)
    named = F.concat(F.lit(RAW), F.replace(F.substr(below, F.lit(len(PLAIN) + 1)), F.lit("/+"), F.lit("/")))
    return F.when(below.startswith(PLAIN), named).otherwise(below)


INT_PATTERN = r"^[+-]?[0-9]+\z"
# Digits with an optional fraction, one side of which may be empty, and exponent; or NaN or Infinity.
FLOAT_PATTERN = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\z"


def describe_schema(spark: SparkSession, paths, encoding: str = ENCODING, escape: str = '"', raw_root: str = None) -> DataFrame:
    """Inferred type of every header column of every file, one row per column.

    The type is the narrowest of int, bigint, double and string that reads
    every non-empty value of the column in that file; a column without any
    value is string.  One aggregation per file computes all columns' flags.
    """
    found = checkpoint(read_headers(spark, paths, encoding))
    width = _width(found)
    rows = _positional(spark, paths, encoding, escape, width)
    aggs = []
    for i in range(width):
        v = F.get(F.col("_fields"), i)
        is_int = v.rlike(INT_PATTERN) & v.try_cast("int").isNotNull()
        is_long = v.rlike(INT_PATTERN) & v.try_cast("bigint").isNotNull()
        is_double = v.rlike(FLOAT_PATTERN)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.bool_and(v.isNull() | is_int).alias(f"i{i}"),
            F.bool_and(v.isNull() | is_long).alias(f"l{i}"),
            F.bool_and(v.isNull() | is_double).alias(f"d{i}"),
        ]
    flags = rows.groupBy("file").agg(*aggs)
    per_col = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.when(F.col(f"n{i}") == 0, "string")
                    .when(F.col(f"i{i}"), "int")
                    .when(F.col(f"l{i}"), "bigint")
                    .when(F.col(f"d{i}"), "double")
                    .otherwise("string")
                    .alias("type"),
                )
                for i in range(width)
            ]
        )
    )
    typed = flags.select("file", per_col.alias("c")).select("file", "c.*")
    headers = found.select("file", F.posexplode("header").alias("_pos", "name"))
    headers = headers.select("file", (F.col("_pos") + 1).alias("position"), "name")
    out = headers.join(typed, ["file", "position"], "left").withColumn("type", F.coalesce("type", F.lit("string")))
    return out.select(_relative(F.col("file"), raw_root).alias("raw_path"), F.col("position").cast("int"), "name", "type")


def audit_text(data: bytes, expected=REGISTER_COLUMNS, encoding: str = ENCODING):
    """Line statistics of one CSV member's bytes.

    Returns (n_rows, n_short, n_long, n_empty, n_blank, header_reordered);
    only CRLF outside quotes ends a line.
    """
    reader = _records(data.decode(encoding.lower(), errors="replace"))
    header = next(reader, [])
    n_rows = n_short = n_long = n_empty = n_blank = 0
    width = len(header)
    for rec in reader:
        if not rec:
            n_blank += 1
            continue
        n_rows += 1
        if len(rec) < width:
            n_short += 1
        elif len(rec) > width:
            n_long += 1
        if all(field == "" for field in rec):
            n_empty += 1
    return n_rows, n_short, n_long, n_empty, n_blank, list(header) != list(expected)


AUDIT_SCHEMA = "archive_path string, n_rows bigint, n_short bigint, n_long bigint, n_empty bigint, n_blank bigint, header_reordered boolean"


def _audit_members(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["archive_path"], pdf["content"]):
            out.append((path, *audit_text(content)))
        yield pd.DataFrame(out, columns=["archive_path", "n_rows", "n_short", "n_long", "n_empty", "n_blank", "header_reordered"])


def audit_members(members: DataFrame) -> DataFrame:
    """Line audit of extracted members (archive_path, content), one row per archive."""
    return members.select("archive_path", "content").mapInPandas(_audit_members, AUDIT_SCHEMA)
