"""Staged cleaned rows: headed UTF-8 CSV under ``stg/yyyyMMdd``.

Written with a declared schema and read back with the same schema bound by
header name, the staging round-trips exactly: NULL stays apart from the
empty string, text keeps leading and trailing spaces, line breaks and
quotes, and doubles (NaN and infinities included) keep their values.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domlake.schema import CLEAN_SCHEMA, REGISTER_COLUMNS

# Options shared by the writer and the reader: rows end with a line feed,
# quotes inside text are doubled.  The writer puts NULL as an empty unquoted
# field and an empty string as a quoted "".
STAGE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
}

# What the reader calls an empty unquoted field.  Spark compares every value
# with the reader's null marker, so it must be a text the writer never
# writes: a lone NUL character.  A quoted "" then reads as the empty string.
NULL_MARKER = "\u0000"


def day_key(run_date) -> str:
    """``yyyyMMdd`` for a date or an ISO date text."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return run_date.strftime("%Y%m%d")


def stage_path(root: str, run_date) -> str:
    return f"{root.rstrip('/')}/stg/{day_key(run_date)}"


def write_stage(df: DataFrame, root: str, run_date, single_file: bool = False) -> str:
    """Overwrite ``<root>/stg/yyyyMMdd`` with ``df``'s register columns as headed CSV.

    Writes in parallel by default; ``single_file`` coalesces to one file as
    a downstream tool may need.  Returns the stage folder.
    """
    path = stage_path(root, run_date)
    out = df.select(*REGISTER_COLUMNS)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .options(**STAGE_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def read_stage(spark: SparkSession, paths) -> DataFrame:
    """Read staged CSV folders with the cleaned schema declared.

    The header is checked against the schema's names (``enforceSchema``
    off), so a file whose columns are out of order fails instead of
    silently swapping values.  No type inference: ``007`` stays text.
    """
    return (
        spark.read.schema(CLEAN_SCHEMA)
        .options(**STAGE_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .csv(paths)
    )


def read_stage_days(spark: SparkSession, root: str) -> DataFrame:
    """Every staged day under ``<root>/stg``, with ``stage_date`` from its folder name."""
    df = read_stage(spark, f"{root.rstrip('/')}/stg/*")
    day = F.regexp_extract(F.col("_metadata.file_path"), r"/stg/([0-9]{8})/", 1)
    return df.withColumn("stage_date", F.to_date(day, "yyyyMMdd"))
