"""Where jobs write their intermediate and output tables.

Jobs that write (the raw zone, staged CSV, mart copies, streaming state)
need a folder every executor can reach.  The cluster names one in
``spark.checkpoint.dir``; each run takes a fresh sub-folder of it, so runs
never overwrite each other's files and nothing machine-local is used.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a folder.

    The folder named by ``spark.checkpoint.dir`` is used.  In local mode,
    where the driver is the only machine, an unset folder is replaced by a
    fresh temporary one; on a cluster it must be configured.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    else:
        raise RuntimeError("spark.checkpoint.dir is not set: configure a folder all executors share")


def checkpoint(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` (written to the shared folder), cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``."""
    ensure_checkpoint_dir(spark)
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/domlake/{name}-{uuid.uuid4().hex[:12]}"
