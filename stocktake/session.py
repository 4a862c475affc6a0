"""Session helpers: shared output folders and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.config import BROADCAST_ROW_LIMIT


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that are not given an output folder write below it, so that their
    results survive the loss of any executor. Only a session that runs in one
    process may go without the setting; it gets a scratch folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir() and re.fullmatch(r"local(\[.*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stocktake-"))
    path = context.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return path.rstrip("/")


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The lasting folder of a job's output for one set of tables.

    It lies below the configured ``spark.checkpoint.dir`` itself, not below the
    session's own part of it, so the next run replaces the output of this one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{root.rstrip('/')}/stocktake/{job}/{hashlib.md5(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/stocktake/{job}/{uuid.uuid4().hex}"


_SMALL_PLANS: dict[tuple[int, tuple[str, ...], int], bool] = {}


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then start from files that every executor can reach, instead
    of repeating the work behind ``df`` or losing it with an executor.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    Lookup tables (bin types, audit groups) are small by nature but are
    still counted first; a larger one is joined by shuffle instead. The
    answer is remembered per query plan and input files, so a lookup used by
    many queries of one session is counted once, and again when it has changed.
    """
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    if key not in _SMALL_PLANS:
        _SMALL_PLANS[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _SMALL_PLANS[key] else df
