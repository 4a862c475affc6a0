"""Files in the shared folder, reached from Python tasks by path or address."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from stocktake.session import job_dir


def file_system(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path inside it."""
    local = re.sub(r"^file:/+", "/", address)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(address)


def read_bytes(address: str) -> bytes:
    """A whole small file, such as a vocabulary."""
    system, path = file_system(address)
    with system.open_input_file(path) as source:
        return source.read()


#: Session setting that bounds the Arrow batches which Python tasks get, and the bound for tasks that read texts.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hands texts to Python tasks a few megabytes at a time, unless the session has a bound of its own.

    A worker keeps about four times the largest batch it ever read, and an
    executor several workers, so Spark's 64 MB add up.
    """
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches one by one, each time giving the memory of used ones back to the system.

    Arrow otherwise keeps it for the worker, also while the worker waits for other tasks.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


class Workspace:
    """Intermediate tables of one run in the shared folder, removed together when it is done."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.folder = job_dir(spark, job)
        self.tables = 0

    def save(self, df: DataFrame) -> DataFrame:
        """``df`` written once and read back."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        if self.tables:
            system, path = file_system(self.folder)
            system.delete_dir(path)
            self.tables = 0
