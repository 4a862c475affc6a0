"""A keyed table kept current by micro-batches, each of which rewrites only the buckets it touches.

Rows lie in buckets by the hash of their key. A batch writes the new content
of its buckets to a folder of its own, and then a new version of the index, which
names the folder that holds each bucket. Readers follow the newest index, so they
see a batch either whole or not at all and never look through old versions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX = "version long, bucket int, written_in long"


class BucketedTable:
    """The table below ``path`` with one row for each value of ``keys``.

    ``bucket_by`` names the keys that choose a row's bucket, all of them by
    default. The number of ``buckets`` must stay the same for a table's lifetime.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], bucket_by: list[str] | None = None, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.bucket_by = bucket_by or keys
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int")

    def _index(self, below: int | None = None) -> tuple[int, dict[int, int]]:
        """The newest version (older than ``below`` when given) and where it finds each bucket."""
        try:
            rows = self.spark.read.schema(INDEX).parquet(f"{self.path}/index")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        if below is not None:
            rows = rows.where(F.col("version") < below)
        newest = rows.agg(F.max("version")).first()[0]
        if newest is None:
            return 0, {}
        # One row for each bucket.
        return newest, {r["bucket"]: r["written_in"] for r in rows.where(F.col("version") == newest).collect()}

    def _read(self, index: dict[int, int]) -> DataFrame | None:
        folders = [f"{self.path}/data/version={version}/bucket={bucket}" for bucket, version in sorted(index.items())]
        return self.spark.read.parquet(*folders) if folders else None

    def version(self) -> int:
        """The number of the newest version, 0 before the first."""
        return self._index()[0]

    def latest(self) -> DataFrame | None:
        """All current rows, or None if there never were any."""
        return self._read(self._index()[1])

    def matching(self, wanted: DataFrame) -> DataFrame | None:
        """The current rows whose ``bucket_by`` columns are in ``wanted``; reads their buckets only."""
        index = self._index()[1]
        touched = [r[0] for r in wanted.select(self._bucket()).distinct().collect()]
        rows = self._read({b: index[b] for b in touched if b in index})
        return rows and rows.join(wanted.select(*self.bucket_by).distinct(), self.bucket_by, "left_semi")

    def upsert(self, changed: DataFrame, version: int) -> None:
        """Adds the rows of ``changed`` or puts them in the place of those with the same key.

        ``changed`` holds each key once and is read several times. Repeating a
        version after a failure starts from the one before it and replaces what
        it had written.
        """
        _, index = self._index(below=version)
        touched = [r[0] for r in changed.select(self._bucket()).distinct().collect()]
        if not touched:
            return
        previous = self._read({b: index[b] for b in touched if b in index})
        merged = changed if previous is None else (
            previous.join(changed.select(*self.keys), self.keys, "left_anti").unionByName(changed))
        (merged.withColumn("bucket", self._bucket()).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/data/version={version}"))
        index |= dict.fromkeys(touched, version)
        rows = [(version, bucket, written_in) for bucket, written_in in index.items()]
        self.spark.createDataFrame(rows, INDEX).coalesce(1).write.mode("append").parquet(f"{self.path}/index")
