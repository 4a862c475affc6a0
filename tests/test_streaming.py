"""Streams over landed files: late rows, restarts, and tables of which a batch rewrites only a part."""

from pyspark.sql import functions as F
from stocktake.streaming.jobs import stream_per_bin_report
from stocktake.streaming.tables import BucketedTable


def test_batch_rewrites_only_its_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), ["k"], buckets=8)
    assert table.latest() is None and table.version() == 0
    table.upsert(spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v")), 1)
    one = spark.createDataFrame([(7, "new")], "k long, v string")
    for _ in range(2):  # the second time as after a failure
        table.upsert(one, 2)
        assert len(list((tmp_path / "data/version=2").glob("bucket=*"))) == 1
        rows = {r["k"]: r["v"] for r in table.latest().collect()}
        assert len(rows) == 100 and [k for k, v in rows.items() if v == "new"] == [7]
    assert [tuple(r) for r in table.matching(one).collect()] == [(7, "new")]
    table.upsert(one.where("false"), 3)
    assert table.version() == 2


def test_half_written_version_is_not_read(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), ["k"], buckets=2)
    table.upsert(spark.createDataFrame([(1, "a")], "k long, v string"), 1)
    # A run that stopped before it wrote the index.
    stray = spark.createDataFrame([(1, "b", 0), (1, "b", 1)], "k long, v string, bucket int")
    stray.write.partitionBy("bucket").parquet(f"{tmp_path}/data/version=2")
    assert [tuple(r) for r in table.latest().collect()] == [(1, "a")]
    table.upsert(spark.createDataFrame([(1, "c")], "k long, v string"), 2)
    assert [tuple(r) for r in table.latest().collect()] == [(1, "c")]
