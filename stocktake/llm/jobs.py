"""Ready-to-run jobs: each reads the tables under one folder with default settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm import (bpe, exact_dedup, filter_audit, line_dedup, merkle, near_dedup, packing, suffix_dedup, top_k,
                           toxicity, url_filter, warc)

#: Web addresses to judge by: host, path and verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: Labels that the toxicity chain learns, in this order.
CATEGORIES = ["quality", "toxic"]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return bpe.token_digests(_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the address rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), rules)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents; the newest, with the largest id, stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"), keep="largest")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archive_pages(_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return top_k.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def toxicity_chain(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityChain:
    """The classifiers trained on the labelled ones of ``docs``."""
    return toxicity.train_chain(docs, _table(spark, tables_dir, "labels"), CATEGORIES)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of all documents."""
    docs = _table(spark, tables_dir, "documents")
    return toxicity.toxic_documents(docs, toxicity_chain(spark, docs, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages of every document that repeat an earlier one."""
    return suffix_dedup.repeated_passages(_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every quality filter removes from each source, in every order of the filters."""
    return filter_audit.filter_interactions(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, tried on copies of which about a seventh are altered."""
    docs = _table(spark, tables_dir, "documents")

    def leaf(n_chars: Column) -> Column:
        return merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    one_more = F.col("n_chars").cast("decimal(20,0)") + 1
    leaves = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("id"), leaf(F.col("n_chars")).alias("digest"),
                         F.when(altered, leaf(one_more)).alias("claim"))
    return merkle.checked(leaves).withColumnRenamed("id", "doc_id")


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that it shares with later ones."""
    kept = line_dedup.dedup_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
