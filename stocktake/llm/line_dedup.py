"""Repeated lines: menus, notices and other lines that many documents share stay in one of them.

Everything runs on Spark's own functions, without Python workers.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.session import saved

#: Stripped at both ends of a line before it is compared.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Shared lines, the most frequent ones, that are joined by broadcast.
HOT_LINES = 1000


def normalised(line: Column) -> Column:
    """The line without outer white space, A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.length(bare) == F.octet_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(id, version, pos, h1, h2)`` of every line of ``docs`` (id, version, text) that is long enough."""
    lines = docs.select("id", "version", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    keys = lines.withColumn("key", normalised(F.col("line"))).where(F.length("key") >= min_chars)
    # Two independent 64-bit hashes: single ones would collide among billions of lines.
    return keys.select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``(id, n_lines, n_dropped, text)`` of every row, ``text`` without lines that other documents repeat.

    Lines are compared without outer white space and with A-Z in lower case.
    One of at least ``min_chars`` characters that at least ``min_docs``
    documents hold stays only in the document with the largest id, there as
    often as it occurs. All other lines stay as they are, in their order.

    A null text is an empty one, and an empty text is one empty line. Rows that
    repeat an id count as one document. Rows without an id keep all lines and
    count for no other document. Other columns are not read.

    Texts are split and hashed once, and the hashes are kept in the shared
    folder. Only these are counted and joined; a text moves once, to meet the
    places of its dropped lines. The most frequent lines are joined by broadcast, so
    none of them gathers in one task however many documents hold it.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    lines = saved(hashed_lines(rows.where(F.col("id").isNotNull()), min_chars), "line-hashes")
    shared = (lines.groupBy("h1", "h2").agg(F.count_distinct("id").alias("docs"), F.max("id").alias("keeper"))
              .where(F.col("docs") >= min_docs))
    hot = F.broadcast(shared.orderBy(F.desc("docs"), "h1", "h2").limit(HOT_LINES).select("h1", "h2", "keeper"))
    elsewhere = F.col("id") < F.col("keeper")
    places = ["id", "version", "pos"]
    dropped = (lines.join(hot, ["h1", "h2"]).where(elsewhere).select(places)
               .union(lines.join(hot, ["h1", "h2"], "left_anti")
                      .join(shared.select("h1", "h2", "keeper"), ["h1", "h2"]).where(elsewhere).select(places))
               .groupBy("id", "version").agg(F.collect_set("pos").alias("dropped")))

    def without_dropped(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
        return F.array_join(F.transform(kept, lambda pos: F.get(lines, pos)), "\n")

    # A one-element array binds the split text to a name, so that it is split once and not for every line.
    joined = F.transform(F.array(F.split("text", "\n", -1)), without_dropped)[0]
    return rows.join(dropped, ["id", "version"], "left").select(
        F.col("id").alias(id_col), F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(joined).alias("text"))
