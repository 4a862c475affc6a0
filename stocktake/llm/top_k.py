"""Exact k nearest vectors by integer inner product.

Every query is scored against every vector, and no score is kept. Score
histograms, added up over all tasks, locate the interval of each query's k-th
best score; the next round divides that interval again. When the interval is a
single score or holds few vectors, one last pass keeps the scores from there on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.session import saved

BINS_LOG2 = 10
#: Vectors and queries that one task holds at a time, and queries scored at once.
VECTORS_PER_GROUP, QUERIES_PER_GROUP, QUERIES_AT_ONCE = 50_000, 10_000, 64
#: Scores beyond this stop the job; larger components count as this.
LARGEST_BITS = 61
#: With smaller sums of squares, all components fit an int.
SMALL_SQUARE = 1 << 60
#: A query is settled once at most this many times k vectors may be among its best.
ENOUGH = 4


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, v array<long>)`` of the vectors without null or non-finite components."""
    usable = F.col(vector_col).isNotNull() & ~F.exists(
        F.col(vector_col), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    most = float(1 << LARGEST_BITS)
    whole = F.transform(F.col(vector_col), lambda x: F.floor(
        F.greatest(F.lit(-most), F.least(F.lit(most), x.cast("double") * scale))).cast("long"))
    return vectors.filter(usable).select(F.col(id_col).cast("long").alias("id"), whole.alias("v"))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _scores(queries: pa.Table, vectors: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Scores of a few queries at a time, and which pairs count: all but a query with itself."""
    size = queries["size"][0].as_py()
    left, right = _matrix(queries["v"], size), _matrix(vectors["v"], size)
    largest = size * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    if largest < 1 << 53:
        left, right = left.astype(float), right.astype(float)  # exact and much faster
    query_ids, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
    for a in range(0, len(left), QUERIES_AT_ONCE):
        part = slice(a, a + QUERIES_AT_ONCE)
        other = query_ids[part, None] != ids
        if largest >= 1 << LARGEST_BITS:
            about = np.abs(left[part].astype(float) @ right.T.astype(float))
            if about[other].max(initial=0) >= 1 << LARGEST_BITS:
                raise OverflowError(f"a score is beyond 2^{LARGEST_BITS}")
        yield part, (left[part] @ right.T).astype(np.int64), other


def histogram(queries: pa.Table, vectors: pa.Table) -> pa.Table:
    """Count of scores per query and bin of the query's interval."""
    found = [np.empty((3, 0), np.int64)]
    low, shift, width = (queries[name].to_numpy() for name in ("low", "shift", "width"))
    for part, scores, other in _scores(queries, vectors) if len(queries) and len(vectors) else ():
        scores -= low[part, None]
        row, column = np.nonzero(other & (scores >= 0) & (scores < width[part, None]))
        bins = scores >> shift[part, None]
        counts = np.bincount(row << BINS_LOG2 | bins[row, column])
        used = np.flatnonzero(counts)
        found.append(np.stack([queries["id"].to_numpy()[part][used >> BINS_LOG2], used & (1 << BINS_LOG2) - 1, counts[used]]))
    return pa.table(list(np.concatenate(found, axis=1)), ["query_id", "bin", "n"])


def best(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The k best vectors of a group for each query, from the query's lowest score on."""
    def select(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        low = queries["low"].to_numpy()
        for part, scores, other in _scores(queries, vectors) if len(queries) and len(vectors) else ():
            row, column = np.nonzero(other & (scores >= low[part, None]))
            ids, score = vectors["id"].to_numpy()[column], scores[row, column]
            order = np.lexsort((ids, -score, row))
            row = row[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            order = order[first]
            found.append(np.stack([queries["id"].to_numpy()[part][row[first]], ids[order], score[order]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["query_id", "vec_id", "score"])
    return select


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k best other vectors of each query.

    Components are turned into ``floor(scale * x)`` and scored exactly. A score
    beyond 2^61 is an error. Equal scores are ranked by smaller id. Queries are the rows for which ``is_query`` holds; they
    meet all vectors of the same length, fewer than k if there are no more.
    Vectors that are null or hold null or non-finite components take no part,
    nor do rows without an id. Other columns are not read.

    Vectors and queries meet in groups of bounded size, and a task reports at
    most k of many equal vectors, so that frequent vectors do no harm.
    """
    usable = vectors.filter(F.col(id_col).isNotNull())

    def numbered(df: DataFrame) -> DataFrame:
        df = scaled_vectors(df, id_col, vector_col, scale)
        return saved(df.select("id", "v", F.size("v").alias("size"), F.monotonically_increasing_id().alias("row")), "top-k")

    everything = numbered(usable)
    asked = numbered(usable.filter(is_query)).dropDuplicates(["id"])
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest, longest_query = (df.select(F.max(squares)).first()[0] or 0 for df in (everything, asked))
    if longest < SMALL_SQUARE:
        everything, asked = (df.withColumn("v", F.col("v").cast("array<int>")) for df in (everything, asked))
    vector_groups = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-everything.count() // VECTORS_PER_GROUP))
    query_groups = max(1, -(-asked.count() // QUERIES_PER_GROUP))
    keys = ["size", "vector_group", "query_group"]

    def dealt(df: DataFrame, own: str, groups: int, other: str, copies: int) -> DataFrame:
        """Rows spread evenly over the groups of their side, and copied to each of the other side."""
        return df.withColumns({own: F.pmod(F.xxhash64("row"), F.lit(groups)), other: F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))}).drop("row")

    spread = dealt(everything, "vector_group", vector_groups, "query_group", query_groups)

    def scored(queries: DataFrame, function: Callable, schema: str) -> DataFrame:
        return (dealt(queries, "query_group", query_groups, "vector_group", vector_groups).groupBy(*keys)
                .cogroup(spread.groupBy(*keys)).applyInArrow(function, schema))

    # No score is larger than the product of the lengths.
    bits = min(LARGEST_BITS, int(math.sqrt(longest) * math.sqrt(longest_query)).bit_length() + 1)
    long = lambda value: F.lit(value).cast("long")
    # A query's k-th best score is the need-th best in [low, low + width).
    state = asked.withColumns({"low": long(-(1 << bits)), "width": long(2 << bits), "need": long(k),
                               "shift": long(max(0, bits + 1 - BINS_LOG2))})
    settled = []
    while True:
        counts = (scored(state, histogram, "query_id long, bin long, n long")
                  .groupBy("query_id", "bin").agg(F.sum("n").alias("n")))
        downwards = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        needs = state.select(F.col("id").alias("query_id"), "need")
        reached = (counts.withColumn("upto", F.sum("n").over(downwards)).join(needs, "query_id")
                   .filter(F.col("upto") >= F.col("need")).groupBy("query_id")
                   .agg(F.max(F.struct("bin", "upto", "n")).alias("at")))
        # Without k other vectors there is no such bin, and every score counts.
        narrowed = F.col("at").isNotNull()
        kept = F.col("upto") + k - F.col("need")  # scores from the new low on
        state = saved(
            state.join(reached, state["id"] == reached["query_id"], "left").withColumn("upto", F.col("at.upto"))
            .select("id", "v", "size", "row",
                    F.when(narrowed, F.col("low") + F.col("at.bin") * F.expr("shiftleft(1L, int(shift))"))
                    .otherwise(F.col("low")).alias("low"),
                    F.expr("shiftleft(1L, int(shift))").alias("width"),
                    F.when(narrowed, F.col("need") - F.col("upto") + F.col("at.n")).otherwise(k).cast("long").alias("need"),
                    F.greatest(F.lit(0), F.col("shift") - BINS_LOG2).cast("long").alias("shift"),
                    (narrowed & (F.col("shift") > 0) & (kept > ENOUGH * k)).alias("open")), "top-k")
        settled.append(state.filter(~F.col("open")).drop("open"))
        state = state.filter("open").drop("open")
        if state.isEmpty():
            break
    final = scored(reduce(DataFrame.unionByName, settled), best(k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return final.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
