"""Exact duplicates: group by a 128-bit content hash and compare the bytes.

Case differences of the letters A-Z are ignored; everything else counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.bloom import BlockedBloom

#: Maps the bytes A-Z to a-z. Bytes of longer UTF-8 characters are all above these.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _hashed(docs: DataFrame, id_col: str, text_col: str, with_text: bool) -> DataFrame:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").translate(LOWER) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            columns = [batch.column(0),
                       pa.array([hashlib.md5(t).digest() for t in texts], pa.binary()),
                       pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())]
            if with_text:
                columns.append(pa.array(texts, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "content_hash", "text_sha256", "content"][:len(columns)])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, content_hash binary, text_sha256 string" + ", content binary" * with_text
    return docs.select(id_col, text_col).mapInArrow(digest, schema)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per document with its group of equal texts and whether it stays.

    ``keep`` names the id that stays in each group: ``smallest`` or
    ``largest``. Null texts equal empty ones. Rows that repeat an id count
    separately in ``group_size`` and share the verdict of their id. Columns
    other than the id and the text are not read.

    Grouping on hash and text together compares the bytes only of texts with
    equal hashes. Each task first folds its own copies into one row, so a text
    that makes up much of the table is not gathered in one place.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    groups = (_hashed(docs, id_col, text_col, with_text=True)
              .groupBy("content_hash", "content", "text_sha256")
              .agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .drop("content"))
    return (_hashed(docs, id_col, text_col, with_text=False)
            .join(groups, ["content_hash", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, unchanged, whose id is not in the first column of ``dropped``.

    Ids are whole numbers; rows without one stay. A filter of the dropped ids'
    hashes lets most rows through where they are, and only possible hits are joined.
    """
    dropped = dropped.select(F.col(dropped.columns[0]).cast("long").alias("dropped_id"))
    bloom = BlockedBloom.of_column(dropped.select(F.xxhash64("dropped_id")))

    @F.pandas_udf("boolean")
    def possible(hashes: pd.Series) -> pd.Series:
        return pd.Series(bloom.test(hashes.to_numpy()), index=hashes.index)

    # The hash of a null is a number too, so no batch turns into inexact doubles.
    hit = possible(F.xxhash64(docs[id_col].cast("long")))
    doubtful = docs.filter(hit)
    return docs.filter(~hit).union(doubtful.join(dropped, doubtful[id_col] == dropped["dropped_id"], "left_anti"))
