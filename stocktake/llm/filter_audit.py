"""How quality filters interact: what each removes in every order, alone and beside the others.

Every document becomes a word of 32 bits, one for each subset of the five
filters: the bit is set if the document survives that subset. Adding up the
words bit by bit gives the survivors of all subsets at once, and from these
follows what any filter removes at any place of any order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.store import Workspace
from stocktake.session import saved

#: few words, repeated words, many capitals, special characters, copy of an earlier document
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: The bit of the filter that only the whole table can judge.
COPY = 1 << FILTERS.index("E")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPECIAL = re.compile(rb"[#$%&*|]")
#: Words are split off this many bytes at a time.
CHUNK_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bit s of entry f is set if a document that fails the filters f survives the subset s.
WORDS = np.array([sum(1 << s for s in range(SUBSETS) if not s & f) for f in range(SUBSETS)], np.uint32)


def word_counts(text: bytes) -> tuple[int, int]:
    """Words and distinct words of a text. Memory grows with its vocabulary, not its length."""
    count, seen, start = 0, set(), 0
    while start < len(text):
        space = _SPACE.search(text, start + CHUNK_BYTES)
        end = space.start() if space else len(text)
        words = text[start:end].split()
        count += len(words)
        seen.update(words)
        start = end
    return count, len(seen)


def failed_filters(text: bytes) -> int:
    """The filters that a UTF-8 text fails by itself, as bits in the order of ``FILTERS``."""
    words, distinct = word_counts(text)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.decode("utf-8", "replace"))
    return ((words < 50) | (100 * distinct < 65 * words) << 1 | (100 * capitals > 5 * characters) << 2
            | (SPECIAL.search(text) is not None) << 3)


def judged(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """``(id, part, fails, digest)`` of every document, copies not yet considered."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails, digests = [], []
            for value in batch.column(2).cast(pa.binary()):
                text = value.as_py() or b""
                fails.append(failed_filters(text))
                digests.append(blake2b(text, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(fails, pa.int32()), pa.array(digests, pa.binary())],
                ["id", "part", "fails", "digest"])

    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), part, F.col(text_col)).mapInArrow(
        judge, f"id {kind}, part string, fails int, digest binary")


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Full adders on whole words turn three of one weight into one of the same
    and one of double weight, until one word of each weight is left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 1:
            third = len(words) // 3
            if third:
                a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
                carries.append(a & b | c & (a ^ b))
                words = np.concatenate([a ^ b ^ c, words[3 * third:]])
            else:
                carries.append(words[:1] & words[1:])
                words = words[:1] ^ words[1:]
        counts += weight * (words[0] >> np.arange(32, dtype=np.uint32) & np.uint32(1)).astype(np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of each subset by part, from (part, good, toxic, fails, first)."""
    for batch in batches:
        part = batch.column(0).dictionary_encode()
        good, toxic, first = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 4))
        fails = batch.column(3).to_numpy()
        # Every row gives the subsets without the copy filter, and a text's first one also those with it.
        words = np.where(first, WORDS[fails] & ~WORDS[fails | COPY], WORDS[fails | COPY])
        codes = part.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
            if len(rows):
                counts = [positional_popcount(words[rows[wanted[rows]]]) for wanted in (np.ones(len(batch), bool), good, toxic)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.dictionary[codes[rows[0]]].as_py()] * SUBSETS, pa.string()),
                     pa.array(np.arange(SUBSETS, dtype=np.int32)), *map(pa.array, counts)],
                    ["part", "subset", "n", "good", "toxic"])


def every_step(table: pa.Table) -> pa.Table:
    """What each filter does at each place of each order, from one part's survivors."""
    at = table["subset"].to_numpy()
    n, good, toxic = (np.zeros(SUBSETS, np.int64) for _ in range(3))
    for counts, name in ((n, "n"), (good, "good"), (toxic, "toxic")):
        counts[at] = table[name].to_numpy()
    orders = list(permutations(range(len(FILTERS))))
    bit = 1 << np.array(orders)
    before = np.cumsum(bit, axis=1) - bit
    bit, before = bit.ravel(), before.ravel()
    removed = n[before] - n[before | bit]
    shapley = {}
    for f in map(int, np.unique(bit)):
        others = [s for s in range(SUBSETS) if not s & f]
        # The filters of s come first in |s|! orders, those after f in as many as they have themselves.
        shapley[f] = sum(factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count()) * int(n[s] - n[s | f])
                         for s in others)
    columns = {
        "part": pa.array([table["part"][0].as_py()] * len(bit), pa.string()),
        "filter_order": pa.array(["".join(FILTERS[i] for i in order) for order in orders for _ in order]),
        "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders))),
        "kept": n[before | bit],
        "removed": removed,
        "redundant": n[0] - n[bit] - removed,
        "unique_fails": n[(SUBSETS - 1) ^ bit] - n[SUBSETS - 1],
        "good_lost": good[before] - good[before | bit],
        "toxic_lost": toxic[before] - toxic[before | bit],
        "shapley": np.array([shapley[f] for f in bit.tolist()], np.int64),
    }
    return pa.table(columns)


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        part_col: str = "source") -> DataFrame:
    """One row per part, order of the five filters and step in it, with the step's counts.

    ``kept`` documents are left after the step and ``removed`` ones go in it.
    ``redundant`` ones fail the step's filter but were gone before, and
    ``unique_fails`` fail no other. ``good_lost`` and ``toxic_lost`` are the
    removed ones that ``labels`` (id, quality, toxic) marks with a 1.
    ``shapley`` adds up what the filter removes over all orders.

    Filters: A fewer than 50 words; B fewer than 65% distinct words; C more than
    5% of the characters are A-Z; D holds one of ``#$%&*|``; E equals the text of
    a document with a smaller id anywhere in the table.

    Null texts are empty, and a null part is the empty one. A row without an id
    counts as the smallest and has no labels. Of rows that repeat both id and
    text one is the first and the others are its copies. A document with several
    rows of labels has a mark if one of them does. An empty table gives no rows.

    Only ids, digests and bits leave the tasks that read the texts. Copies of a
    text are folded before they move, so a large group is never gathered.
    """
    work = Workspace(docs.sparkSession, "filter-audit")

    def marked(name: str):
        return F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)

    marks = labels.groupBy(F.col(id_col).alias("id")).agg(marked("quality").alias("good"), marked("toxic"))
    rows = work.save(judged(docs, id_col, text_col, part_col).join(marks, "id", "left").select(
        "id", "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
        "fails", "digest"))
    columns = ["part", "good", "toxic", "fails"]
    first = rows.groupBy("digest").agg(F.min(F.struct("id", *columns)).alias("first")).select("first.*")
    words = (rows.select(*columns, F.lit(False).alias("first"))
             .union(first.select(*columns, F.lit(True))))
    survivors = (words.mapInArrow(_survivors, "part string, subset int, n long, good long, toxic long")
                 .groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic"))))
    result = saved(survivors.groupBy("part").applyInArrow(
        every_step, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                    "unique_fails long, good_lost long, toxic_lost long, shapley long"), "filter-interactions")
    work.remove()
    return result
