"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Documents and open gaps are kept sorted by size. Packing goes in bulk steps,
longest documents first: all documents of one length are matched at once with
their successor gaps, the smallest that still hold them. Documents that want
the same gap are told apart by their rank, the gaps are updated, and the next
length follows.

Sizes are whole tokens, so documents and gaps of equal size form runs, and a
step works on runs. There are never more document runs than tokens in a
sequence, whatever the corpus size, so only this summary is matched in one
place. Documents find their sequence by rank, in parallel.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.store import read_bytes
from stocktake.session import saved

#: Split pattern of byte-level BPE vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_TOKENIZERS: dict[str, tiktoken.Encoding] = {}


def tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level BPE ``tokenizer.json``.

    The file writes each byte as a printable character: printable Latin-1
    bytes stand for themselves, the others follow from U+0100 on. Special
    tokens in a text get their own ids, as the file says.
    """
    if vocabulary not in _TOKENIZERS:
        content = json.loads(read_bytes(vocabulary))
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in content["model"]["vocab"].items() if token not in special}
        _TOKENIZERS[vocabulary] = tiktoken.Encoding(
            "vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    return _TOKENIZERS[vocabulary]


def cut(n_tokens: int, capacity: int) -> list[int]:
    """Bounds of a document's pieces: all full but the first."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [0, *range(first, n_tokens + 1, capacity)]


def tokenized_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces, numbered per task among pieces of equal length."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(vocabulary)
        task = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end)
                bounds = cut(len(ids), capacity)
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((i, piece, a, b - a, zlib.crc32(ids[a:b].astype("<u4")), task, seen[b - a]))
                    seen[b - a] += 1
            columns = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)),
                 *map(pa.array, columns[2:])],
                [id_col, "piece", "start", "length", "ids_crc32", "task", "place"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        encode, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, task long, place long")


def match_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit matching of document runs, longest first, with runs of gaps.

    Rows of the result: document length, rank of the first document, its
    sequence, documents per sequence, offset in the sequence.
    """
    gaps: dict[int, deque] = defaultdict(deque)  # gap size -> (first sequence, count)
    sizes: list[int] = []
    sequences, matched = 0, []

    def add(size: int, first: int, count: int) -> None:
        if size and count:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                opened = -(-left // (capacity // length))
                add(capacity, sequences, opened)
                sequences += opened
                continue
            size = sizes[at]
            first, count = gaps[size].popleft()
            if not gaps[size]:
                sizes.pop(at)
            each = min(size // length, left)
            used = min(count, left // each)
            matched.append((length, rank, first, each, capacity - size))
            add(size, first + used, count - used)
            add(size - each * length, first, used)
            rank, left = rank + used * each, left - used * each
    return np.array(sorted(matched), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the rows of :func:`tokenized_pieces`.

    Pieces must be stored, not recomputed, so that their numbers stay.
    """
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {row["length"]: row["n"] for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = match_runs(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = runs[:, 0] << 44 | runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            run = runs[np.searchsorted(first, length << 44 | rank, "right") - 1]
            nth = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(run[:, 2] + nth // run[:, 3]),
                 pa.array(run[:, 4] + nth % run[:, 3] * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = (pieces.join(offsets, ["task", "length"])
              .select(*[c for c in pieces.columns if c not in ("task", "place")],
                      (F.col("before") + F.col("place")).alias("rank")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema.fields[:-1])
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: its tokens' place, digest and sequence.

    A document is its ids and ``end_id``. Only documents longer than
    ``capacity`` are cut, and only their first piece may be short. Pieces fill
    their sequence from offset 0 without gaps. Null texts are empty documents.
    Repeated rows are packed as often as they occur. Other columns of ``docs``
    are not read; an empty table gives no rows.
    """
    pieces = saved(tokenized_pieces(docs, vocabulary, end_id, capacity, id_col, text_col), "packing")
    return pack(pieces, capacity)
