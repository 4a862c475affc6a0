"""Passages that repeat an earlier document, found by sorting suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document of smaller id. Only suffixes at anchors are sorted. An anchor is the
16-byte string of least hash among those inside a window of ``LENGTH`` bytes,
so equal windows have equal anchors. A first pass over all documents finds the
anchors that several documents share; the others need no sorting.

Each task sorts its suffixes and sends them front-coded: the length of the
prefix shared with the suffix before, and the rest. Receivers merge these runs
with a loser tree that compares two suffixes only behind the prefix they are
known to share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktake.llm.near_dedup import _BYTES, _POWERS, mix
from stocktake.llm.store import bound_batches, released
from stocktake.session import saved

#: Bytes of a repeated string, and of the anchor inside it.
LENGTH, ANCHOR = 50, 16
REACH = LENGTH - ANCHOR  # how far before its anchor a string may start
#: Bits of the table of shared anchors on every worker (32 MB).
TABLE_BITS = 28
#: Text hashed at a time, text whose suffixes are sorted together, and text whose suffixes or spans meet in one group, in bytes.
HASHED_BYTES, CHUNK_BYTES, GROUP_BYTES = 500_000, 1_500_000, 12_000_000
#: Different suffixes that are looked at together, or more if they have the same anchor.
CONTEXTS = 4096
NONE = np.iinfo(np.int64).max
SPANS = "target long, docs binary, starts binary, stops binary"


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows inside the documents.

    The windows of one anchor follow each other; where the first of them starts
    and the last one ends comes third and fourth. Documents lie one after the
    other in ``data``, the last bound is its end.
    """
    n = len(data)
    if n < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    with np.errstate(over="ignore"):
        up, down = _POWERS(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[data] * up, out=sums[1:])
        hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:n - ANCHOR + 1])
    # The least hash of REACH + 1 neighbours, the leftmost of equal ones.
    bits = np.uint64(32)
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    inside = np.ones(len(least), bool)
    for end in bounds[1:-1].tolist():
        inside[max(0, end - LENGTH + 1):end] = False
    at = (least[inside] & np.uint64((1 << 32) - 1)).astype(np.int64)
    window = np.flatnonzero(inside)
    new = np.flatnonzero(np.append(True, at[1:] != at[:-1])[:len(at)])
    first, last = window[new], window[np.append(new[1:], len(at))[:len(new)] - 1]
    return at[new], hashes[at[new]], first, last + LENGTH


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, where each piece starts in its document, bytes, piece bounds, and what ``anchors`` finds.

    A chunk holds at most ``CHUNK_BYTES``. Texts longer than ``HASHED_BYTES`` are
    cut into pieces that overlap, so that every string of ``LENGTH`` bytes lies
    whole in one of them.
    """
    def chunk(pieces: list[tuple[int, int, bytes]]) -> tuple:
        ids, starts, texts = zip(*pieces)
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        found = []
        cuts = [*np.flatnonzero(np.diff(bounds[:-1] // HASHED_BYTES, prepend=-1)).tolist(), len(pieces)]
        for a, b in zip(cuts, cuts[1:]):
            at, hashes, first, last = anchors(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
            found.append((at + bounds[a], hashes, first + bounds[a], last + bounds[a]))
        return np.array(ids, np.int64), np.array(starts, np.int64), data, bounds, *map(np.concatenate, zip(*found))

    step = HASHED_BYTES - LENGTH
    for batch in released(batches):
        pieces, held = [], 0
        for i, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            text = value.as_py() or b""
            for start in range(0, max(1, len(text) - LENGTH + 1), step):
                piece = text[start:start + step + LENGTH - 1]
                if pieces and held + len(piece) > CHUNK_BYTES:
                    yield chunk(pieces)
                    pieces, held = [], 0
                pieces.append((i, start, piece))
                held += len(piece)
        if pieces:
            yield chunk(pieces)


def shared_anchors(docs: DataFrame, buckets: int) -> np.ndarray:
    """A bit table of the hashes of anchors that occur in more than one document."""
    region = (1 << TABLE_BITS) // buckets

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, bounds, at, hashes, _, _ in _chunks(batches):
            owner = np.searchsorted(bounds, at, "right")
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            # An anchor is sent once, or twice if several documents of the chunk hold it.
            first = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
            other = ~first & np.append(False, owner[1:] != owner[:-1])[:len(hashes)]
            hashes = np.concatenate([hashes[first], np.unique(hashes[other])])
            bucket, short = (hashes % np.uint64(buckets)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.uint32)
            order = np.argsort(bucket)
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(
                [short[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["bucket", "anchors"])

    def receive(table: pa.Table) -> pa.Table:
        found = np.sort(np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["anchors"]]))
        bits = np.zeros(region, bool)
        bits[found[1:][found[1:] == found[:-1]] % region] = True
        return pa.table([table["bucket"][:1], pa.array([np.packbits(bits).tobytes()], pa.binary())], ["bucket", "bits"])

    table = np.zeros((buckets, region // 8), np.uint8)
    found = docs.mapInArrow(send, "bucket long, anchors binary").groupBy("bucket").applyInArrow(receive, "bucket long, bits binary").toArrow()
    for bucket, bits in zip(found["bucket"].to_pylist(), found["bits"]):
        table[bucket] = np.frombuffer(bits.as_py(), np.uint8)
    return table


def front_code(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted suffixes as shared prefix lengths, lengths of the rest, and the rest."""
    shared, rest, last = bytearray(), [], b""
    for suffix in suffixes:
        n = common_prefix(last, suffix, 0)
        shared.append(n)
        rest.append(suffix[n:])
        last = suffix
    return bytes(shared), bytes(map(len, rest)), b"".join(rest)


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    while a[known] == b[known]:
        known += 1
    return known


def merged(runs: list[tuple[bytes, bytes, bytes]]) -> Iterator[tuple[int, int, bytes]]:
    """Merges front-coded runs: run, length shared with the suffix before, suffix.

    Every waiting suffix knows how much it shares with the last one given out.
    Of two, the one that shares more comes first; only if they share equally
    much are they compared, from there on.
    """
    count = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [None] * count
    shares = [-1] * count  # -1: the run has ended
    place, offset = [0] * count, [0] * count

    def advance(run: int) -> None:
        shared, lengths, rest = runs[run]
        i = place[run]
        if i == len(shared):
            shares[run] = -1
            return
        start = offset[run]
        offset[run] = stop = start + lengths[i]
        place[run] = i + 1
        last = heads[run]
        heads[run] = (last[:shared[i]] if last else b"") + rest[start:stop]
        shares[run] = shared[i]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        x, y = shares[a], shares[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        left, right = heads[a], heads[b]
        n = common_prefix(left, right, x)
        if left[n:] <= right[n:]:
            shares[b] = n
            return a, b
        shares[a] = n
        return b, a

    for run in range(len(runs)):
        advance(run)
    losers = [0] * count
    winners = [*range(count)]
    while len(winners) > 1:
        half = len(winners) // 2
        games = [play(winners[2 * i], winners[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [loser for _, loser in games]
        winners = [winner for winner, _ in games]
    best = winners[0]
    while shares[best] >= 0:
        yield best, shares[best], heads[best]
        advance(best)
        node = (best + count) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def repeated_spans(docs: DataFrame, table: np.ndarray, groups: int, targets: int) -> DataFrame:
    """Spans of documents that repeat earlier ones, packed by ``target``."""
    buckets, region = len(table), 8 * table.shape[1]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, starts, data, bounds, at, hashes, first, last in _chunks(batches):
            slot = (hashes >> np.uint64(32)).astype(np.int64) % region
            known = table[(hashes % np.uint64(buckets)).astype(np.int64), slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1
            at, hashes, first, last = (x[known > 0] for x in (at, hashes, first, last))
            group = (hashes // np.uint64(buckets) % np.uint64(groups)).astype(np.int64)
            owner = np.searchsorted(bounds, at, "right") - 1
            before, after = at - first, last - at
            text = data.tobytes()
            # A suffix is followed by what stands before it, so equal ones have equal surroundings.
            suffixes = [text[i:i + m] + text[i - n:i] + bytes((m, n)) for i, n, m in zip(at.tolist(), before.tolist(), after.tolist())]
            order = sorted(range(len(at)), key=lambda i: (group[i], suffixes[i]))
            group = group[order]
            rows = []
            cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)]).tolist() + [len(group)]
            for a, b in zip(cuts, cuts[1:]):
                part = order[a:b]
                rows.append((int(group[a]), *front_code([suffixes[i] for i in part]), ids[owner[part]].tobytes(),
                             (at[part] - bounds[owner[part]] + starts[owner[part]]).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([row[c] for row in rows], pa.binary() if c else pa.int64()) for c in range(6)],
                                             ["bucket", "shared", "lengths", "rest", "docs", "positions"])

    def receive(table: pa.Table) -> pa.Table:
        runs = list(zip(*(table[name].to_pylist() for name in ("shared", "lengths", "rest"))))
        lengths = [len(shared) for shared, _, _ in runs]
        docs, positions = (np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table[name]]) for name in ("docs", "positions"))
        taken = np.cumsum([0, *lengths])[:-1]  # where each run goes on
        rows, starts, stops = [], [], []
        source, context, contexts, shares = [], [], [], []

        def settle() -> None:
            """Finds the spans of all suffixes merged since the last call."""
            run = np.array(source, np.int64)
            order = np.argsort(run, kind="stable")
            sizes = np.bincount(run, minlength=len(runs))
            row = np.empty(len(run), np.int64)
            row[order] = np.arange(len(run)) + np.repeat(taken - np.cumsum(sizes) + sizes, sizes)
            taken[:] += sizes
            start, stop = spans(contexts, np.array(shares), np.array(context), docs[row], positions[row])
            for kept, new in zip((rows, starts, stops), (row, start, stop)):
                kept.append(new[stop > start])
            for used in (source, context, contexts, shares):
                used.clear()

        last = b""
        for run, shared, suffix in merged(runs):
            if suffix != last:
                # Equal anchors follow each other, so nothing is shared across their borders.
                if len(contexts) >= CONTEXTS and shared < ANCHOR:
                    settle()
                contexts.append(suffix)
                shares.append(shared)
                last = suffix
            source.append(run)
            context.append(len(contexts) - 1)
        settle()
        row, start, stop = map(np.concatenate, (rows, starts, stops))
        doc = docs[row]
        target = doc % targets
        found = np.argsort(target, kind="stable")
        target = target[found]
        cuts = np.flatnonzero(np.append(True, target[1:] != target[:-1])[:len(target)]).tolist() + [len(target)]
        parts = [found[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.table([pa.array(target[cuts[:-1]]), *(pa.array([x[p].tobytes() for p in parts], pa.binary()) for x in (doc, start, stop))],
                        ["target", "docs", "starts", "stops"])

    return docs.mapInArrow(send, "bucket long, shared binary, lengths binary, rest binary, docs binary, positions binary").groupBy(
        "bucket").applyInArrow(receive, SPANS)


def spans(contexts: list[bytes], shares: np.ndarray, context: np.ndarray, doc: np.ndarray,
          position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The repeated span around every anchor, empty if there is none.

    ``contexts`` are the different suffixes in merged order and ``shares`` what
    each has in common with the one before. A string of ``LENGTH`` bytes is some
    bytes before an anchor and the rest from it on. Suffixes agree in the rest
    if all between them share as much; sorting what stands before the anchors,
    nearest byte first, tells the same of the other part. All strings around one
    anchor overlap, so their union is one span.
    """
    after = np.array([c[-2] for c in contexts], np.int64)
    before = np.array([c[-1] for c in contexts], np.int64)
    width = -(-REACH // 8) * 8
    near = np.frombuffer(b"".join(c[c[-2]:-2][::-1].ljust(width, b"\0") for c in contexts), np.uint8).reshape(-1, width)
    order = np.lexsort(near.view(">u8").T[::-1])
    differ = near[order[1:]] != near[order[:-1]]
    common = np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), width))
    least = np.full(len(contexts), NONE)
    np.minimum.at(least, context, doc)
    start, stop = np.full(len(doc), -1), np.full(len(doc), -1)
    left = np.empty(len(contexts), np.int64)
    for back in range(REACH, -1, -1):
        whole = np.flatnonzero((before >= back) & (after >= LENGTH - back))
        if not len(whole):
            continue
        left[order] = np.cumsum(common < back)
        alike = np.cumsum(shares < LENGTH - back) * (len(contexts) + 1) + left
        whole = whole[np.argsort(alike[whole], kind="stable")]
        first = np.flatnonzero(np.append(True, np.diff(alike[whole]) != 0))
        earliest = np.full(len(contexts), NONE)
        earliest[whole] = np.repeat(np.minimum.reduceat(least[whole], first), np.diff(np.append(first, len(whole))))
        repeated = earliest[context] < doc
        start[repeated & (start < 0)] = back
        stop[repeated] = back
    found = start >= 0
    return np.where(found, position - start, 0), np.where(found, position - stop + LENGTH, 0)


def _runs(starts: np.ndarray, stops: np.ndarray) -> tuple[list[tuple[int, int]], int]:
    """Maximal repeated runs and the number of their bytes."""
    runs: list[list[int]] = []
    for start, stop in sorted(zip(starts.tolist(), stops.tolist())):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop)
        else:
            runs.append([start, stop])
    return [(a, b) for a, b in runs], sum(b - a for a, b in runs)


def _cut(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for run in runs for x in run), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _joined(docs: DataFrame, id_col: str, text_col: str, finish: Callable, schema: str | StructType) -> DataFrame:
    """Calls ``finish`` with a table of documents and the runs to cut from each."""
    bound_batches(docs.sparkSession)
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shuffled = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 1 << min(12, max(shuffled, size // GROUP_BYTES).bit_length())
    groups = targets = max(shuffled, size // GROUP_BYTES) | 1
    found = saved(repeated_spans(texts, shared_anchors(texts, buckets), groups, targets), "repeated-spans")

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        owner, starts, stops = (np.concatenate([np.empty(0, np.int64), *(np.frombuffer(x.as_py(), np.int64) for x in right[name])])
                                for name in ("docs", "starts", "stops"))
        order = np.argsort(owner, kind="stable")
        owner, starts, stops = owner[order], starts[order], stops[order]
        runs, texts = [], []
        for i, text in zip(left[id_col].to_pylist(), left[text_col].cast(pa.binary())):
            a, b = (0, 0) if i is None else np.searchsorted(owner, [i, i + 1])
            texts.append(text.as_py() or b"")
            runs.append(_runs(starts[a:b], stops[a:b]))
        return finish(left.drop_columns(["target of spans"]), texts, runs)

    dealt = docs.withColumn("target of spans", F.pmod(F.col(id_col).cast("long"), F.lit(targets)))
    return dealt.groupBy("target of spans").cogroup(found.groupBy("target")).applyInArrow(cut, schema)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: bytes, repeated bytes, repeated runs, and the digest of what is left.

    Ids are whole numbers. A null text is empty. A document without an id
    repeats nothing and is repeated by none, and rows that repeat an id are
    parts of one document. Other columns are not read.
    """
    def finish(left: pa.Table, texts: list[bytes], runs: list) -> pa.Table:
        return pa.table([left[id_col], pa.array(map(len, texts), pa.int64()), pa.array([n for _, n in runs], pa.int64()),
                         pa.array([len(r) for r, _ in runs], pa.int64()),
                         pa.array([hashlib.sha256(_cut(t, r)).hexdigest() for t, (r, _) in zip(texts, runs)], pa.string())],
                        [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    return _joined(docs.select(id_col, text_col), id_col, text_col, finish,
                   f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages cut out of the text.

    Bytes of a character that is cut in half go too.
    """
    def finish(left: pa.Table, texts: list[bytes], runs: list) -> pa.Table:
        left_over = pa.array([_cut(t, r).decode("utf-8", "ignore") if r else t.decode() for t, (r, _) in zip(texts, runs)], pa.string())
        return left.set_column(left.schema.get_field_index(text_col), text_col, left_over)

    return _joined(docs, id_col, text_col, finish, docs.schema)
