"""Near duplicates: documents whose sets of word n-grams have a high Jaccard similarity.

The domain of n-grams is divided into parts. Sets that are similar enough
differ in few parts, so among each set's strongest parts there is one on which
both agree: their shared signature. Parts are as fine as they can be, one
n-gram each, because coarser ones are also spoilt by n-grams that only the
other set has. Parts that few documents hold are the strongest.

Of a set A with a similarity of at least 3/4 to a set B, at most a quarter is
not in B, so a quarter of A's parts and one more are enough signatures. How
strong the shared part is also bounds the intersection, which tells most
unlike sets apart by size alone. The other candidates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.llm.bloom import BlockedBloom
from stocktake.llm.components import components
from stocktake.llm.exact_dedup import LOWER
from stocktake.llm.store import Workspace, bound_batches, released
from stocktake.session import saved

WORDS = 5
#: Two documents are linked from this similarity on, as a fraction.
SIMILAR = (3, 4)
#: Texts hashed at a time, in bytes. Hashing takes about forty times as much memory.
CHUNK_BYTES = 500_000
#: N-grams counted at a time, and texts among them that must hold one for it to be looked at as frequent.
COUNTED, FREQUENT = 500_000, 2
#: Frequent n-grams, the most frequent ones, that workers are told of.
FREQUENT_KEPT = 1_000_000
#: Counters in the sketch by which most unlike candidates are told apart.
SKETCH = 512
#: Documents whose signatures are gathered in one group, on average.
DOCS_PER_GROUP = 2000
#: In groups of up to so many members, sketches first tell which ones need an exact comparison.
SKETCHED = 64
#: Sets and n-grams in a block, and blocks that a group is spread over if it has enough members.
BLOCK_SETS, BLOCK_GRAMS, BLOCKS = 1000, 250_000, 8

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTES = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ^ np.uint64(0x2545F4914F6CDD1D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash factor and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
            self.up, self.down = (np.multiply.accumulate(np.append(np.uint64(1), np.full(n, f, np.uint64)))
                                  for f in (_FACTOR, inverse))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def shingle_sets(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all texts, ascending within each, and their bounds.

    Words end at ASCII white space; A-Z count as a-z. A text with fewer words
    than ``words`` gives its whole sequence, one without words nothing.
    """
    data = np.frombuffer(b" ".join(texts).translate(LOWER) + b" ", np.uint8)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[::2], edges[1::2]
    with np.errstate(over="ignore"):
        # The hash of a word is the sum of its bytes, weighted by powers of a factor.
        up, down = _POWERS(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(_BYTES[data], up, out=sums[1:])
        np.cumsum(sums[1:], out=sums[1:])
        word = mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))
        start = np.searchsorted(first, np.append(0, ends))
        counts = np.diff(start)
        grams = np.zeros(max(0, len(word) - words + 1), np.uint64)
        for i in range(words):
            grams = (grams ^ (grams >> np.uint64(32))) * _FACTOR + word[i:i + len(grams)]
        grams = mix(grams)
        sets = []
        for a, n in zip(start.tolist(), counts.tolist()):
            if n >= words:
                found = np.sort(grams[a:a + n - words + 1])
                new = np.append(True, found[1:] != found[:-1])
                sets.append(found if new.all() else found[new])
            else:
                places = np.arange(1, n + 1, dtype=np.uint64) * _FACTOR
                sets.append(mix(np.array([mix(word[a:a + n] + places).sum() + np.uint64(n)])) if n else grams[:0])
    return np.concatenate([grams[:0], *sets]), np.cumsum([0, *map(len, sets)])


def set_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set; 0 for the empty one."""
    with np.errstate(over="ignore"):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + _FACTOR), dtype=np.uint64)])
        sizes = np.diff(bounds)
        return np.where(sizes > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)), np.uint64(0))


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each pair, one after the other."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def signatures(grams: np.ndarray, bounds: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of all sets, the set of each, and how many stronger ones it has."""
    few, many = SIMILAR
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    strength = mix(grams ^ _FACTOR) >> np.uint64(1) | frequent.astype(np.uint64) << np.uint64(63)
    order = np.concatenate([np.empty(0, np.int64), *(a + np.argsort(strength[a:b]) for a, b in zip(bounds, bounds[1:]))])
    place = np.arange(len(grams)) - np.repeat(bounds[:-1], sizes)
    wanted = place <= (sizes * (many - few) // many)[owner]
    return grams[order[wanted]], owner[wanted], place[wanted]


def possible(group: np.ndarray, size: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which members of signature groups may be similar to another one of their group.

    If the shared signature is the strongest common n-gram, those before it
    are not common, so the intersection is at most ``size - place``.
    """
    few, many = SIMILAR
    low = -(-size * few // many)
    high = np.minimum(((few + many) * (size - place)) // few - size, size * many // few)
    at = np.sort(group << 32 | size)
    partners = np.searchsorted(at, group << 32 | np.maximum(high, 0), "right") - np.searchsorted(at, group << 32 | low)
    return partners > ((size >= low) & (size <= high))


def _chunks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches cut to a few megabytes of text, with their n-gram sets."""
    for batch in released(batches):
        texts = batch.column(column).cast(pa.binary())
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        chunk = np.append(0, np.cumsum(sizes, dtype=np.int64)) // CHUNK_BYTES
        for part in np.unique(chunk[:-1]).tolist():
            a, b = np.searchsorted(chunk[:-1], [part, part + 1]).tolist()
            yield batch.slice(a, b - a), *shingle_sets([text or b"" for text in texts[a:b].to_pylist()])


def frequent_shingles(docs: DataFrame, text_col: str) -> np.ndarray:
    """N-grams that many documents hold, ascending. Only the ranking of signatures uses them."""
    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(sets), return_counts=True)
        often = n >= FREQUENT
        return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [np.empty(0, np.uint64)]
        for _, grams, _ in _chunks(batches, 0):
            waiting.append(grams)
            if sum(map(len, waiting)) >= COUNTED:
                yield counted(waiting)
                waiting = waiting[:1]
        yield counted(waiting)

    counts = docs.select(text_col).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "gram").limit(FREQUENT_KEPT).select("gram").toArrow()
    return np.sort(top["gram"].to_numpy().view(np.uint64))


def candidate_groups(docs: DataFrame, text_col: str, frequent: np.ndarray) -> DataFrame:
    """``(group, key, near)``: the sets that share a signature, by key.

    A group is named by its first member, which has no row of its own; ``near``
    tells whether a set's size lets it be similar to that one. Texts with a
    common passage share many signatures: groups with the same first member
    are mostly the same, and are one here. So there are never more rows than
    signatures, however large the groups are.

    Signatures travel packed, many to a row, so the shuffle moves little more
    than eight bytes and an index for each.
    """
    few, many = SIMILAR
    session = docs.sparkSession
    buckets = max(int(session.conf.get("spark.sql.shuffle.partitions")), docs.count() // DOCS_PER_GROUP)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, grams, bounds in _chunks(batches, 0):
            keys, first = np.unique(set_keys(grams, bounds), return_index=True)
            sizes = np.diff(bounds)[first]
            grams, bounds = grams[_ranges(bounds[first], sizes)], np.append(0, np.cumsum(sizes))
            common = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] == grams if len(frequent) else np.zeros(len(grams), bool)
            hashes, owner, place = signatures(grams, bounds, common)
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket)
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
            hashes, owner, place = hashes[order], owner[order], place[order].astype(np.uint32)
            rows = []
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    own, set_at = np.unique(owner[a:b], return_inverse=True)
                    rows.append((i, hashes[a:b].tobytes(), place[a:b].tobytes(), set_at.astype(np.uint32).tobytes(),
                                 keys[own].tobytes(), sizes[own].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[c] for row in rows], pa.binary() if c else pa.int32()) for c in range(6)],
                ["bucket", "hashes", "place", "set_at", "keys", "sizes"])

    def gather(table: pa.Table) -> pa.Table:
        def read(name: str, kind: type) -> list[np.ndarray]:
            return [np.frombuffer(value.as_py(), kind) for value in table[name]]

        at = read("set_at", np.uint32)
        hashes, place = np.concatenate(read("hashes", np.uint64)), np.concatenate(read("place", np.uint32)).astype(np.int64)
        keys, size = (np.concatenate([of[i] for of, i in zip(read(name, np.int64), at)]) for name in ("keys", "sizes"))
        order = np.lexsort((keys, hashes))
        hashes, keys, size, place = hashes[order], keys[order], size[order], place[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1]))
        hashes, keys, size, place = hashes[new], keys[new], size[new], place[new]
        group = np.cumsum(np.append(False, hashes[1:] != hashes[:-1]))
        likely = possible(group, size, place)
        # The first member is compared with all others: take the one with the fewest rare n-grams.
        order = np.flatnonzero(likely)
        order = order[np.lexsort((keys[order], place[order], hashes[order]))]
        hashes, keys, size = hashes[order], keys[order], size[order]
        first = np.searchsorted(hashes, hashes)
        near = many * np.minimum(size, size[first]) >= few * np.maximum(size, size[first])
        return pa.table([keys[first], keys, near], ["group", "key", "near"]).filter(pa.array(first < np.arange(len(keys))))

    return (docs.select(text_col).mapInArrow(sign, "bucket int, hashes binary, place binary, set_at binary, keys binary, sizes binary")
            .groupBy("bucket").applyInArrow(gather, "group long, key long, near boolean").distinct())


def document_sets(docs: DataFrame, id_col: str, text_col: str, candidates: BlockedBloom) -> DataFrame:
    """Every document's set key and size, with a sketch where the set is a candidate."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, grams, bounds in _chunks(batches, 1):
            keys, sizes = set_keys(grams, bounds).view(np.int64), np.diff(bounds)
            wanted = np.zeros(len(keys), bool)
            wanted[np.unique(keys, return_index=True)[1]] = True  # copies need no second sketch
            wanted &= candidates.test(keys) & (sizes > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys), pa.array(sizes),
                 pa.array([sketch(grams[a:b]) if w else None for a, b, w in zip(bounds, bounds[1:], wanted)], pa.binary())],
                ["id", "key", "n", "sketch"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(describe, f"id {kind}, key long, n long, sketch binary")


class GramSets:
    """The n-grams of chosen sets, made anew from one text each.

    Sketches tell nearly all unlike candidates apart. The n-grams of the others
    take several times the room of their texts, so only they are ever written.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, sketches: DataFrame, work: Workspace) -> None:
        self.texts = docs.select(F.xxhash64(id_col), text_col)
        self.sketches, self.work = sketches, work

    def of(self, keys: DataFrame) -> DataFrame:
        """``(key, grams)`` of the sets in ``keys``, and of few others."""
        chosen = self.work.save(self.sketches.select("key", "row").join(keys.toDF("key").distinct(), "key", "left_semi"))
        rows, named = (BlockedBloom.of_column(chosen.select(column), words=1 << 18) for column in ("row", "key"))

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            needed = (batch.filter(pa.array(rows.test(batch.column(0).to_numpy()))) for batch in batches)
            for _, grams, bounds in _chunks(needed, 1):
                keys, first = np.unique(set_keys(grams, bounds).view(np.int64), return_index=True)
                wanted = named.test(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[wanted]), pa.array([grams[bounds[i]:bounds[i + 1]].tobytes() for i in first[wanted]], pa.binary())],
                    ["key", "grams"])

        # Rows that repeat an id may repeat its text as well.
        return self.work.save(self.texts.mapInArrow(build, "key long, grams binary").dropDuplicates(["key"]))


def sketch(grams: np.ndarray) -> bytes:
    """How many n-grams fall into each of ``SKETCH`` classes, up to 255."""
    return np.minimum(np.bincount((grams % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH), 255).astype(np.uint8).tobytes()


def may_be_similar(a: bytes, b: bytes, total: int) -> bool:
    """False only if the sketches differ more than similar sets of ``total`` n-grams can."""
    few, many = SIMILAR
    difference = np.abs(np.frombuffer(a, np.uint8).astype(np.int64) - np.frombuffer(b, np.uint8)).sum()
    return difference * (many + few) <= total * (many - few)


def similar(a: bytes, b: bytes) -> bool:
    """Whether the sets' intersection is large enough against their union."""
    few, many = SIMILAR
    left, right = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    at = np.minimum(np.searchsorted(right, left), len(right) - 1)
    common = int((right[at] == left).sum())
    return many * common >= few * (len(left) + len(right) - common)


def named_sets(sets: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """The sets whose key is in ``keys``, and few others, so that only these move. Python sees their keys alone."""
    named = BlockedBloom.of_column(keys.distinct(), words=1 << 18)

    @F.pandas_udf("boolean")
    def needed(keys: pd.Series) -> pd.Series:
        return pd.Series(named.test(keys.to_numpy()))

    return sets.select("key", *columns).filter(needed("key"))


def verified(pairs: DataFrame, sketches: DataFrame, grams: GramSets, work: Workspace) -> DataFrame:
    """The pairs (a, b) of set keys that are similar, compared exactly."""
    def with_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("key").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
        return pairs.select("a", "b", *(f"{c}_{side}" for c in columns for side in "ab"))

    def by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns[2:]))
            yield batch.select(["a", "b"]).filter(pa.array([may_be_similar(x, y, m + n) for m, n, x, y in rows], pa.bool_()))

    def by_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array(
                [similar(x.as_py(), y.as_py()) for x, y in zip(batch.column(2), batch.column(3))], pa.bool_()))

    few, many = SIMILAR
    either = F.explode(F.array("a", "b"))
    sized = with_sets(pairs, named_sets(sketches, pairs.select(either), "n", "sketch"), "n", "sketch").filter(
        many * F.least("n_a", "n_b") >= few * F.greatest("n_a", "n_b"))
    likely = work.save(sized.mapInArrow(by_sketch, "a long, b long"))
    if likely.isEmpty():
        return likely
    return with_sets(likely, grams.of(likely.select(either)), "grams").mapInArrow(by_grams, "a long, b long")


def has_partner(sizes: np.ndarray, classes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Which sets may be similar to one of another class, as far as their sketches tell."""
    few, many = SIMILAR
    difference = np.array([np.abs(sketches - own).sum(axis=1) for own in sketches.astype(np.int16)])
    likely = difference * (many + few) <= (sizes + sizes[:, None]) * (many - few)
    return (likely & (classes != classes[:, None])).any(axis=1)


def likely_members(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """The members ``(group, key, n, class)`` of small groups that ``has_partner`` finds."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column(0).flatten()
            n, classes = (sets.field(name).to_numpy() for name in ("n", "class"))
            counters = np.frombuffer(b"".join(sets.field("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
            bounds = np.append(0, np.cumsum(pc.list_value_length(batch.column(0)).to_numpy()))
            found = [has_partner(n[a:b], classes[a:b], counters[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([sets.field(name) for name in ("group", "key", "n", "class")],
                                             ["group", "key", "n", "class"]).filter(pa.array(np.concatenate([np.empty(0, bool), *found])))

    return (members.join(sketches.select("key", "n", "sketch"), "key")
            .groupBy("group").agg(F.collect_list(F.struct("group", "key", "n", "class", "sketch")).alias("sets"))
            .select("sets").mapInArrow(compare, "group long, key long, n long, class long"))


def joining_links(table: pa.Table) -> pa.Table:
    """Links between similar sets of two blocks, as few as connect what all such links would.

    Every set of block ``low`` is compared with all sets of the table, except
    that sets of one ``class`` count as connected.
    """
    few, many = SIMILAR
    keys, classes, block = (table[name].to_numpy() for name in ("key", "class", "block"))
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["grams"]]
    sizes = np.array([*map(len, sets)])
    _, code, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = holders[code] > 1
    bounds = np.append(0, np.cumsum(common))[np.append(0, np.cumsum(sizes))]
    code = code[common]
    marks = np.zeros(len(holders), bool)
    hits = np.zeros(len(code) + 1, np.int32)
    label = np.unique(classes, return_inverse=True)[1]
    links = []
    for i in np.flatnonzero(block == table["low"][0].as_py()).tolist():
        own = code[bounds[i]:bounds[i + 1]]
        marks[own] = True
        np.cumsum(marks[code], out=hits[1:])
        marks[own] = False
        both = np.diff(hits[bounds]).astype(np.int64)
        near = np.flatnonzero((many * both >= few * (sizes[i] + sizes - both)) & (label != label[i]))
        for other, at in zip(*np.unique(label[near], return_index=True)):
            links.append((keys[i], keys[near[at]]))
            label[label == other] = label[i]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])


def linked_in_blocks(members: DataFrame, grams: GramSets) -> DataFrame:
    """Links (a, b) that connect all similar ``members`` (group, key, n, class) of each group.

    Members are dealt to blocks of bounded size, and a task compares two
    blocks, so no row or task grows with a group. Members of a group's largest
    class are connected already and only meet the others.
    """
    def blocks(count: str, total: str) -> Column:
        return F.ceil(F.greatest(F.col(count) / BLOCK_SETS, F.col(total) / BLOCK_GRAMS, F.least(F.lit(BLOCKS), F.col(count) / 32)))

    sizes = (members.groupBy("group", "class").agg(F.count(F.lit(1)).alias("count"), F.sum("n").alias("grams"))
             .groupBy("group").agg(F.max(F.struct("count", "class", "grams")).alias("main"),
                                   F.sum("count").alias("count"), F.sum("grams").alias("grams"))
             .select("group", F.col("main.class").alias("main"), blocks("main.count", "main.grams").alias("main_blocks"),
                     (F.col("count") - F.col("main.count")).alias("count"), (F.col("grams") - F.col("main.grams")).alias("grams"))
             .filter("count > 0").withColumn("blocks", blocks("count", "grams")))
    connected = F.col("class") == F.col("main")
    place = F.xxhash64("key")
    dealt = members.join(sizes.drop("count", "grams"), "group").select(
        "group", "key", "class",
        F.when(connected, F.col("blocks") + F.pmod(place, "main_blocks")).otherwise(F.pmod(place, "blocks")).alias("block"),
        F.when(connected, F.col("blocks")).otherwise(F.col("blocks") + F.col("main_blocks")).alias("partners"))
    met = dealt.join(grams.of(members.select("key")), "key").withColumn(
        "partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("partners") - 1)))
    return (met.select("group", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"),
                       "block", "key", "class", "grams")
            .groupBy("group", "low", "high").applyInArrow(joining_links, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)``: the group of near duplicates of every row.

    Documents are linked when their sets of five-word n-grams have a Jaccard
    similarity of at least 0.75; ``component_id`` is the smallest id reached
    over links. Texts without words are linked with nothing. Rows that repeat
    an id are copies of one document. Other columns are not read.

    Documents with equal sets are one candidate. In every group that shares a
    signature all members are first compared with one of them. Only groups
    that this leaves in several components go on. In small ones, sketches tell
    which members may be similar to one of another component; these, and all
    members of large ones, are compared exactly, in blocks. Pairs exist only
    inside a task, and only links that connect something leave it. So a large
    group of copies costs one comparison each, and one whose members stay
    apart takes time for all its pairs, but never holds them.
    """
    bound_batches(docs.sparkSession)
    work = Workspace(docs.sparkSession, "near-dedup")
    groups = work.save(candidate_groups(docs, text_col, frequent_shingles(docs, text_col)))
    described = work.save(document_sets(docs, id_col, text_col, BlockedBloom.of_column(
        groups.select("key").union(groups.select("group")).distinct())))
    sketches = work.save(described.filter("sketch is not null").select(
        "key", "n", "sketch", F.xxhash64("id").alias("row")).dropDuplicates(["key"]))
    grams = GramSets(docs, id_col, text_col, sketches, work)
    pairs = groups.filter("near").select(F.least("group", "key").alias("a"), F.greatest("group", "key").alias("b")).distinct()
    classes = components(verified(work.save(pairs), sketches, grams, work), work)

    members = work.save(groups.select("group", "key").join(classes.withColumnRenamed("node", "key"), "key", "left")
                        .select("group", "key", F.coalesce("component", "key").alias("class")))
    apart = (members.groupBy("group").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count(F.lit(1)).alias("count"))
             .filter("low < high").select("group", (F.col("count") > SKETCHED).alias("large")))
    members = work.save(members.join(apart, "group"))
    large = members.filter("large")
    unsettled = work.save(likely_members(members.filter("not large"), sketches).union(
        large.join(named_sets(sketches, large.select("key"), "n"), "key").select("group", "key", "n", "class")))
    if not unsettled.isEmpty():
        classes = components(classes.toDF("a", "b").union(linked_in_blocks(unsettled, grams)), work)

    joined = described.select("id", "key", "n").join(classes, F.col("key") == F.col("node"), "left").select(
        "id", "n", F.coalesce("component", "key").alias("class"))
    linked = joined.filter("n > 0")
    least = linked.groupBy("class").agg(F.min("id").alias("component_id"))
    result = saved(linked.join(least, "class").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")
                   .union(joined.filter("n = 0").select("id", "n", "id")), "near-duplicates")
    work.remove()
    return result
