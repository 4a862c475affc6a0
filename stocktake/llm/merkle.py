"""A manifest of a dataset: one digest for all rows, and a short proof for each of them.

The rows of each group are the leaves of a hash tree, in the order of their
ids, and the roots of these trees are the leaves of a last one. Whoever knows
the root can check any single row with the digests beside its way up.

A leaf's place is a rank query: bitmaps hold the ids of each group, and a
directory of their counts tells how many ids come before each bitmap. So rows
are never sorted. Blocks of consecutive places then shrink to one digest each.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.store import Workspace
from stocktake.operators.ordinal import with_ordinal
from stocktake.session import saved

#: Bits of an id that are a place in its bitmap, the most that Spark's bitmaps hold.
BITMAP_BITS = 15
#: Bits of a bitmap's number that each level of the directory takes in, and levels that suffice for 64-bit ids.
DIRECTORY_BITS, DIRECTORY_LEVELS = 17, 2
#: A block of 2^12 places is one group, which takes 12 levels of a tree off at once.
BLOCK_BITS = 12
#: Length of one step of a proof, and the step of a node without a sibling.
STEP = 65
ALONE = "-" * STEP


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, ``-`` for a null."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def id_ranks(leaves: DataFrame, work: Workspace) -> DataFrame:
    """``leaves`` (tree, key, ...) with ``place``, how many smaller keys the tree has, and its ``size``."""
    in_bitmap = F.col("key").bitwiseAND((1 << BITMAP_BITS) - 1)
    leaves = leaves.withColumn("number", F.shiftright("key", BITMAP_BITS))
    bitmaps = work.save(leaves.groupBy("tree", "number").agg(F.bitmap_construct_agg(in_bitmap).alias("bitmap"))
                        .withColumn("n", F.bitmap_count("bitmap")))

    def counted_before(nodes: DataFrame, level: int) -> DataFrame:
        """Keys of the tree in earlier nodes: those with the same parent, and all of earlier parents."""
        if level == DIRECTORY_LEVELS:
            return nodes.withColumn("before", F.sum("n").over(Window.partitionBy("tree").orderBy("number")) - F.col("n"))
        nodes = nodes.withColumn("parent", F.shiftright("number", DIRECTORY_BITS))
        parents = counted_before(nodes.groupBy("tree", F.col("parent").alias("number")).agg(F.sum("n").alias("n")), level + 1)
        parents = parents.select("tree", F.col("number").alias("parent"), F.col("before").alias("above"))
        siblings = Window.partitionBy("tree", "parent").orderBy("number")
        return (nodes.withColumn("earlier", F.sum("n").over(siblings) - F.col("n")).join(parents, ["tree", "parent"])
                .select("tree", "number", "n", (F.col("above") + F.col("earlier")).alias("before")))

    directory = counted_before(bitmaps.select("tree", "number", "n"), 0).drop("n")
    sizes = bitmaps.groupBy("tree").agg(F.sum("n").alias("size"))
    found = bitmaps.drop("n").join(directory, ["tree", "number"]).join(sizes, "tree")
    # Count the bits of all whole bytes below the key's place, then those below it in its own byte.
    whole = F.shiftright(in_bitmap, 3).cast("int")
    byte = F.conv(F.hex(F.substring("bitmap", whole + 1, F.lit(1))), 16, 10).cast("long")
    lower = F.expr("shiftleft(1L, cast(key & 7 as int)) - 1")
    rank = F.bitmap_count(F.substring("bitmap", F.lit(1), whole)) + F.bit_count(byte.bitwiseAND(lower))
    return leaves.join(found, ["tree", "number"]).withColumn("place", F.col("before") + rank).drop(
        "number", "bitmap", "before")


def _levels(slots: list[str], size: int, bits: int) -> list[list[str]]:
    """A block's digests, then those of ``bits`` levels above, fewer if the tree, here ``size`` wide, ends before."""
    levels = [slots]
    for _ in range(min(bits, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def _slots(block: pa.Table) -> list[str]:
    """The digests of a block by their places; of several for one place, the least."""
    found: dict[int, str] = {}
    for place, node in zip(block["place"].to_pylist(), block["digest"].to_pylist()):
        found[place] = min(node, found.get(place, node))
    return [found[place] for place in sorted(found)]


def climb(nodes: DataFrame, work: Workspace) -> list[DataFrame]:
    """``nodes`` (tree, size, place, digest, ...) and what each pass leaves of them, down to the roots."""
    bits = BLOCK_BITS

    def shrink(block: pa.Table) -> pa.Table:
        size, place = block["size"][0].as_py(), block["place"][0].as_py()
        return pa.table({"tree": [block["tree"][0].as_py()], "size": [(size - 1 >> bits) + 1],
                         "place": [place >> bits], "digest": [_levels(_slots(block), size, bits)[-1][0]]})

    passes = [nodes]
    while not passes[-1].where("size > 1").isEmpty():
        blocks = passes[-1].select("tree", "size", "place", "digest").groupBy("tree", F.shiftright("place", bits))
        passes.append(work.save(blocks.applyInArrow(shrink, "tree string, size long, place long, digest string")))
    return passes


def descend(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first of ``passes`` with ``subroot`` and ``proof``, from those of the trees' roots (tree, place, ...)."""
    bits = BLOCK_BITS

    def trace(block: pa.Table, above: pa.Table) -> pa.Table:
        """A block's proofs: the steps inside the block, then those of the node above it."""
        levels = _levels(_slots(block), block["size"][0].as_py(), bits)
        proofs = above["proof"].to_pylist()
        for level in reversed(levels[:-1]):
            steps = [("l" if i & 1 else "r") + level[i ^ 1] if i ^ 1 < len(level) else ALONE for i in range(len(level))]
            proofs = [step + proofs[i >> 1] for i, step in enumerate(steps)]
        own = [proofs[place & (1 << bits) - 1] for place in block["place"].to_pylist()]
        return (block.append_column("subroot", pa.array(above["subroot"].to_pylist() * len(own), pa.string()))
                .append_column("proof", pa.array(own, pa.string())))

    for nodes in reversed(passes[:-1] or passes):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        ways = above.select("tree", "place", "subroot", "proof").groupBy("tree", "place")
        above = nodes.groupBy("tree", F.shiftright("place", bits)).cogroup(ways).applyInArrow(
            trace, f"{schema}, subroot string, proof string")
    return above


def proofs(leaves: DataFrame, work: Workspace) -> DataFrame:
    """``leaves`` (group, id, digest, ...) with ``subroot``, ``root`` and ``proof``.

    A proof is a text of equal steps from the leaf to the root: ``l`` or ``r``,
    the side on which the sibling stands, and its digest. Dashes stand for no
    sibling; the node is then hashed alone.
    """
    # A letter before each name keeps the null group apart from the empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    key = F.coalesce(F.col("id").cast("long"), F.lit(-1 << 63))
    passes = climb(work.save(id_ranks(leaves.select("*", tree.alias("tree"), key.alias("key")), work)), work)
    subroots = work.save(with_ordinal(passes[-1].select("tree", "digest").distinct(), [F.asc("tree")], "ordinal"))
    top = climb(subroots.select(F.lit("").alias("tree"), F.lit(subroots.count()).alias("size"),
                                (F.col("ordinal") - 1).alias("place"), "digest", F.col("tree").alias("name")), work)
    root = top[-1].agg(F.min("digest")).first()[0]
    start = top[-1].select("tree", "place", F.lit("").alias("subroot"), F.lit("").alias("proof"))
    roots = descend(top, start).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"),
                                       F.col("digest").alias("subroot"), "proof")
    return descend(passes, roots).drop("tree", "key", "size", "place").withColumn("root", F.lit(root).cast("string"))


def folded(leaf: str, proof: str) -> str:
    """The root that follows from a leaf and its proof."""
    for at in range(0, len(proof), STEP):
        side, sibling = proof[at], proof[at + 1:at + STEP]
        leaf = digest(sibling + leaf if side == "l" else leaf + sibling if side == "r" else leaf)
    return leaf


def checked(leaves: DataFrame) -> DataFrame:
    """``(id, leaf, subroot, root, proof_sha256, folded_root, verified)`` of every row of ``leaves``.

    ``leaves`` has ``group``, ``id``, ``digest`` and ``claim``: the digest that
    a copy of the row is said to have, null where it is the same.
    ``folded_root`` follows from the claim and the proof; only if it is the root
    is the copy ``verified``. ``proof_sha256`` sums up the proof's digests.

    Ids are whole numbers. Groups are ordered by their bytes, the null group
    first; a null id stands where the smallest possible number would. Rows that
    repeat an id of their group share one leaf, the one with the least digest,
    so only copies of it are verified. Without leaves there are no rows.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            siblings, found = [], []
            for leaf, claim, proof in zip(*(batch.column(i).to_pylist() for i in (1, 2, 5))):
                steps = (proof[at:at + STEP] for at in range(0, len(proof), STEP))
                siblings.append(digest("".join(step[1:] for step in steps if step != ALONE)))
                found.append(folded(claim or leaf, proof))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), batch.column(4), pa.array(siblings, pa.string()),
                 pa.array(found, pa.string())], ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    work = Workspace(leaves.sparkSession, "manifest")
    leaves = work.save(leaves.select("group", "id", "digest", "claim"))
    kind = leaves.schema["id"].dataType.simpleString()
    result = saved(proofs(leaves, work).select("id", "digest", "claim", "subroot", "root", "proof").mapInArrow(
        check, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
        .withColumn("verified", F.col("folded_root") == F.col("root")), "manifest")
    work.remove()
    return result
