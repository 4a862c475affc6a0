"""Chat conversations as prefix trees for training.

Conversations that begin with the same turns share them: sorted by their
turns, they form a prefix tree in depth-first order, and each adds only its
own branch. A branch carries the position of its first character in the
conversation and the intervals of the shard's text that it attends to.

Turns are written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Inside roles and texts a backslash goes before ``|`` of ``<|``
and before every backslash, so no text can end its turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stocktake.session import saved

START, END = "<|im_start|>", "<|im_end|>\n"
#: Role whose texts the model learns to write.
LEARNED_ROLE = "assistant"
TURN = re.compile(r"<\|im_start\|>((?:\\.|[^\\\n])*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
BRANCHES = ("shard long, line long, conv_id long, start long, position long, text string, "
            "attends array<struct<start:long,stop:long>>, learned array<struct<start:long,stop:long>>")


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn and the bounds of its text."""
    head = START + escape(role).replace("\n", "\\\n") + "\n"
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body)


def prefix_branches(rows: Iterator[tuple[int, list[tuple[str, str]]]]) -> Iterator[tuple]:
    """Conversations in tree order as branches: what each adds to the ones before."""
    path: list[tuple] = []  # turn, its first character in the shard, its end there
    written = 0
    for conv_id, turns in rows:
        shared = 0
        while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
            shared += 1
        del path[shared:]
        attends: list[list[int]] = []
        for _, start, stop in path:
            if attends and attends[-1][1] == start:
                attends[-1][1] = stop
            else:
                attends.append([start, stop])
        start, position = written, sum(stop - begin for begin, stop in attends)
        added, learned, at = [], [], position
        for role, text in turns[shared:]:
            turn, first, last = format_turn(role, text)
            if role == LEARNED_ROLE:
                learned.append({"start": at + first, "stop": at + last})
            path.append(((role, text), written, written + len(turn)))
            written += len(turn)
            at += len(turn)
            added.append(turn)
        yield conv_id, start, position, "".join(added), [{"start": a, "stop": b} for a, b in attends], learned


@F.pandas_udf(StringType())
def tree_path(turns: pd.Series) -> pd.Series:
    """The running digests of a conversation's turns, joined: equal beginnings give equal beginnings."""
    def path(hashes: Iterable[str]) -> str:
        digest, steps = b"", []
        for turn in hashes:
            digest = hashlib.md5(digest + turn.encode()).digest()
            steps.append(digest[:8].hex())
        return "".join(steps)

    return turns.map(path)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One branch per conversation, stored, in shards that can be read on their own.

    Rows of ``conversations`` (conv_id, turn, role, text) are taken by turn,
    null turns first, ties by role and text; a repeated row is a turn of its
    own. Null roles and texts are empty. Other columns are not read.

    A conversation is one record and must fit a worker's memory. Shared
    beginnings may be common to any number of conversations: the tree is cut
    into shards by range, and a shard repeats only the turns that lead to it.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = (conversations.select("conv_id", turn.alias("t")).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("t")).alias("turns")))
    # The path sorts equal beginnings next to each other.
    hashes = F.transform("turns", lambda t: F.md5(F.to_json(F.struct(t["role"], t["text"]))))
    ordered = (whole.select("conv_id", "turns", tree_path(hashes).alias("path"))
               .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").drop("path"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, line = TaskContext.get().partitionId(), 0
        rows = ((row["conv_id"], [(t["role"], t["text"]) for t in row["turns"]])
                for batch in batches for slim in range(0, len(batch), 500) for row in batch.slice(slim, 500).to_pylist())
        waiting = []
        schema = pa.schema([("shard", pa.int64()), ("line", pa.int64()), ("conv_id", pa.int64()), ("start", pa.int64()),
                            ("position", pa.int64()), ("text", pa.string()), ("attends", pa.list_(SPAN)), ("learned", pa.list_(SPAN))])
        for branch in prefix_branches(rows):
            waiting.append(dict(zip(schema.names, (shard, line, *branch))))
            line += 1
            if len(waiting) == 1000:
                yield pa.RecordBatch.from_pylist(waiting, schema=schema)
                waiting = []
        yield pa.RecordBatch.from_pylist(waiting, schema=schema)

    return saved(ordered.mapInArrow(build, BRANCHES), "chat")


def read_conversations(branches: DataFrame) -> DataFrame:
    """Digests of the conversations rebuilt from the branches of their shards.

    ``loss_sha256`` covers all characters under the loss mask, unescaped.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, whole, learned = None, "", []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, whole, learned = row["shard"], "", []
                whole = whole[:row["position"]] + row["text"]
                learned = [s for s in learned if s["stop"] <= row["position"]] + row["learned"]
                turns = [(unescape(role), unescape(text)) for role, text in TURN.findall(whole)]
                masked = "".join(unescape(whole[s["start"]:s["stop"]]) for s in learned)
                found.append((row["conv_id"], len(turns), _sha("".join(f"{r}\n{t}\n" for r, t in turns)),
                              len(masked), _sha(masked), len(whole)))
            names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], schema=pa.schema(list(zip(names, kinds))))

    return branches.repartition("shard").sortWithinPartitions("shard", "line").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
