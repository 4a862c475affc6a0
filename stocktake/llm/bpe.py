"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens (words with their leading space, numbers,
punctuation, white space) and every pre-token is merged on its own. Merging
uses a rank queue: one bucket of list positions per merge rank and a two-level
bitmap of the buckets in use, so the next merge is found by two find-first-set
steps however long the pre-token is.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stocktake.llm.store import read_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Pre-tokens whose ids a Python worker remembers.
CACHED_WORDS = 600_000
#: Pre-tokens of up to this many bytes are merged together; longer ones each on their own.
BATCHED_BYTES = 128
#: Characters split and encoded at a time.
CHUNK_CHARS = 8_000_000


def load_ranks(data: bytes) -> dict[bytes, int]:
    """The merge ranks of a rank file: a base64 token and its rank per line."""
    pairs = (line.split() for line in io.BytesIO(data))
    return {base64.b64decode(pair[0]): int(pair[1]) for pair in pairs if pair}


def _character_classes() -> np.ndarray:
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            classes[run.start():run.end()] = kind
    return classes


class PreTokenizer:
    """Cuts a text where the split pattern of the rank files cuts it.

    The pattern takes, in this order: an English contraction (``'s 't 'm 'd
    're 've 'll``), letters, numbers or other characters with at most one
    leading space, white space up to the last character before a word, other
    white space.
    """

    def __init__(self) -> None:
        self.classes = _character_classes()

    def starts(self, text: str) -> np.ndarray:
        """Positions at which pre-tokens start, and the text's length."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        n = len(codes)
        if not n:
            return np.zeros(1, np.int64)
        kinds = self.classes[codes]
        start = np.ones(n + 1, bool)
        start[1:n] = kinds[1:] != kinds[:-1]
        after_space = np.flatnonzero((kinds[1:] != SPACE) & (kinds[:-1] == SPACE)) + 1
        start[after_space - 1] = True
        start[after_space[codes[after_space - 1] == 32]] = False
        quotes = np.flatnonzero(codes == 39)
        for i in quotes[start[quotes]].tolist():
            length = 2 if text[i + 1:i + 2] in ("s", "t", "m", "d") else 3 if text[i + 1:i + 3] in ("re", "ve", "ll") else 0
            if length:
                start[i + 1:i + length] = False
                start[i + length] = True
        return np.flatnonzero(start)

    def split(self, text: str) -> list[str]:
        at = self.starts(text).tolist()
        return [text[a:b] for a, b in zip(at, at[1:])]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one pre-token: always merge the leftmost pair of lowest rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    after = list(range(1, n + 2))   # start of the next part
    before = list(range(-1, n))     # start of the previous part
    pair = [-1] * (n + 1)           # rank of the part at a position joined with the next one
    buckets: dict[int, list[int]] = {}
    blocks: dict[int, int] = {}     # 256 ranks each: which buckets hold positions
    top = 0                         # which blocks hold buckets

    def push(position: int) -> None:
        nonlocal top
        second = after[position]
        rank = ranks.get(piece[position:after[second]], -1) if second < n else -1
        pair[position] = rank
        if rank >= 0:
            if rank in buckets:
                heappush(buckets[rank], position)
            else:
                buckets[rank] = [position]
                block = rank >> 8
                blocks[block] = blocks.get(block, 0) | 1 << (rank & 255)
                top |= 1 << block

    for position in range(n - 1):
        push(position)
    while top:
        block = (top & -top).bit_length() - 1
        bits = blocks[block]
        rank = block << 8 | (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del buckets[rank]
            blocks[block] = bits = bits & bits - 1
            if not bits:
                top &= top - 1
        if pair[position] != rank:
            continue                # the pair was merged away meanwhile
        second = after[position]
        third = after[second]
        after[position] = third
        before[third] = position
        pair[second] = -1
        push(position)
        if position:
            push(before[position])
    ids, position = [], 0
    while position < n:
        ids.append(ranks[piece[position:after[position]]])
        position = after[position]
    return ids


class RankQueue:
    """Merges many short pre-tokens at once with one queue.

    Each step takes the lowest rank in use and merges its leftmost pair in
    every pre-token that has one, which for each of them is the order of
    :func:`merge`.
    """

    END = (1 << 20) - 1  # stands where a pre-token has no next part

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted((ranks[token[:i]] << 20 | ranks[token[i:]], rank)
                       for token, rank in ranks.items() for i in range(1, len(token))
                       if token[:i] in ranks and token[i:] in ranks)
        self.pairs = np.array([key for key, _ in pairs] + [1 << 62], np.int64)
        self.joined = np.array([rank for _, rank in pairs] + [-1], np.int64)

    def _ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << 20 | second
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.joined[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each pre-token, as little-endian 32-bit integers."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths)
        n = int(ends[-1])
        part = np.append(self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], self.END)
        owner = np.repeat(np.arange(len(pieces)), lengths)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = after[n] = n
        before[ends - lengths] = n
        pair = self._ranks(part, part[after])
        buckets: dict[int, list[np.ndarray]] = {}
        blocks: dict[int, int] = {}
        top = 0

        def push(positions: np.ndarray) -> None:
            nonlocal top
            found = pair[positions]
            positions, found = positions[found >= 0], found[found >= 0]
            if not len(positions):
                return
            order = np.argsort(found, kind="stable")
            positions, found = positions[order], found[order]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(found)]
            for rank, a, b in zip(found[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if rank in buckets:
                    buckets[rank].append(positions[a:b])
                else:
                    buckets[rank] = [positions[a:b]]
                    blocks[rank >> 8] = blocks.get(rank >> 8, 0) | 1 << (rank & 255)
                    top |= 1 << (rank >> 8)

        push(np.arange(n))
        while top:
            block = (top & -top).bit_length() - 1
            bits = blocks[block]
            rank = block << 8 | (bits & -bits).bit_length() - 1
            blocks[block] = bits & bits - 1
            if not blocks[block]:
                top &= top - 1
            bucket = buckets.pop(rank)
            found = bucket[0] if len(bucket) == 1 else np.sort(np.concatenate(bucket))
            found = found[pair[found] == rank]  # the others were merged away meanwhile
            again = np.append(False, owner[found[1:]] == owner[found[:-1]])[:len(found)]
            later, found = found[again], found[~again]
            second = after[found]
            third = after[second]
            part[found], part[second], pair[second] = rank, -1, -1
            after[found], before[third] = third, found
            changed = np.concatenate([found, before[found]])
            pair[changed] = self._ranks(part[changed], part[after[changed]])
            push(np.concatenate([changed, later]))
        kept = np.flatnonzero(part[:n] >= 0)
        counts = np.bincount(owner[kept], minlength=len(pieces))
        packed = part[kept].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(counts)).tolist()]
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]


class BytePairCodec:
    """Encodes texts to ids and decodes ids to bytes by one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.queue = RankQueue(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pre_tokenizer = PreTokenizer()
        self.words: dict[str, bytes] = {}  # pre-token to its ids as 32-bit integers

    def _learn(self, words: set[str]) -> None:
        new = words - self.words.keys()
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words, new = {}, words
        short, pieces = [], []
        for word in new:
            piece = word.encode("utf-8", "replace")
            if piece in self.ranks:
                self.words[word] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > BATCHED_BYTES:
                self.words[word] = np.array(merge(piece, self.ranks), "<u4").tobytes()
            else:
                short.append(word)
                pieces.append(piece)
        if pieces:
            self.words.update(zip(short, self.queue.merge(pieces)))

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, working on a few million characters at a time."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            waiting.append(self.pre_tokenizer.split(text))
            size += len(text)
            if size >= CHUNK_CHARS:
                yield from self._encoded(waiting)
                waiting, size = [], 0
        yield from self._encoded(waiting)

    def _encoded(self, split: list[list[str]]) -> Iterator[np.ndarray]:
        self._learn(set().union(*split))
        for words in split:
            yield np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_CODECS: dict[str, BytePairCodec] = {}


def codec(rank_file: str) -> BytePairCodec:
    """The codec of a rank file, read once by each process."""
    if rank_file not in _CODECS:
        _CODECS[rank_file] = BytePairCodec(load_ranks(read_bytes(rank_file)))
    return _CODECS[rank_file]


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids array<int>)`` of every whole text; a null text has no ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(rank_file)
        for batch in batches:
            rows = [ids.view("<i4") for ids in bpe.encode(text.as_py() or "" for text in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>")


def token_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: token count, digest of the ids, and digest of the bytes decoded from them.

    Every row gives one row, repeated rows too. Null and empty texts have no
    tokens. Other columns of ``docs`` are not read.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(rank_file)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for ids in bpe.encode(text.as_py() or "" for text in batch.column(1)):
                counts.append(len(ids))
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        digest, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
