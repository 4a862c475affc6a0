"""Blocked Bloom filter over 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROBES = 8


class BlockedBloom:
    """A Bloom filter whose eight bits per key all lie in one 512-bit block.

    A lookup touches one cache line. Sixteen bits per key give about one
    false hit in a thousand; a key that was added is always found.
    """

    def __init__(self, hashes: np.ndarray, bits_per_key: int = 16) -> None:
        blocks = max(1, -(-len(hashes) * bits_per_key // 512))
        self.words = np.zeros((blocks, 8), np.uint64)
        block, bits = self._place(hashes)
        np.bitwise_or.at(self.words, (block[:, None], np.arange(PROBES)), bits)

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = hashes.astype(np.int64).view(np.uint64)
        block = (keys >> np.uint64(32)) % np.uint64(len(self.words))
        # One bit in each of the block's eight words, chosen by the low half of the key.
        odd = np.arange(1, 2 * PROBES, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bit = ((keys & np.uint64(0xFFFFFFFF))[:, None] * odd) >> np.uint64(58)
        return block.astype(np.int64), np.uint64(1) << bit

    def __contains__(self, key: int) -> bool:
        return bool(self.test(np.array([key]))[0])

    def test(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes may have been added."""
        block, bits = self._place(hashes)
        return ((self.words[block] & bits) == bits).all(axis=1)

    @classmethod
    def of_column(cls, keys: DataFrame, words: int = 1 << 20) -> BlockedBloom:
        """The filter of a distributed column of longs, of a fixed number of 64-bit words.

        Only the filter reaches the driver, never the keys. More keys than fit
        make it let more false hits through.
        """
        bloom = cls(np.empty(0, np.int64))
        bloom.words = np.zeros((words // PROBES, PROBES), np.uint64)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block, bits = bloom._place(batch.column(0).to_numpy())
                at = block[:, None] * PROBES + np.arange(PROBES)
                yield pa.RecordBatch.from_arrays([pa.array(at.ravel()), pa.array(bits.ravel().view(np.int64))], ["at", "bits"])

        found = keys.mapInArrow(place, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
        bloom.words.ravel()[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        return bloom
