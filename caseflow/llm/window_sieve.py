"""A Bloom filter over word n-grams (windows), used to cheaply rule out texts that match none of a large set of n-grams.

All probes for an n-gram fall in the same filter block, so Spark can partition the n-grams by block and each task can
build its blocks independently.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, pmod
from xxhash import xxh3_64_intdigest

from caseflow.llm.shipping import ship_library

_NUM_PROBES = 8
_BLOCK_BYTES = 2**14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowBloomFilter:
    """A blocked Bloom filter of ``size`` bytes. Undersizing it adds false positives but never false negatives."""

    def __init__(self, size: int, widths: Collection[int]):
        num_blocks = -(-size // _BLOCK_BYTES)
        self.blocks = np.zeros((num_blocks, size // num_blocks), np.uint8)
        self.widths = frozenset(widths)

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes produced by `window_hashes` to the filter."""
        probes = hashes.view(np.uint64)
        for _ in range(_NUM_PROBES):
            probes = _mix_hashes(probes)
            np.bitwise_or.at(self.blocks, *self._places(hashes, probes))

    def suspects(self, words: Sequence[bytes]) -> list[int]:
        """Return the distinct hashes of the n-grams in ``words`` that may be in the filter."""
        hashes = window_hashes(words, self.widths)
        probes = hashes.view(np.uint64)
        for _ in range(_NUM_PROBES):
            probes = _mix_hashes(probes)
            indices, bit_masks = self._places(hashes, probes)
            is_set = self.blocks[indices] & bit_masks != 0
            if not is_set.any():
                return []
            hashes, probes = hashes[is_set], probes[is_set]
        return np.unique(hashes).tolist()

    def _places(
        self, hashes: np.ndarray, probes: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Return the (block, byte) indices and bit masks addressed by each hash and its probe."""
        num_blocks, block_bytes = self.blocks.shape
        return (hashes % num_blocks, (probes >> 24) % block_bytes), (
            1 << (probes >> 61)
        ).astype(np.uint8)


def build_bloom_filter(windows: DataFrame, size: int) -> WindowBloomFilter:
    """Build a Bloom filter from ``(width, window)`` rows, where ``window`` is a hash from `window_hashes`.

    Only the filter's ``size`` bytes are collected to the driver.
    """
    bloom_filter = WindowBloomFilter(size, windows.agg(collect_set("width")).first()[0])
    ship_library()
    by_block = windows.select("window").repartition(
        pmod("window", lit(len(bloom_filter.blocks)))
    )
    for block_index, bits in by_block.mapInArrow(
        partial(_build_filter_blocks, size=size), "number long, bits binary"
    ).collect():
        bloom_filter.blocks[block_index] = np.frombuffer(bits, np.uint8)
    return bloom_filter


def window_hashes(words: Sequence[bytes], widths: Collection[int]) -> np.ndarray:
    """Return the signed 64-bit hash of every n-gram in ``words`` whose length is in ``widths``."""
    ngram_hashes = word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hash_arrays = [ngram_hashes[:0]]
    for width in range(1, max(widths, default=0) + 1):
        if width in widths:
            hash_arrays.append(ngram_hashes)
        ngram_hashes = _mix_hashes(ngram_hashes[:-1]) + word_hashes[width:]
    return np.concatenate(hash_arrays).view(np.int64)


def _build_filter_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    bloom_filter = WindowBloomFilter(size, ())
    for batch in batches:
        bloom_filter.add(batch["window"].to_numpy())
    for block_index in np.flatnonzero(bloom_filter.blocks.any(axis=1)):
        yield pa.record_batch(
            {
                "number": [block_index],
                "bits": [bloom_filter.blocks[block_index].tobytes()],
            }
        )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
