"""Bit-sliced Hamming distance computation over 64 fingerprints at a time.

Fingerprints are stored as bit planes: word ``planes[b, k]`` holds bit b of the 64 fingerprints in block k, one per
lane. A single XOR therefore compares a probe's bit with a whole block. The 64 distance counters are also bit-sliced,
with one word per counter bit, and a block is pruned once all of its lanes have overflowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 64
_LANES_PER_BLOCK = 64
_ALL_LANES_MASK = np.uint64(2**_LANES_PER_BLOCK - 1)
_PLANES_PER_CHECK = 8
_BLOCKS_PER_BATCH = 2**16


def find_component_minima(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return the minimum of each fingerprint's connected component, within consecutive buckets of ``bucket_sizes``."""
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, bucket_sizes, radius):
        roots = _union_pairs(roots, left, right)
    minima = fingerprints.copy()
    np.minimum.at(minima, roots, fingerprints)
    return minima[roots]


def find_close_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for fingerprints in the same bucket that differ in at most ``radius`` bits."""
    planes = _to_bit_planes(fingerprints)
    # Each fingerprint probes the blocks that hold the rest of its bucket.
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    probe_indices = np.flatnonzero(np.arange(len(bucket_ends)) + 1 < bucket_ends)
    blocks_per_probe = (
        (bucket_ends[probe_indices] - 1) // _LANES_PER_BLOCK
        - (probe_indices + 1) // _LANES_PER_BLOCK
        + 1
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(blocks_per_probe) // _BLOCKS_PER_BATCH)) + 1
    )
    for batch, counts in zip(
        np.split(probe_indices, split_points), np.split(blocks_per_probe, split_points)
    ):
        probes = np.repeat(batch, counts)
        blocks = (
            (probes + 1) // _LANES_PER_BLOCK
            + np.arange(len(probes))
            - np.repeat(np.cumsum(counts) - counts, counts)
        )
        skip_low = np.maximum(probes + 1 - blocks * _LANES_PER_BLOCK, 0).astype(
            np.uint64
        )
        skip_high = np.maximum(
            (blocks + 1) * _LANES_PER_BLOCK - bucket_ends[probes], 0
        ).astype(np.uint64)
        yield _compare_blocks(
            fingerprints,
            planes,
            probes,
            blocks,
            (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high),
            radius,
        )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES_PER_BLOCK))
    return np.stack(
        [
            np.packbits(padded >> bit & 1, bitorder="little").view(np.uint64)
            for bit in range(BITS)
        ]
    )


def _compare_blocks(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the ``active_lanes`` of its block and return the index pairs within ``radius``."""
    # Initialise the counters so that they overflow as soon as the distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    initial_count = 2**counter_width - 1 - radius
    counters = [
        np.full_like(active_lanes, _ALL_LANES_MASK if initial_count >> digit & 1 else 0)
        for digit in range(counter_width)
    ]
    for start_bit in range(0, BITS, _PLANES_PER_CHECK):
        probe_values = fingerprints[probes]
        for bit in range(start_bit, start_bit + _PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[plane, blocks] ^ (-(probe_values >> plane & 1)).view(np.uint64)
                for plane in (bit, bit + 1)
            )
            # A carry-save adder sums two planes at once and propagates a single carry to the higher counter bits.
            half_sum = diff_a ^ diff_b
            counters[0], carry = (
                counters[0] ^ half_sum,
                diff_a & diff_b | counters[0] & half_sum,
            )
            for digit in range(1, counter_width):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            active_lanes &= ~carry
        remaining = np.flatnonzero(active_lanes)
        probes, blocks, active_lanes, *counters = (
            array[remaining] for array in (probes, blocks, active_lanes, *counters)
        )
    rows, lanes = np.nonzero(_unpack_bits(active_lanes))
    return probes[rows], blocks[rows] * _LANES_PER_BLOCK + lanes


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair using union-find. ``roots`` maps every index to the smallest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
