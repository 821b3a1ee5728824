"""Near-duplicate detection using SimHash fingerprints and bit-sliced comparison.

Fingerprints within Hamming distance r match on at least two of any r + 2 blocks of their bits (Manku et al., 2007), so
only those that share such a bucket key are compared. Oversized buckets are split recursively on the remaining bits,
which bounds task size without missing any pair. The comparisons are implemented in `caseflow.llm.bit_slices`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_from_arrays,
    min_by,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from caseflow.llm.bit_slices import BITS, find_component_minima
from caseflow.llm.frames import (
    semi_join,
    batched_udf,
    document_key,
    anti_join,
    unused_column_name,
    sanitize_text,
    with_lookup,
)
from caseflow.llm.shipping import ship_library
from caseflow.operators.components import find_component_roots
from caseflow.operators.keyed import broadcast_if_small, union_by_name
from caseflow.session import checkpointed

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_ALL_BITS_MASK = 2**BITS - 1


def fingerprint_of(text: str, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Every occurrence of a shingle counts. A text shorter
    than one shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 4096,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null and empty texts have fingerprint 0
    and are matched like any other. Null ids are matched too; ``component_id`` is null only if all ids in a group are.
    Fingerprints are deduplicated first, and no task gets a bucket of more than ``bucket_size`` distinct values.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    members = _assign_groups(docs, shingle_words, max_distance, bucket_size).select(
        "key.doc_id", "fingerprint", "group"
    )
    component_ids = members.groupBy(col("group").alias("key")).agg(
        F.min("doc_id").alias("doc_id")
    )
    return with_lookup(
        members,
        col("group"),
        component_ids,
        lambda match: {"component_id": match["doc_id"]},
    ).drop("group")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`: the one with the smallest id, nulls last.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    The schema is unchanged.
    """
    members = (
        _assign_groups(docs, shingle_words, max_distance, bucket_size)
        .groupBy("group", "key")
        .count()
    )
    min_key = min_by("key", struct(col("key.doc_id").isNull(), "key"))
    canonical_keys = (
        members.groupBy("group")
        .agg(min_key.alias("keeper"))
        .withColumnRenamed("group", "key")
    )
    flagged = with_lookup(
        members,
        col("group"),
        canonical_keys,
        lambda match: {"stays": match["keeper"] == col("key")},
    )
    duplicate_keys = checkpointed(
        flagged.filter(~col("stays") | (col("count") > 1)).select("key", "stays")
    )
    unique_docs = anti_join(docs, document_key(), broadcast_if_small(duplicate_keys))
    keys_to_dedupe = duplicate_keys.filter("stays")
    if keys_to_dedupe.isEmpty():
        return unique_docs
    key_col = unused_column_name(docs)
    exact_duplicates = semi_join(
        docs, document_key(), broadcast_if_small(keys_to_dedupe)
    )
    return unique_docs.union(
        exact_duplicates.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = 4096
) -> DataFrame:
    """Return edges ``(node, lesser)`` with the same connected components as the full ``fingerprint`` match graph."""
    if not 0 <= max_distance < BITS - 1 or bucket_size < 2 ** (max_distance + 1):
        raise ValueError(
            "max_distance must be from 0 to 62, and bucket_size at least 2 ** (max_distance + 1)"
        )
    bucket_key = struct(
        "mask", col("fingerprint").bitwiseAND(col("mask")).alias("bits")
    )
    pending = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("mask", lit(0).cast("long"))
    )
    masks, bucketed_dfs = [0], []
    while masks:
        entries = _refine_buckets(pending, masks, max_distance)
        oversized = checkpointed(
            entries.groupBy(bucket_key.alias("key"))
            .count()
            .filter(col("count") > bucket_size)
        )
        # Safe to collect: the number of masks is bounded by the distance, regardless of the number of fingerprints.
        if masks := [
            row.mask for row in oversized.select("key.mask").distinct().collect()
        ]:
            oversized = broadcast_if_small(oversized)
            pending = checkpointed(semi_join(entries, bucket_key, oversized))
            entries = anti_join(entries, bucket_key, oversized)
        bucketed_dfs.append(entries)
    buckets = (
        union_by_name(bucketed_dfs)
        .groupBy(bucket_key)
        .agg(collect_set("fingerprint").alias("members"))
    )
    candidate_buckets = buckets.select("members").filter(size("members") > 1)
    ship_library()
    return candidate_buckets.mapInArrow(
        partial(_link_buckets, max_distance=max_distance), "node long, lesser long"
    ).distinct()


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group``, the smallest fingerprint in its connected component."""
    fingerprint = batched_udf(
        partial(fingerprint_of, shingle_words=shingle_words), "long"
    )(sanitize_text())
    fingerprints = checkpointed(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    roots = find_component_roots(
        checkpointed(build_fingerprint_edges(fingerprints, max_distance, bucket_size))
    )
    return with_lookup(
        fingerprints,
        col("fingerprint"),
        roots.withColumnRenamed("node", "key"),
        lambda match: {"group": coalesce(match["root"], "fingerprint")},
    )


def _refine_buckets(
    entries: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Explode each entry into one row per child mask, which extends its mask by two blocks of the unmasked bits."""

    def refine_mask(mask: int) -> list[int]:
        unmasked_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
        blocks = [
            sum(1 << bit for bit in unmasked_bits[offset :: max_distance + 2])
            for offset in range(max_distance + 2)
        ]
        unsigned_masks = [
            (mask | left | right) & _ALL_BITS_MASK
            for left, right in combinations(blocks, 2)
        ]
        return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()

    child_masks = map_from_arrays(
        lit(masks).cast("array<long>"), lit([refine_mask(mask) for mask in masks])
    )
    return entries.withColumn(
        "mask", explode(child_masks[col("mask")].cast("array<long>"))
    )


def _link_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to its component's minimum within a bucket: at most one edge each, even if it is dense."""
    for batch in batches:
        members = batch["members"]
        fingerprints = members.flatten().to_numpy()
        minima = find_component_minima(
            fingerprints, members.value_lengths().to_numpy(), max_distance
        )
        has_edge = minima != fingerprints
        yield pa.record_batch(
            {"node": fingerprints[has_edge], "lesser": minima[has_edge]}
        )
