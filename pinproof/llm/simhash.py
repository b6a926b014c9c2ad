"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and meet-in-the-middle ball hashing.

Two fingerprints within a given Hamming distance can reach a common variant by each flipping at most
half that many bits. Each distinct fingerprint emits the variants in its Hamming ball, and shuffling
on the variant groups exactly the close fingerprints. Unlike LSH bands of a few bits, 64-bit
variants do not accumulate chance collisions as the corpus grows.
"""

import math
from collections.abc import Iterable
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinproof.llm.tables import (
    document_key,
    shuffle_partitions,
    unpacked,
    with_documents,
)
from pinproof.operators.components import connected_components
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import MaterializedTable, store

HASH_SEED = 42
# Beyond this distance, a Hamming ball has over half a million variants.
MAX_DISTANCE = 6
_SHINGLES_PER_BATCH = 65_536
_HUBS_PER_TASK = 500_000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles. Text shorter than ``shingle_words`` forms a single
    shingle. Text that is null or has no words hashes to zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (_simhash(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return simhash(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is labelled with its smallest id. Null and empty texts are duplicates of
    each other. Duplicate rows are preserved. A null id links like any other, but labels a component
    only if it has no other id. Empty input returns no rows, and other input columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, F.col("doc_id"), shingle_words)
    representatives = _find_component_representatives(fingerprints, max_distance).drop(
        "key"
    )
    return join_lookup(fingerprints, representatives, ["fingerprint"]).select(
        F.col("key").alias("doc_id"),
        "fingerprint",
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of ``near_duplicate_groups``.

    The row with the smallest id (nulls first) is kept, with ties broken by a hash of the text.
    """
    key = document_key("text")
    representatives = _find_component_representatives(
        _compute_fingerprints(docs, key, shingle_words), max_distance
    )
    representative_keys = representatives.filter("key = leader").select("key")
    return unpacked(with_documents(representative_keys, docs, key))


def find_near_duplicate_links(
    fingerprints: MaterializedTable, max_distance: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) that connect distinct fingerprints as all close pairs would.

    A fingerprint within ``max_distance // 2`` bits of a variant is close to every other fingerprint
    that emits that variant. Each is therefore linked only to the smallest such fingerprint, the
    variant's hub, which avoids a quadratic number of edges in large near-duplicate clusters.

    An odd distance needs one extra bit flip on one side. One of the two fingerprints has ones in
    most of the differing bits, so the outermost shell needs only the variants that clear bits. This
    loses no edges and reduces the shuffle by three quarters.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    radius, is_odd = divmod(max_distance, 2)
    ball_masks = [
        mask for num_bits in range(radius + 1) for mask in _generate_bit_masks(num_bits)
    ]
    shell_masks = _generate_bit_masks(radius + 1) if is_odd else []
    # The hash join holds each partition's hubs in memory, so scale partitions with the hub count.
    num_partitions = max(
        shuffle_partitions(fingerprints.table.sparkSession),
        math.ceil(fingerprints.rows * len(ball_masks) / _HUBS_PER_TASK),
    )

    # Shuffle the fingerprint and a sparse mask, which compress better than the variant itself.
    variant = F.expr("fingerprint ^ mask")

    def explode_variants(masks: Iterable[int]) -> DataFrame:
        mask_literals = ", ".join(f"{mask}L" for mask in masks)
        return (
            fingerprints.table.select("fingerprint")
            .repartition(num_partitions, "fingerprint")
            .selectExpr("fingerprint", f"explode(array({mask_literals})) AS mask")
            .filter(f"(fingerprint & mask) = mask OR bit_count(mask) <= {radius}")
            .repartition(num_partitions, variant)
        )

    hubs = (
        explode_variants(ball_masks)
        .groupBy(variant.alias("variant"))
        .agg(F.min("fingerprint").alias("dst"))
    )
    return (
        explode_variants(ball_masks + shell_masks)
        .join(hubs.hint("shuffle_hash"), variant == F.col("variant"))
        .selectExpr("fingerprint AS src", "dst", "bit_count(mask) AS flips")
        # Closer pairs already match within the balls, so the shell adds only those at max_distance.
        .filter(
            f"bit_count(src ^ dst) BETWEEN IF(flips > {radius}, {max_distance}, 1) AND {max_distance}"
        )
        .select("src", "dst")
        .distinct()
    )


def _compute_fingerprints(
    docs: DataFrame, key: Column, shingle_words: int
) -> DataFrame:
    fingerprint_col = fingerprint(F.col("text"), shingle_words)
    return store(
        docs.select(key.alias("key"), fingerprint_col.alias("fingerprint"))
    ).table


def _find_component_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each ``fingerprint`` to its minimum ``key`` and its component's minimum, ``leader``."""
    distinct = store(fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")))
    components = connected_components(find_near_duplicate_links(distinct, max_distance))
    labelled = distinct.table.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = labelled.groupBy("component").agg(F.min("key").alias("leader"))
    return join_lookup(labelled, representatives, ["component"]).drop("component")


def _generate_bit_masks(num_bits: int) -> list[int]:
    """Return all signed 64-bit integers with exactly ``num_bits`` bits set."""
    bits = [1 << bit for bit in range(63)] + [-(1 << 63)]
    return [sum(set_bits) for set_bits in combinations(bits, num_bits)]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", num_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, num_shingles, _SHINGLES_PER_BATCH):
        hash_bytes = hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        )
    return np.packbits(2 * bit_counts > num_shingles).view("<i8")[0]
