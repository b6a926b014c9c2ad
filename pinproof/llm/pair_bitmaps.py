"""An inverted index from token id pairs to the documents that link them.

Each task numbers its documents within *blocks*. A *posting* stores the per-document link counts of
one pair in one block as bit-sliced bitmaps (O'Neil and Quass, SIGMOD 1997): bit plane k marks the
documents whose count has bit k set. Only non-zero 64-bit words are stored. The OR of the planes
gives the document count, and their weighted popcounts give the link count.

Regardless of frequency, a pair has one bounded-size posting per block. Links are never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from pinproof.llm import tables
from pinproof.llm.token_arrays import as_binary, from_binary, split_batch
from pinproof.operators.arrays import run_starts
from pinproof.storage.scratch import MaterializedTable, store

# Word key layout, from high to low bits: pair code, word index within the block, bit plane.
_ID_BITS, _SLOT_BITS, _WORD_BITS = 23, 16, 6
_BIT_OFFSET_MASK = (1 << _WORD_BITS) - 1
_LINKS_PER_STEP = 1 << 19
_WORDS_PER_BLOCK = 1 << 20
_WORDS_PER_BATCH = 1 << 17
_ENTRY_SCHEMA = (
    "block BIGINT, slot INT, a_id INT, b_id INT, "
    "documents BIGINT, links BIGINT, places BINARY, words BINARY"
)
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


def encode_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    """Encode each pair of token ids as a single int64."""
    if max(a_ids.max(initial=0), b_ids.max(initial=0)) >> _ID_BITS:
        raise ValueError(f"token ids must be below {1 << _ID_BITS}")
    return a_ids.astype(np.int64) << _ID_BITS | b_ids


@dataclass(frozen=True)
class PairIndex:
    """``pairs`` holds corpus-wide ``documents`` and ``links`` counts per (``a_id``, ``b_id``).

    ``is_best`` flags the pairs with the most links for their ``b_id``, including ties.
    """

    documents: DataFrame
    postings: DataFrame
    pairs: MaterializedTable

    def document_scores(self) -> DataFrame:
        """Return every indexed row with ``n_links``, ``n_best`` and ``count_sum``.

        ``n_best`` counts the row's links whose pair ``is_best``. ``count_sum`` sums the corpus-wide
        link count of each link's pair. All three are zero for rows without links.
        """
        counts = tables.broadcast_if_small(self.pairs).drop("documents")
        joined = self.postings.drop("documents", "links").join(counts, ["a_id", "b_id"])
        if self.pairs.rows > tables.BROADCAST_ROWS:
            # The join shuffled the postings; co-locate each block so its scores can be combined.
            joined = joined.repartition("block").sortWithinPartitions("block")
        schema = ", ".join(
            f"{name} BIGINT" for name in ("block", "slot", *_SCORE_COLUMNS)
        )
        scores = (
            joined.mapInArrow(_compute_partial_scores, schema)
            .groupBy("block", "slot")
            .agg(*(F.sum(name).alias(name) for name in _SCORE_COLUMNS))
        )
        scored = self.documents.join(scores, ["block", "slot"], "left").fillna(
            0, _SCORE_COLUMNS
        )
        return tables.unpacked(scored, *_SCORE_COLUMNS)


def index_pairs(docs: DataFrame) -> PairIndex:
    """Index each row's ``links``, an array of codes from ``encode_pairs``, in a single pass.

    All other columns are stored with the index regardless of name, so drop unneeded ones first.
    Null is treated as no links, duplicate rows count separately, and empty input yields an empty
    index.
    """
    rows = docs.select(
        F.struct("*").dropFields("links").alias("row"),
        F.coalesce("links", F.array()).alias("links"),
    )
    return store_index(build_index_entries(rows, rows.schema["row"].dataType, iter))


def build_index_entries(
    source: DataFrame,
    row_type: StructType,
    link_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Build document and posting entries; ``link_fn`` maps ``source`` to ``row`` and ``links``.

    Links computed this way never leave the Python worker that produces them.
    """
    schema = StructType(
        [StructField("row", row_type), *StructType.fromDDL(_ENTRY_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _iter_documents_and_postings(link_fn(batches)):
            nulls = pa.nulls(len(columns["block"]))
            yield pa.record_batch(
                [columns.get(name, nulls) for name in arrow_schema.names], arrow_schema
            )

    return source.mapInArrow(index_batches, schema)


def store_index(entries: DataFrame) -> PairIndex:
    """Write ``build_index_entries`` output to shared storage and sum pair counts across blocks."""
    entries = store(entries).table
    postings = entries.filter("slot IS NULL").drop("row", "slot")
    pairs = (
        postings.groupBy("a_id", "b_id")
        .agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
        .withColumn("is_best", F.expr("links = max(links) OVER (PARTITION BY b_id)"))
    )
    documents = entries.filter("slot IS NOT NULL").select("row", "block", "slot")
    return PairIndex(documents, postings, store(pairs))


class _Words(NamedTuple):
    """Bitmap words sorted by ``keys``."""

    keys: np.ndarray
    bits: np.ndarray

    def merged(self) -> "_Words":
        """Merge words with duplicate keys using bitwise OR."""
        starts = np.flatnonzero(run_starts(self.keys))
        return _Words(self.keys[starts], np.bitwise_or.reduceat(self.bits, starts))


class _BitmapBlock:
    """Accumulates bitmaps for consecutive documents within a task."""

    def __init__(self, block_id: int):
        self.number, self.size = block_id, 0
        self._parts: list[_Words] = []

    def has_room(self, documents: int) -> bool:
        words = sum(len(part.keys) for part in self._parts)
        return words < _WORDS_PER_BLOCK and self.size + documents <= 1 << _SLOT_BITS

    def add(self, links: pa.ListArray) -> np.ndarray:
        """Append documents to the block and return their assigned slots."""
        slots = np.arange(self.size, self.size + len(links))
        self.size += len(links)
        link_slots = np.repeat(slots, links.value_lengths().to_numpy())
        keys, counts = np.unique_counts(
            links.flatten().to_numpy() << _SLOT_BITS | link_slots
        )
        for plane in range(int(counts.max(initial=0)).bit_length()):
            plane_keys = keys[counts >> plane & 1 == 1]
            bits = np.uint64(1) << (plane_keys & _BIT_OFFSET_MASK).astype(np.uint64)
            self._parts.append(
                _Words(plane_keys & ~_BIT_OFFSET_MASK | plane, bits).merged()
            )
        return slots

    def postings(self) -> Iterator[dict]:
        if not self._parts:
            return
        keys, bits = map(np.concatenate, zip(*self._parts, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, bits = _Words(keys[order], bits[order]).merged()
        presence_bitmap = _Words(keys & ~_BIT_OFFSET_MASK, bits).merged()
        starts = np.flatnonzero(run_starts(keys >> _SLOT_BITS))
        pairs = keys[starts] >> _SLOT_BITS
        bounds = np.append(starts, len(keys))
        yield {
            "block": np.full(len(pairs), self.number),
            "a_id": pairs >> _ID_BITS,
            "b_id": pairs & (1 << _ID_BITS) - 1,
            "documents": _compute_weighted_popcounts(presence_bitmap),
            "links": _compute_weighted_popcounts(_Words(keys, bits)),
            "places": as_binary(keys.astype("<u2"), bounds),
            "words": as_binary(bits.astype("<u8"), bounds),
        }


def _compute_weighted_popcounts(words: _Words) -> np.ndarray:
    """Count the set bits for each pair, weighting bits in plane k by 2 ** k."""
    counts = np.bitwise_count(words.bits).astype(np.int64) << (
        words.keys & _BIT_OFFSET_MASK
    )
    return np.add.reduceat(counts, np.flatnonzero(run_starts(words.keys >> _SLOT_BITS)))


def _iter_documents_and_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    block = _BitmapBlock(TaskContext.get().partitionId() << 32)
    for batch in batches:
        # Add a per-document overhead so no sub-batch has more documents than a block has slots.
        sizes = pc.add(
            batch["links"].value_lengths(), _LINKS_PER_STEP >> _SLOT_BITS or 1
        )
        for sub_batch in split_batch(batch, sizes, _LINKS_PER_STEP):
            if not block.has_room(len(sub_batch)):
                yield from block.postings()
                block = _BitmapBlock(block.number + 1)
            slots = block.add(sub_batch["links"])
            yield {
                "row": sub_batch["row"],
                "block": np.full(len(sub_batch), block.number),
                "slot": slots,
            }
    yield from block.postings()


def _compute_partial_scores(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for postings in split_batch(
            batch, pc.binary_length(batch["words"]), 8 * _WORDS_PER_BATCH
        ):
            yield _scatter_counts(postings)


def _scatter_counts(postings: pa.RecordBatch) -> pa.RecordBatch:
    """Scatter-add each posting's counts to the documents set in its bitmaps."""
    word_keys, bounds = from_binary(postings["places"], "<u2")
    bits = from_binary(postings["words"], "<u8")[0]

    def repeat_per_word(name: str) -> np.ndarray:
        return np.repeat(postings[name].to_numpy(zero_copy_only=False), np.diff(bounds))

    blocks, block_idx = np.unique_inverse(postings["block"].to_numpy())
    base_slots = np.repeat(block_idx, np.diff(bounds)) << _SLOT_BITS | word_keys
    base_slots, base_idx = np.unique_inverse(base_slots & ~_BIT_OFFSET_MASK)
    weights = np.int64(1) << (word_keys & _BIT_OFFSET_MASK)
    increments = (
        weights,
        weights * repeat_per_word("is_best"),
        weights * repeat_per_word("links"),
    )
    totals = np.zeros((len(increments), len(base_slots) << _WORD_BITS), dtype=np.int64)
    words = np.arange(len(bits))
    while len(words):
        remaining = bits & (bits - np.uint64(1))
        indices = base_idx[words] << _WORD_BITS | np.bitwise_count(
            (bits ^ remaining) - np.uint64(1)
        )
        for total, increment in zip(totals, increments, strict=True):
            np.add.at(total, indices, increment[words])
        words = words[remaining != 0]
        bits = remaining[remaining != 0]
    indices = np.flatnonzero(totals[0])
    doc_keys = base_slots[indices >> _WORD_BITS] | indices & _BIT_OFFSET_MASK
    key_cols = {
        "block": blocks[doc_keys >> _SLOT_BITS],
        "slot": doc_keys & (1 << _SLOT_BITS) - 1,
    }
    return pa.record_batch(
        key_cols | dict(zip(_SCORE_COLUMNS, totals[:, indices], strict=True))
    )
