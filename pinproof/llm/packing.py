"""Pack tokenized documents into as few training sequences as possible.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", ICML 2024). Chunks are hash-partitioned, and each partition is packed using best-fit
decreasing. Dual-feasible functions give a lower bound on each partition's sequence count, and a
partition that meets its bound is provably optimal and final. The other partitions keep their full
sequences, while their remaining sequences are reshuffled and repacked.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pinproof.llm.tables import pack_rows, unpacked
from pinproof.llm.token_arrays import as_binary, split_batch
from pinproof.llm.tokenizing import Encoder
from pinproof.operators.arrays import expand_ranges
from pinproof.storage.scratch import store

_BYTES_PER_BATCH = 8 << 20
_STAIRCASE_PARAMETERS = range(1, 21)
_CHUNK_SCHEMA = "piece INT, start BIGINT, length BIGINT, ids BINARY"
_PLACEMENT_COLUMNS = ("piece_no", "length", "sequence_id", "offset")


def tokenize_and_chunk(
    docs: DataFrame, encoder: Encoder, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split into chunks of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Only a document's last chunk can be
    shorter. Null or empty text yields just ``eos_id``. Duplicate rows and rows with null ids are
    kept, and other columns are dropped. A task's memory usage scales with its longest text.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch(
                batch, pc.binary_length(batch["text"]), _BYTES_PER_BATCH
            ):
                ids, bounds = encoder.encode(sub_batch["text"])
                ids = np.insert(ids, bounds[1:], eos_id)
                bounds = bounds + np.arange(len(bounds))
                chunk_counts = -(-np.diff(bounds) // capacity)
                doc_idx, chunk_idx = expand_ranges(
                    np.zeros_like(chunk_counts), chunk_counts
                )
                chunk_bounds = np.append(
                    bounds[doc_idx] + chunk_idx * capacity, len(ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": sub_batch["doc_id"].take(doc_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": chunk_idx * capacity,
                        "length": np.diff(chunk_bounds),
                        "ids": as_binary(ids, chunk_bounds).cast(pa.binary()),
                    }
                )

    texts = docs.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    return texts.mapInArrow(
        chunk_batches, f"doc_id {texts.dtypes[0][1]}, {_CHUNK_SCHEMA}"
    )


@dataclass(frozen=True)
class Packing:
    """A packing result. ``pieces`` holds each input row with its ``sequence_id`` and ``offset``.

    ``counts`` holds the sequence count after the initial packing and after each exchange round.
    """

    pieces: DataFrame
    counts: list[int]
    lengths: DataFrame
    capacity: int

    def lower_bound(self) -> int:
        """Return a lower bound on the number of sequences needed to pack all chunks."""
        histogram = self.lengths.groupBy("length").count().toArrow()
        return compute_sequence_lower_bound(
            *(column.to_numpy() for column in histogram.columns), self.capacity
        )

    def sequences(self) -> DataFrame:
        """Build training rows (``ids``, ``pieces``) from packed ``tokenize_and_chunk`` output."""
        chunk = F.struct("offset", "doc_id", "piece", "length", "ids")
        return (
            self.pieces.groupBy("sequence_id")
            .agg(
                F.sum("length").alias("length"),
                F.sort_array(F.collect_list(chunk)).alias("ms"),
            )
            .selectExpr(
                "sequence_id",
                "length",
                "aggregate(ms.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
                "transform(ms, m -> struct(m.offset, m.doc_id, m.piece, m.length)) AS pieces",
            )
        )


def pack(
    chunks: DataFrame, capacity: int, partition_pieces: int = 32_768, exchanges: int = 8
) -> Packing:
    """Assign each row to a sequence. Every ``length`` must be between 1 and ``capacity``.

    Each task packs about ``partition_pieces`` lengths at a time; other columns bypass this step.
    Exchange rounds never increase the sequence count and stop once it no longer improves. Length
    ties are broken by row order, duplicate rows are kept, and empty input yields no sequences.
    """
    error_expr = f"raise_error('the length of a piece must be from 1 to {capacity}')"
    length = F.expr(
        f"IF(length BETWEEN 1 AND {capacity}, bigint(length), {error_expr})"
    )
    numbered, num_pending = store(
        pack_rows(chunks, piece_no=F.monotonically_increasing_id(), length=length)
    )

    def repack(partition: pa.Table) -> pa.Table:
        return _pack_partition(partition, capacity)

    schema = f"{' BIGINT, '.join(_PLACEMENT_COLUMNS)} BIGINT, is_open BOOLEAN"
    pending = numbered.selectExpr(
        "piece_no", "length", "piece_no AS sequence_id", "0L AS offset"
    )
    finalized, counts, num_closed = [], [], 0
    while num_pending and len(counts) <= exchanges:
        num_partitions = math.ceil(num_pending / partition_pieces)
        # Keep each sequence together so its new partition can fall back to the existing packing.
        partition_id = F.pmod(
            F.xxhash64(F.lit(len(counts)), "sequence_id"), F.lit(num_partitions)
        )
        groups = pending.withColumn("partition", partition_id).groupBy("partition")
        metrics = Observation()
        packed = store(
            groups.applyInArrow(repack, schema).observe(
                metrics,
                F.expr("count_if(is_open) AS pieces"),
                F.expr("count_if(offset = 0 AND is_open) AS open"),
                F.expr("count_if(offset = 0 AND NOT is_open) AS closed"),
            )
        ).table
        finalized.append(packed.filter("NOT is_open").select(*_PLACEMENT_COLUMNS))
        pending = packed.filter("is_open").select(*_PLACEMENT_COLUMNS)
        num_pending = metrics.get["pieces"]
        num_closed += metrics.get["closed"]
        counts.append(num_closed + metrics.get["open"])
        if num_partitions == 1 or counts[-1] in counts[:-1]:
            break
    placements = reduce(DataFrame.union, finalized, pending).drop("length")
    result = unpacked(numbered.join(placements, "piece_no"), "sequence_id", "offset")
    return Packing(result, counts, numbered.select("length"), capacity)


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in input order, to the fullest sequence that can still fit it.

    Returns, for each item, the index of the first item in its sequence and its own offset.
    """
    open_bins: list[tuple[int, int]] = []
    first_indices, offsets = [], []
    for index, length in enumerate(lengths):
        best_fit = bisect_left(open_bins, (length, 0))
        remaining, first_index = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, index)
        )
        first_indices.append(first_index)
        offsets.append(capacity - remaining)
        if remaining > length:
            insort(open_bins, (remaining - length, first_index))
    return first_indices, offsets


def compute_sequence_lower_bound(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> int:
    """Return the tightest lower bound the dual-feasible functions give for a length histogram."""
    return max(
        -(-int(mapped_lengths @ counts) // int(mapped_capacity))
        for mapped_lengths, mapped_capacity in _apply_dual_feasible_functions(
            lengths, capacity
        )
    )


def _apply_dual_feasible_functions(
    lengths: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield transformed (lengths, capacity) pairs under which feasible packings stay feasible.

    Uses the staircase and threshold functions of Fekete and Schepers and the counting functions of
    Carlier, Clautiaux and Moukrim; see Clautiaux, Alves and Carvalho, Ann. Oper. Res. 179, 2010.
    """
    yield lengths, capacity
    for steps in _STAIRCASE_PARAMETERS:
        quotient, remainder = np.divmod(lengths * (steps + 1), capacity)
        yield np.where(
            remainder == 0, lengths * steps, quotient * capacity
        ), steps * capacity
    slack = capacity - lengths
    for unit in np.unique(np.minimum(lengths, slack + 1)):
        if 2 * unit <= capacity:
            yield np.where(
                slack < unit, capacity, lengths * (lengths >= unit)
            ), capacity
            total_units = capacity // unit
            min_units = np.minimum(lengths, slack) // unit
            yield total_units + np.sign(lengths - slack) * (
                total_units - 2 * min_units
            ), 2 * total_units


def _pack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition, setting ``is_open`` on chunks eligible for the next exchange round."""
    ordered = partition.sort_by([("length", "descending"), ("piece_no", "ascending")])
    chunk_ids, lengths, sequence_ids, offsets = (
        ordered[name].to_numpy() for name in _PLACEMENT_COLUMNS
    )
    first_indices, new_offsets = pack_best_fit(lengths.tolist(), capacity)
    if new_offsets.count(0) <= np.count_nonzero(offsets == 0):
        sequence_ids = chunk_ids[first_indices]
        offsets = new_offsets
    unique_ids, sequence_idx = np.unique_inverse(sequence_ids)
    exceeds_bound = len(unique_ids) > compute_sequence_lower_bound(
        *np.unique_counts(lengths), capacity
    )
    is_underfilled = np.bincount(sequence_idx, lengths)[sequence_idx] < capacity
    columns = [
        chunk_ids,
        lengths,
        sequence_ids,
        offsets,
        is_underfilled & exceeds_bound,
    ]
    return pa.table(columns, [*_PLACEMENT_COLUMNS, "is_open"])
