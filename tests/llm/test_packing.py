"""Test that packing preserves all tokens and that its bounds hold against an exhaustive search."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pinproof.llm import queries
from pinproof.llm.packing import (
    pack_best_fit,
    compute_sequence_lower_bound,
    pack,
    tokenize_and_chunk,
)
from pinproof.llm.tokenizing import load_tokenizer
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    Writer,
    collect_row_counts,
    documents,
    table,
    with_edge_case_rows,
)
from tests.llm.test_tokenizing import WORDS, library_encoder


def reference_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array([*library_encoder(WORDS)(text or ""), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


def optimal_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:n], load + first, *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
        if load + first <= capacity
    }
    return min(optimal_bin_count(rest, capacity, candidate) for candidate in candidates)


def count_sequences(rows, capacity: int) -> int:
    pieces_by_sequence = defaultdict(list)
    for row in rows:
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length))
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(pieces_by_sequence)


def lengths_table(spark, lengths):
    return table(spark, enumerate(lengths), "n BIGINT, length BIGINT")


@settings(max_examples=400, deadline=None)
@given(st.data(), st.integers(1, 40))
def test_lower_bound_holds_and_best_fit_selects_fullest_feasible_bin(data, capacity):
    lengths = sorted(
        data.draw(st.lists(st.integers(1, capacity), max_size=8)), reverse=True
    )
    lower_bound = compute_sequence_lower_bound(
        *np.unique_counts(np.array(lengths, dtype=np.int64)), capacity
    )
    assert (
        sum(lengths) / capacity <= lower_bound <= optimal_bin_count(lengths, capacity)
    )
    loads = {}
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, capacity)):
        feasible_loads = [load for load in loads.values() if load + length <= capacity]
        assert offset == loads.get(bin_id, 0) == max(feasible_loads, default=0)
        loads[bin_id] = offset + length


@pytest.mark.parametrize(
    "lengths, needed", [([34] * 10, 5), ([60] * 3 + [45] * 4, 5), ([51] * 7, 7)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, needed):
    assert compute_sequence_lower_bound(*np.unique_counts(lengths), 100) == needed


def test_packed_sequences_preserve_all_tokens(spark):
    generator = Writer()
    texts = [generator.text(n) for n in (*range(1, 60), 30_000)]
    texts += ["a " * 63, "a " * 64, "<|endoftext|>"]
    rows = with_edge_case_rows(texts)
    packing = pack(
        tokenize_and_chunk(documents(spark, rows), load_tokenizer(WORDS), 64, 1),
        64,
        200,
    )
    pieces = packing.pieces.collect()
    expected = reference_pieces(rows, 64)
    assert Counter(row[:5] for row in pieces) == Counter(expected)
    assert packing.lower_bound() <= count_sequences(pieces, 64) == packing.counts[-1]
    assert Counter(
        (piece.doc_id, piece.piece, row.ids[4 * piece.offset :][: 4 * piece.length])
        for row in packing.sequences().collect()
        for piece in row.pieces
    ) == Counter(
        (doc_id, piece_index, token_ids)
        for doc_id, piece_index, _, _, token_ids in expected
    )


def test_exchanges_reduce_sequence_count_monotonically(spark):
    rng = random.Random(3)
    lengths = [rng.randint(150, 600) for _ in range(4000)]
    packing = pack(
        lengths_table(spark, lengths), 1000, partition_pieces=100, exchanges=3
    )
    assert packing.counts == sorted(packing.counts, reverse=True)
    assert (
        packing.counts[0]
        > packing.counts[-1]
        == count_sequences(packing.pieces.collect(), 1000)
    )
    assert collect_row_counts(packing.pieces.select("n", "length")) == Counter(
        enumerate(lengths)
    )
    assert packing.pieces.columns == [
        "n",
        "length",
        *CONFLICTING_COLUMN_NAMES,
        "sequence_id",
        "offset",
    ]


def test_provably_optimal_partitions_are_not_repacked(spark):
    assert pack(lengths_table(spark, [51] * 500), 100, partition_pieces=50).counts == [
        500
    ]


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(Exception, match="from 1 to 100"):
        pack(lengths_table(spark, [5, length]), 100)


def test_best_fit_packing_query_is_complete_and_near_optimal(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = reference_pieces(zip(docs["doc_id"], docs["text"]), 4096)
    results = queries.best_fit_packing(spark, data_dir).collect()
    expected_with_checksums = (
        (*piece, zlib.crc32(token_ids)) for *piece, token_ids in expected
    )
    assert Counter(row[:5] for row in results) == Counter(expected_with_checksums)
    assert (
        count_sequences(results, 4096)
        <= 1.01 * sum(row.length for row in results) / 4096
    )
