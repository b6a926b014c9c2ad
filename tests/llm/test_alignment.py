"""Test token alignment and the pair index against brute-force reference implementations."""

import base64
import hashlib
import os
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

from pinproof.llm import pair_bitmaps, queries, tables
from pinproof.llm.alignment import align_corpus
from pinproof.llm.pair_bitmaps import index_pairs, encode_pairs
from pinproof.llm.tokenizing import load_tokenizer
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    Writer,
    collect_row_counts,
    documents,
    table,
    with_edge_case_rows,
)
from tests.llm.test_tokenizing import (
    EDGE_CASE_FRAGMENTS,
    BYTES,
    PIECES,
    library_encoder,
)


@cache
def spellings() -> tuple[dict, list]:
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    with open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken") as ranks:
        bpe_vocab = {
            int(rank): base64.b64decode(token) for token, rank in map(str.split, ranks)
        }
    model = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizer_dir}/{PIECES}")
    pieces = (
        model.id_to_piece(n).replace("▁", " ") for n in range(model.get_piece_size())
    )
    sp_vocab = [
        bytes.fromhex(p[3:5]) if re.fullmatch("<0x..>", p) else p.encode()
        for p in pieces
    ]
    return bpe_vocab, sp_vocab


def reference_groups(text: str | None) -> list[tuple[list, list]]:
    if not text:
        return []
    encodings = library_encoder(BYTES, True)(f" {text}"), library_encoder(PIECES)(text)
    token_bytes = [
        [vocab[token] for token in ids] for ids, vocab in zip(encodings, spellings())
    ]
    if any(b"".join(parts) != f" {text}".encode() for parts in token_bytes):
        return []
    end_offsets = [list(accumulate(map(len, parts))) for parts in token_bytes]
    shared_offsets = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_offsets]
    for side in (0, 1):
        group_index = 0
        for token, end in zip(encodings[side], end_offsets[side]):
            groups[group_index][side].append(token)
            group_index += end in shared_offsets
    return groups


def reference_scores(doc_links: list[list[tuple]]) -> list[tuple]:
    counts = Counter(pair for links in doc_links for pair in links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return [
        (
            len(links),
            sum(counts[a, b] == max_counts[b] for a, b in links),
            sum(map(counts.get, links)),
        )
        for links in doc_links
    ]


def reference_alignment(rows: list[tuple]) -> list[tuple]:
    doc_groups = [reference_groups(text) for _, text in rows]
    scores = reference_scores(
        [[(a[-1], b[-1]) for a, b in groups] for groups in doc_groups]
    )
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
            *score,
        )
        for (doc_id, _), groups, score in zip(rows, doc_groups, scores)
    ]


def test_groups_and_scores_match_brute_force(spark):
    generator, rng = Writer(), random.Random(1)
    texts = [generator.text(n) for n in (40, 1, 300, 250_000)] + [
        "lower ▁ block",
        "<|endoftext|>",
    ]
    rows = with_edge_case_rows(
        texts + ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=12)) for _ in range(150)]
    )
    tokenizers = (load_tokenizer(name, plain_specials=True) for name in (BYTES, PIECES))
    index = align_corpus(documents(spark, rows), *tokenizers)
    expected = reference_alignment(rows)
    assert expected[4] == (4, 0, 0, 0, "", 0, 0, 0) and expected[5][1] > 1
    assert collect_row_counts(index.document_scores()) == Counter(expected)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_bitmaps_count_documents_and_links(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(pair_bitmaps, "_LINKS_PER_STEP", 100)
        monkeypatch.setattr(pair_bitmaps, "_WORDS_PER_BLOCK", 500)
        monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    rng = random.Random(2)
    doc_links = [
        [(rng.randrange(4), rng.randrange(5)) for _ in range(n % 30)]
        for n in range(700)
    ]
    doc_links += [[(7, 9)] * 70_000, [(8, 9)] * 70_000, [(2**23 - 1, 2**23 - 1)]]
    encoded = [
        encode_pairs(*np.array(links).T).tolist() if links else None
        for links in doc_links
    ]
    index = index_pairs(
        table(spark, enumerate(encoded), "n BIGINT, links ARRAY<BIGINT>").coalesce(2)
    )

    link_counts = Counter(pair for links in doc_links for pair in links)
    doc_frequencies = Counter(pair for links in doc_links for pair in set(links))
    assert collect_row_counts(index.pairs.table.drop("is_best")) == Counter(
        (*pair, doc_frequencies[pair], link_counts[pair]) for pair in link_counts
    )
    extra_values = ["extra"] * len(CONFLICTING_COLUMN_NAMES)
    assert collect_row_counts(index.document_scores()) == Counter(
        (n, *extra_values, *score)
        for n, score in enumerate(reference_scores(doc_links))
    )


def test_partition_exceeding_block_capacity_is_split_into_blocks(spark):
    index = index_pairs(
        spark.range(0, 70_000, 1, 1).selectExpr("id", "array(id % 2) AS links")
    )
    assert index.postings.select("block").distinct().count() == 2
    assert collect_row_counts(index.document_scores().drop("id")) == {
        (1, 1, 35_000): 70_000
    }


def test_alignment_report_matches_brute_force(spark, tiny_dir):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    assert collect_row_counts(queries.tokenizer_alignment(spark, tiny_dir)) == Counter(
        (*row[:4], *row[5:], row[4] and hashlib.sha256(row[4].encode()).hexdigest())
        for row in reference_alignment(list(zip(docs["doc_id"], docs["text"])))
    )
