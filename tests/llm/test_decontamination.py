import re
from collections import Counter

import numpy as np
import pytest

from pinproof.llm import decontamination
from pinproof.llm.decontamination import (
    WindowIndex,
    remove_contaminated_passages,
    drop_contaminated,
    with_overlap,
)
from tests.llm.corpus import Writer, documents, table, with_edge_case_rows

ITEM_SCHEMA = "item_id BIGINT, text STRING"
PASSAGE = "One two three four five six seven eight nine ten eleven twelve thirteen"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_overlap(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        window_size = min(13, len(item))
        windows = {
            item[i : i + window_size] for i in range(len(item) - window_size + 1)
        } - {()}
        for i in range(len(words)):
            if words[i : i + window_size] in windows:
                matched_positions.update(range(i, i + window_size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), *sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 800])
def test_overlap_matches_brute_force(spark, broadcast_bytes):
    generator = Writer()
    items = [(n, generator.text(20 + n)) for n in range(12)]
    texts = [
        f"{generator.text(9)} {text[n * 4 :].upper()}, {items[10][1]}"
        for n, text in items
    ]
    items += [
        items[0],
        (20, items[1][1]),
        (21, "Él, 😀!"),
        (None, PASSAGE),
        (22, None),
        (23, "?"),
    ]
    items += [(24, "go " * 500)]
    texts += [
        "él 😀 Él-😀",
        PASSAGE,
        "go " * 12,
        "go " * 900,
        f"{generator.text(30_000)} {items[2][1]}",
    ]
    rows = with_edge_case_rows(texts)
    overlap_df = with_overlap(
        documents(spark, rows),
        table(spark, items, ITEM_SCHEMA),
        broadcast_bytes=broadcast_bytes,
    )
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, *row["items"])
        for row in overlap_df.collect()
    ) == Counter((doc_id, *reference_overlap(text, items)) for doc_id, text in rows)


def test_chunked_benchmark_does_not_materialize_documents(spark, monkeypatch):
    def store_spy(df):
        stored_columns.append(df.columns)
        return original_store(df)

    generator = Writer()
    stored_columns = []
    original_store = decontamination.store
    items = [(n, generator.text(40)[:99]) for n in range(10)]
    rows = [(n, f"{text} {generator.text(9)} {items[n - 1][1]}") for n, text in items]
    monkeypatch.setattr(decontamination, "store", store_spy)
    overlap_df = with_overlap(
        documents(spark, rows), table(spark, items, ITEM_SCHEMA), broadcast_bytes=100
    )
    assert stored_columns[1:] == [["digest", "found"]] * 9
    overlaps = (
        (row.doc_id, row.n_words, row.n_hit, *row["items"])
        for row in overlap_df.collect()
    )
    assert sorted(overlaps) == [
        (doc_id, *reference_overlap(text, items)) for doc_id, text in rows
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(1))
    index = WindowIndex([("first", b"a b c"), ("second", b"c b a")], 13)
    assert index.overlap(b"b a c")["items"] == []
    assert index.overlap(b"c b a")["items"] == ["second"]


def test_removes_contaminated_documents_or_passages(spark):
    texts = [f"é😀: {PASSAGE}!{' x' * 246}", f"{PASSAGE}{' x' * 248}", "clean", None]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = table(spark, [(1, PASSAGE)], ITEM_SCHEMA)
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    cleaned_df = remove_contaminated_passages(docs_df, benchmark_df)
    assert filtered_df.columns == cleaned_df.columns == docs_df.columns
    assert filtered_df.collect() == docs_df.collect()[1:]
    assert [row.text for row in cleaned_df.collect()] == [
        t and t.replace(PASSAGE, "\n") for t in texts
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(texts)
