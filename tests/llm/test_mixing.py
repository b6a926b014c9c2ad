import math
from collections import Counter

import pytest

from pinproof.llm.mixing import (
    make_cyclic_weight_fn,
    find_golden_stride,
    make_lookup_weight_fn,
    plan_mix,
)
from tests.llm.corpus import Writer, collect_row_counts, table

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
BLOCK_SIZE = 16


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_targets(rows: list[tuple]) -> dict:
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += count_words(text)
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (word_counts.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * word_counts[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets[capped_sources[0]] = 3 * word_counts[capped_sources[0]]
        del weights[capped_sources[0]]


@pytest.fixture(scope="module")
def rows():
    generator = Writer()
    sources = (
        ["hot"] * 120 + ["B"] * 30 + ["a"] * 11 + ["é"] * 2 + [None] * 25 + [""] * 9
    )
    rows = [
        (n, generator.text(generator.random.randint(1, 40)), s)
        for n, s in enumerate(sources)
    ]
    edge_cases = [
        (None, "no\tid", "a"),
        (900, None, "a"),
        (901, " ", "0"),
        (902, generator.text(900), "B"),
    ]
    return [*rows, *edge_cases, rows[-1], rows[-1]]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(
        table(spark, rows, DOCUMENT_SCHEMA),
        make_cyclic_weight_fn((1, 2, 3)),
        block_words=BLOCK_SIZE,
    )


def test_each_source_meets_target_word_count(mix, rows):
    usage = mix.usage().collect()
    targets = reference_targets(rows)
    sampled_words = Counter()
    assert Counter(row[:2] for row in usage) == Counter(
        (n, count_words(text)) for n, text, _ in rows
    )
    for row in usage:
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 3 * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_schedule_has_fixed_size_blocks_and_proportional_prefixes(mix):
    words_by_slot, source_by_slot = Counter(), {}
    for piece in mix.schedule.orderBy("slot", "at").collect():
        assert source_by_slot.setdefault(piece.slot, piece.source) == piece.source
        assert piece.at == words_by_slot[piece.slot]
        words_by_slot[piece.slot] += piece.words
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    assert (
        max(
            Counter(
                source_by_slot[slot]
                for slot in source_by_slot
                if words_by_slot[slot] != BLOCK_SIZE
            ).values()
        )
        == 1
    )
    total_counts = Counter(source_by_slot.values())
    prefix_counts = Counter()
    for slot, source in source_by_slot.items():
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[s] - (slot + 1) * total_counts[s] / len(source_by_slot))
            < 3
            for s in total_counts
        )


def test_plan_is_independent_of_partitioning(spark, mix, rows):
    shuffled_df = table(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(3)
    shuffled_mix = plan_mix(
        shuffled_df, make_cyclic_weight_fn((1, 2, 3)), block_words=BLOCK_SIZE
    )
    assert collect_row_counts(
        shuffled_mix.schedule.drop("row_no")
    ) == collect_row_counts(mix.schedule.drop("row_no"))


def test_mixed_corpus_matches_lookup_weights(spark, rows):
    docs_df = table(spark, rows, DOCUMENT_SCHEMA)
    weights_df = table(
        spark, [("hot", 1), (None, 1), ("absent", 5)], "source STRING, weight INT"
    )
    mixed_df = plan_mix(docs_df, make_lookup_weight_fn(weights_df), budget=0.5).corpus(
        docs_df
    )
    original_texts = {n: text for n, text, _ in rows}
    word_counts = Counter()
    for row in mixed_df.collect():
        assert (
            original_texts[row.doc_id].startswith(row.text)
            and count_words(row.text) == row.taken
        )
        word_counts[row.source] += row.taken
    expected_words = pytest.approx(
        sum(count_words(text) for _, text, _ in rows) / 4, abs=0.5
    )
    assert dict(word_counts) == {"hot": expected_words, None: expected_words}
    assert mixed_df.columns == [*docs_df.columns, "epoch", "slot", "at", "taken"]


def test_golden_stride_is_coprime_with_modulus():
    assert all(
        math.gcd(find_golden_stride(n), n) == 1 for n in [*range(1, 60), 30030, 10**11]
    )
    assert find_golden_stride(987) == 610
