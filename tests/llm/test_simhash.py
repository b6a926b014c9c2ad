import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from pinproof.llm.simhash import (
    find_near_duplicate_links,
    drop_near_duplicates,
    near_duplicate_groups,
)
from pinproof.storage.scratch import store
from tests.llm.corpus import (
    Writer,
    collect_row_counts,
    documents,
    table,
    with_edge_case_rows,
)

UINT64_MASK = (1 << 64) - 1


def to_int64(unsigned: int) -> int:
    return unsigned - (unsigned >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = (sum(h >> bit & 1 for h in hashes) * 2 > len(hashes) for bit in range(64))
    return to_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def groups(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def close_groups(fingerprints, max_distance: int) -> dict:
    distances = {
        (a, b): ((a ^ b) & UINT64_MASK).bit_count()
        for a, b in combinations(fingerprints, 2)
    }
    return groups(
        fingerprints, (pair for pair, dist in distances.items() if dist <= max_distance)
    )


@pytest.fixture(scope="module")
def rows():
    generator = Writer()
    originals = [generator.text(400) for _ in range(8)]
    edited = [
        f"{text} {generator.text(n)}" for text in originals for n in (1, 2, 4, 30)
    ]
    edge_cases = [
        "one",
        "ONE\x0b",
        "one two",
        "É",
        "é",
        "a\xa0b",
        "a b c d",
        generator.text(70_000),
    ]
    return with_edge_case_rows([*originals, *edited, *edge_cases])


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_connected_components_match_all_pairs_comparison(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for bits in [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(70))]:
        for _ in range(4):
            fingerprints.add(to_int64(bits))
            bits ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
    stored = store(
        table(spark, zip(fingerprints), "value BIGINT").selectExpr(
            "value AS fingerprint"
        )
    )
    assert groups(
        fingerprints, find_near_duplicate_links(stored, distance).collect()
    ) == close_groups(fingerprints, distance)


def test_groups_match_brute_force(spark, rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    components = close_groups(set(fingerprints.values()), 3)

    def get_component_id(doc_id):
        return min(
            n
            for n in fingerprints
            if n is not None and fingerprints[n] in components[fingerprints[doc_id]]
        )

    assert any(len(component) > 2 for component in components.values())
    assert collect_row_counts(near_duplicate_groups(documents(spark, rows))) == Counter(
        (doc_id, fingerprints[doc_id], get_component_id(doc_id)) for doc_id, _ in rows
    )


def test_deduplication_keeps_one_full_row_per_group(spark, rows):
    rows = [*rows, rows[1], (1, "the same id for another text")]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    components = close_groups({reference_fingerprint(text) for _, text in rows}, 3)
    assert deduped_df.columns == docs.columns
    assert Counter(
        components[reference_fingerprint(row.text)] for row in deduped_df.collect()
    ) == Counter(set(components.values()))
