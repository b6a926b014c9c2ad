"""Tests for the prefix trie and its list ranking against pure-Python reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pinproof.llm.list_ranking import compute_exclusive_prefix_sums
from pinproof.llm.prefix_trie import _count_words, build_trie
from tests.llm.corpus import collect_row_counts, table

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_trie(rows, empty_conv_ids=()) -> tuple[Counter, Counter]:
    """Return the expected nodes, and the min conv_id and depth of each conversation's last node."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn, role or "", text or "")
            )
    nodes, endings = {}, Counter()
    for conv_id, turns in sorted(conversations.items()):
        parent = None
        for depth, (*_, role, text) in enumerate([("", ""), *sorted(turns)]):
            word_count = len(re.findall(WORD_PATTERN, text))
            new_node = Counter(conv_id=conv_id, depth=depth, words=word_count)
            node, _ = nodes.setdefault((id(parent), role, text), (new_node, parent))
            node["members"] += 1
            parent = node
        endings[conv_id, node["conv_id"], depth] += 1
    node_rows = Counter()
    for node, parent in reversed(nodes.values()):
        saved_words = (node["members"] - 1) * node["words"]
        node.update(leaves=not node["children"], saved=saved_words, size=1)
        if parent:
            parent.update(
                children=1,
                leaves=node["leaves"],
                saved=node["saved"],
                size=node["size"],
            )
        counts = (
            node[name] for name in ("members", "children", "leaves", "saved", "size")
        )
        node_rows[
            node["conv_id"], node["depth"], parent and parent["conv_id"], *counts
        ] += 1
    return node_rows, endings


def assert_matches_reference_trie(trie, rows, empty_conv_ids=()):
    nodes, endings = reference_trie(rows, empty_conv_ids)
    sized_df = trie.nodes.withColumn("size", F.expr("(exit - enter + 1) DIV 2"))
    assert collect_row_counts(sized_df.drop("node", "words", "enter", "exit")) == nodes
    terminal_df = trie.endings.toDF("member", "node").join(trie.nodes, "node")
    assert (
        collect_row_counts(terminal_df.select("member", "conv_id", "depth")) == endings
    )


def test_branching_trie_with_edge_case_rows_matches_reference(spark):
    # The turns are synthetic.
    rng = random.Random(4)
    texts = ["hi", "hi there", " two\twords\n", "", None]
    rows = [
        (conv_id, *map(rng.choice, ([turn, turn, 0, None], ["a", "", None], texts)))
        for conv_id in range(-20, 200)
        for turn in range(rng.randrange(5))
    ]
    rows += [rows[0], (None, 0, "a", "hi"), (300, 0, "ab", "c"), (301, 0, "a", "bc")]
    rows += [
        (conv_id, 0, "a", "long " * 200_000 + end)
        for conv_id, end in enumerate("xxy", 400)
    ]
    conv_ids_df = table(spark, [(999,), (300,)], "conv_id BIGINT")
    trie = build_trie(table(spark, rows, TURN_SCHEMA), conv_ids_df, group_rows=100)
    assert_matches_reference_trie(trie, rows, [999])


def test_conversations_spanning_multiple_slices(spark):
    # Three synthetic conversations that diverge at different depths.
    rows = [
        (
            conv_id,
            turn,
            "user",
            f"step {turn % 2}" if turn != fork_turn else f"other {conv_id}",
        )
        for conv_id, length, fork_turn in (
            (1, 3000, 2500),
            (2, 2600, 1023),
            (3, 2048, None),
        )
        for turn in range(length)
    ]
    assert_matches_reference_trie(build_trie(table(spark, rows, TURN_SCHEMA)), rows)


def test_short_and_long_conversations_share_prefix_nodes(spark):
    # Each synthetic conversation is a prefix of the longest one.
    sizes = enumerate((3, 1022, 1023, 1024, 1100))
    rows = [
        (conv_id, turn, "user", "go on")
        for conv_id, size in sizes
        for turn in range(size)
    ]
    assert_matches_reference_trie(build_trie(table(spark, rows, TURN_SCHEMA)), rows)


@settings(deadline=None, database=None)
@given(st.lists(st.text("a \t\n\x0b\x0c\r\x08\x0e\x1f\x85\xa0é\0")), st.integers(0, 3))
def test_word_counts_match_regex(texts, offset):
    batch = pa.array(["before", *texts, "after"]).cast(pa.binary())[1:-1][offset:]
    expected = [len(re.findall(WORD_PATTERN, text)) for text in texts[offset:]]
    assert _count_words(batch).to_pylist() == expected


def test_empty_input_builds_empty_trie(spark):
    trie = build_trie(table(spark, [], TURN_SCHEMA))
    assert trie.nodes.collect() == trie.endings.collect() == []


def test_list_ranking_without_id_locality(spark):
    ids = random.Random(5).sample(range(-5000, 5000), 601)
    rows = []
    expected = Counter()
    for chain in (ids[:500], ids[500:600], ids[600:]):
        rows += zip(chain, [*chain[1:], None], chain)
        expected.update(zip(chain, accumulate(chain, initial=0)))
    nodes_df = table(spark, rows, "id BIGINT, next BIGINT, weight BIGINT")
    assert (
        collect_row_counts(
            compute_exclusive_prefix_sums(
                nodes_df, ["weight"], F.col("id"), len(rows), 60
            )
        )
        == expected
    )


def test_list_ranking_raises_on_cycle(spark):
    cycle_df = spark.range(8).selectExpr("id", "(id + 1) % 8 AS next", "1L AS weight")
    with pytest.raises(Exception, match="runs in a circle"):
        compute_exclusive_prefix_sums(cycle_df, ["weight"], F.col("id"), 8)
