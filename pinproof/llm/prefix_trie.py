"""A conversation prefix trie for measuring how much training work shared prefixes can save.

Subtree sums use the Euler tour technique (Tarjan and Vishkin, SIAM J. Comput. 14, 1985). Each node
has an entry arc and an exit arc. The arcs form a single linked list, ordered by distributed list
ranking, in which a subtree is the range between its root's two arcs. The number of steps is
therefore independent of conversation depth.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.llm.list_ranking import GROUP_ROWS, compute_exclusive_prefix_sums
from pinproof.llm.tables import broadcast_if_small
from pinproof.llm.token_arrays import from_binary
from pinproof.operators.ordering import with_sequence
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import release, store

_TURNS_PER_SLICE = 1024
_HASH_HALVES = ("high", "low")
_PATH_COLUMNS = ("conv_id", "depth", "words", "is_last", *_HASH_HALVES)


class PrefixTrie(NamedTuple):
    """``endings`` maps each ``conv_id`` to its terminal ``node``. ``nodes`` has, per ``node``:

    - ``depth``, ``n_convs`` and ``conv_id``: turn count, conversation count and smallest id;
    - ``parent_conv_id`` (null for the root) and ``n_children``;
    - ``words``: the word count of its last turn, split on ASCII whitespace;
    - ``n_leaves`` and ``saved_tokens``: subtree totals, where each node saves
      ``(n_convs - 1) * words``;
    - ``enter`` and ``exit``: the Euler tour positions of its arcs, which enclose its subtree.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    group_rows: int = GROUP_ROWS,
) -> PrefixTrie:
    """Build a trie with an empty root from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may add ``conv_id`` values; those without turns end at the root. Turns are
    ordered by ``turn`` (nulls first), then role and text. Duplicate rows count as separate turns,
    and a null role or text is treated as empty. Rows with a null ``conv_id`` and extra columns are
    ignored. With no conversations there is no root. Full texts are compared by 128-bit hash and
    shuffled only for tied turns. Each task ranks about ``group_rows`` arcs at a time.
    """
    turns = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    conv_ids = turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id").dropna())
    steps = store(_build_steps(turns, conv_ids.distinct())).table
    paths = store(_compute_prefix_hashes(steps)).table
    release(steps)
    nodes = paths.groupBy("node", "parent", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    numbered_nodes = store(nodes.withColumn("number", F.monotonically_increasing_id()))
    linked_nodes = store(_with_tree_pointers(numbered_nodes.table)).table
    # Nodes with the same smallest conv_id form a chain in which most arcs are consecutive.
    chain_key = F.struct("conv_id", F.expr(f"depth DIV {_TURNS_PER_SLICE}"))
    weight_cols = ("place", "leaves", "saved")
    prefix_sums = compute_exclusive_prefix_sums(
        _build_euler_tour_arcs(linked_nodes),
        weight_cols,
        chain_key,
        2 * numbered_nodes.rows,
        group_rows,
    )
    subtree_stats = prefix_sums.groupBy(F.expr("id DIV 2 AS number")).agg(
        F.expr("max(leaves) - min(leaves) AS n_leaves"),
        F.expr("max(saved) - min(saved) AS saved_tokens"),
        F.expr("min(place) AS enter"),
        F.expr("max(place) AS exit"),
    )
    node_cols = (
        "node",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "words",
    )
    return PrefixTrie(
        linked_nodes.select("number", *node_cols)
        .join(subtree_stats, "number")
        .drop("number"),
        paths.filter("is_last").select("conv_id", "node"),
    )


def _build_steps(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return each turn's hash, sort key and word count, plus a start row per conversation."""
    tied_turns = store(turns.groupBy("conv_id", "turn").count().filter("count > 1"))
    sort_exprs = ["turn", "monotonically_increasing_id() AS row"]
    if tied_turns.rows:
        turns = join_lookup(turns, broadcast_if_small(tied_turns), ["conv_id", "turn"])
        sort_exprs.insert(1, "IF(count > 1, struct(role, text), NULL) AS tie")
    hashed_turns = turns.select(
        "conv_id",
        F.expr(f"struct({', '.join(sort_exprs)}) AS position"),
        *(
            F.expr(f"xxhash64('{half}', role, text) AS step_{half}")
            for half in _HASH_HALVES
        ),
        F.arrow_udf(_count_words, "long")(F.col("text").cast("binary")).alias("words"),
    )
    start_rows = conv_ids.selectExpr("conv_id", "0L AS words")
    return hashed_turns.unionByName(start_rows, allowMissingColumns=True)


def _count_words(texts: pa.Array) -> pa.Array:
    """Count words by their start positions, since a regular expression would copy each word."""
    data, offsets = from_binary(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    can_start_word = np.append(True, is_space)
    can_start_word[offsets] = True
    return pa.array(
        np.diff(np.flatnonzero(can_start_word[:-1] & ~is_space).searchsorted(offsets))
    )


def _compute_prefix_hashes(steps: DataFrame) -> DataFrame:
    """Compute each step's ``node`` as the cumulative XOR of the (depth, step) hashes.

    Each conversation uses a single window, unless it is long enough to be worth slicing.
    """
    step_counts = steps.groupBy("conv_id").count()
    long_conv_ids = store(
        step_counts.filter(f"count >= {_TURNS_PER_SLICE}").select("conv_id")
    )
    if long_conv_ids.rows:
        lookup = broadcast_if_small(long_conv_ids)
        short_convs, long_convs = (
            join_lookup(steps, lookup, ["conv_id"], how) for how in ("anti", "semi")
        )
        paths = _hash_prefixes_single_window(short_convs).unionByName(
            _hash_prefixes_sliced(long_convs)
        )
    else:
        paths = _hash_prefixes_single_window(steps)
    parent_expr = (
        "IF(depth > 0, struct(node.high ^ high AS high, node.low ^ low AS low), NULL)"
    )
    return paths.withColumn("parent", F.expr(parent_expr)).drop(*_HASH_HALVES)


def _hash_prefixes_single_window(steps: DataFrame) -> DataFrame:
    window = "PARTITION BY conv_id ORDER BY position"
    hash_exprs = (
        f"bit_xor({h}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {h}"
        for h in _HASH_HALVES
    )
    ranked_steps = steps.selectExpr(
        "*",
        f"row_number() OVER ({window}) AS place",
        f"lead(false, 1, true) OVER ({window}) AS is_last",
    )
    return _with_step_hashes(ranked_steps).selectExpr(
        *_PATH_COLUMNS, f"struct({', '.join(hash_exprs)}) AS node"
    )


def _hash_prefixes_sliced(steps: DataFrame) -> DataFrame:
    """Compute prefix hashes per slice, seeding each with the XOR of the preceding slices."""
    ranked_steps = _with_step_hashes(
        with_sequence(steps, ["conv_id"], ["position"])
    ).selectExpr(
        "*", f"place DIV {_TURNS_PER_SLICE} AS slice", "place = group_size AS is_last"
    )
    conv_window = "OVER (PARTITION BY conv_id ORDER BY slice)"
    slice_seeds = (
        ranked_steps.groupBy("conv_id", "slice")
        .agg(*(F.bit_xor(half).alias(half) for half in _HASH_HALVES))
        .selectExpr(
            "conv_id",
            "slice",
            *(f"bit_xor({h}) {conv_window} ^ {h} AS start_{h}" for h in _HASH_HALVES),
        )
    )
    slice_window = (
        "OVER (PARTITION BY conv_id, slice ORDER BY depth ROWS UNBOUNDED PRECEDING)"
    )
    hash_exprs = (
        f"start_{h} ^ bit_xor({h}) {slice_window} AS {h}" for h in _HASH_HALVES
    )
    return ranked_steps.join(slice_seeds, ["conv_id", "slice"]).selectExpr(
        *_PATH_COLUMNS, f"struct({', '.join(hash_exprs)}) AS node"
    )


def _with_step_hashes(ranked_steps: DataFrame) -> DataFrame:
    """Add each step's ``depth`` and the high and low halves of its (depth, step) hash."""
    return ranked_steps.selectExpr("*", "place - 1L AS depth").selectExpr(
        "*",
        *(f"xxhash64('{half}', depth, step_{half}) AS {half}" for half in _HASH_HALVES),
    )


def _with_tree_pointers(nodes: DataFrame) -> DataFrame:
    """Add parent, first-child and next-sibling pointers, ordering siblings by ``conv_id``."""
    children = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.min_by("number", "conv_id").alias("first_child"),
        F.count("*").alias("n_children"),
    )
    parents = nodes.selectExpr(
        "node AS parent", "number AS up", "conv_id AS parent_conv_id"
    )
    siblings = with_sequence(nodes, ["parent"], ["conv_id"], carry=["number"])
    siblings = siblings.select(
        *nodes.columns, F.col("following.number").alias("next_sibling")
    )
    linked_nodes = join_lookup(siblings, parents, ["parent"]).drop("parent")
    linked_nodes = linked_nodes.join(children, "node", "left")
    return linked_nodes.fillna(0, ["n_children"])


def _build_euler_tour_arcs(linked_nodes: DataFrame) -> DataFrame:
    """Emit two arcs per node n: entry arc 2n, which carries its weights, and exit arc 2n + 1."""
    entry_arc = """2 * number, coalesce(2 * first_child, 2 * number + 1),
               bigint(n_children = 0), (n_convs - 1) * words"""
    exit_arc = "2 * number + 1, coalesce(2 * next_sibling, 2 * up + 1), 0L, 0L"
    return linked_nodes.selectExpr(
        "conv_id",
        "depth",
        "1L AS place",
        f"stack(2, {entry_arc}, {exit_arc}) AS (id, next, leaves, saved)",
    )
