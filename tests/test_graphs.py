import random
from itertools import pairwise

import pytest

from pinproof.operators.components import connected_components
from pinproof.operators.hops import compute_hop_distances
from pinproof.queries import locations_sql, maps, maps_sql
from tests import brute_force
from tests.builders import frame, read_rows
from tests.compare import assert_same_rows, query_table, collect_rows


@pytest.mark.parametrize("finish_links", [10, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, finish_links):
    rng = random.Random(1)
    chain = rng.sample(range(-300, 300), 600)
    edges = [*pairwise(chain), *((2000, leaf) for leaf in range(1000, 1500))]
    edges += [tuple(rng.sample(range(3000, 3600), 2)) for _ in range(250)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    edges_df = frame(
        spark, "src BIGINT, dst BIGINT", [*edges, *edges[:5], (9000, 9000)]
    )
    assert_same_rows(connected_components(edges_df, finish_links), expected.items())


@pytest.mark.parametrize("block_links", [150, 10_000])
def test_hop_distances_on_random_grid_graph(spark, block_links):
    rng = random.Random(2)
    grid_edges = [
        ((x, y), (x + dx, y + 1 - dx))
        for x in range(14)
        for y in range(14)
        for dx in (0, 1)
    ]
    edges = [
        tuple(f"{x:02}{y:02}" for x, y in edge)
        for edge in grid_edges
        if rng.random() < 0.7
    ]
    nodes_by_goal = {
        "corner": ["0101"],
        "both ends": ["0007", "1307"],
        "nowhere": ["9999"],
    }
    distances_df = compute_hop_distances(
        frame(spark, "src STRING, dst STRING", edges),
        frame(
            spark,
            "node STRING, goal STRING",
            [(node, goal) for goal, nodes in nodes_by_goal.items() for node in nodes],
        ),
        block_links,
    )
    expected = (
        (node, goal, hops)
        for goal, nodes in nodes_by_goal.items()
        for node, hops in brute_force.hop_counts(nodes, edges).items()
    )
    assert_same_rows(distances_df, expected)


def test_hops_to_declared_regency(spark, any_dir):
    edges = [
        row[:2]
        for row in collect_rows(query_table(any_dir, maps_sql.VILLAGE_ADJACENCY))
    ]
    declared_codes = {
        row["record_no"]: row["kdkab"] for row in read_rows(any_dir, "register_records")
    }
    hops_by_regency = {
        code: brute_force.hop_counts(
            {node for edge in edges for node in edge if node[2:4] == code}, edges
        )
        for code in set(declared_codes.values())
    }
    expected = (
        (
            record_no,
            declared_codes[record_no],
            village,
            hops_by_regency[declared_codes[record_no]].get(village),
        )
        for record_no, agreement, village in collect_rows(
            query_table(any_dir, locations_sql.DECLARED_AREAS)
        )
        if agreement == "other_regency"
    )
    assert_same_rows(maps.hops_to_declared_regency(spark, any_dir), expected)
