from collections import Counter

import numpy as np
import pytest

from pinproof.llm.queries import URL_RULES
from pinproof.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    compute_host_reputation,
    classify_urls,
)
from pinproof.storage import files, scratch
from tests.llm.corpus import collect_row_counts, table

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
SEED_SCHEMA = "name STRING, verdict STRING, weight DOUBLE"


def seed_table(spark, seeds):
    return table(spark, seeds, SEED_SCHEMA).selectExpr(
        "name AS host", "verdict", "weight"
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.ORG/en/12?x=/#y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?to=http://b.com/de/", "example.org", "", None, ALLOW),
        ("http://É.com/de/\n", "É.com", "/de/\n", "com/de/", BLOCK),
        ("://com/fr/", "com", "/fr/", "com/fr/", ALLOW),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, ALLOW),
        ("example.com/de/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    rows = [(page_id or None, *case) for page_id, case in enumerate(cases)] * 2
    result_df = classify_urls(
        table(spark, [row[:2] for row in rows], PAGE_SCHEMA), URL_RULES
    )
    assert collect_row_counts(result_df.drop("trust", "distrust")) == Counter(
        (row[0], *row[2:]) for row in rows
    )


def test_propagation_matches_matrix_powers(spark):
    adjacency = np.random.default_rng(0).random((30, 30)) < 0.08
    adjacency[::2, 7] = True
    edges = [(str(src), str(dst)) for src, dst in np.argwhere(adjacency)]
    links = table(spark, edges, "src STRING, dst STRING")
    seeds = seed_table(spark, [("0", ALLOW, 1.0), ("4", ALLOW, 0.5), ("7", BLOCK, 1.0)])
    actual = np.zeros((2, 30))
    for host, trust, distrust in compute_host_reputation(
        links, seeds, passes=5
    ).collect():
        actual[:, int(host)] = trust, distrust
    seed_vectors = np.eye(30)[0] + np.eye(30)[4] / 2, np.eye(30)[7]
    for scores, matrix, seed_vector in zip(
        actual, (adjacency, adjacency.T), seed_vectors
    ):
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        terms = (seed_vector @ np.linalg.matrix_power(transition, n) for n in range(6))
        assert scores == pytest.approx(sum(terms))


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    # Synthetic link graph.
    anchors = {
        "bad": "<a href='http://victim/'>",
        "friend": '<A class=x HREF="HTTP://BAD/a">' * 20_000 + "<a href=/own>",
        "friend-of-friend": "<a href=//friend>",
        "good": "<a href='https://reporter/?x'>",
        "reporter": "<a href='http://bad/'>",
        "victim": "<img src='http://bad/'>",
    }
    pages = table(
        spark,
        [(1, f"http://{host}/", html) for host, html in anchors.items()],
        PAGE_SCHEMA,
    )
    result_df = classify_urls(
        pages, [Rule(BLOCK, "bad", "/")], seed_table(spark, [("good", ALLOW, 1.0)])
    )
    blocked = {row.host for row in result_df.collect() if row.verdict == BLOCK}
    assert blocked == {"bad", "friend", "friend-of-friend"}


def ring(spark, num_hosts):
    """Build pages for a synthetic ring graph in which each host links to the previous one."""
    rows = [
        (n, f"http://h{n}/", f"<a href=//h{(n - 1) % num_hosts}>")
        for n in range(num_hosts)
    ]
    return table(spark, rows, PAGE_SCHEMA)


def test_distrust_propagates_until_convergence(spark):
    result_df = classify_urls(
        ring(spark, 30), [], seed_table(spark, [("h0", BLOCK, 5.0)])
    )
    rows = result_df.orderBy("page_id").collect()
    expected = 5 * 0.85 ** np.arange(30) / (1 - 0.85**30)
    assert [row.verdict for row in rows] == [BLOCK] * 25 + [ALLOW] * 5
    assert np.abs(expected - [row.distrust for row in rows]).sum() <= 1e-4


def test_raises_if_not_converged_within_max_passes(spark):
    with pytest.raises(RuntimeError, match="not settled after 2 passes"):
        classify_urls(ring(spark, 3), [Rule(BLOCK, "h0", "/")], passes=2)


def test_early_stopping_verdicts_match_closed_form_solution(spark):
    # Synthetic link graph in which a third of the hosts link to one hub.
    adjacency = np.random.default_rng(1).random((60, 60)) < 0.02
    adjacency[::3, 7] = True
    np.fill_diagonal(adjacency, False)
    anchors = (
        "".join(f"<a href=//h{n}>" for n in np.flatnonzero(row)) for row in adjacency
    )
    pages = table(
        spark,
        [(n, f"http://h{n}/", html) for n, html in enumerate(anchors)],
        PAGE_SCHEMA,
    )
    trust, distrust = (
        weight
        * np.linalg.inv(
            np.eye(60) - 0.85 * matrix / matrix.sum(1, keepdims=True).clip(1)
        )[seed]
        for matrix, seed, weight in ((adjacency, 3, 1.0), (adjacency.T, 7, 3.0))
    )
    seeds = seed_table(spark, [("h3", ALLOW, 1.0), ("h7", BLOCK, 3.0)])
    initial_entry_count = len(files.list_entries(scratch.get_shared_folder(spark)))
    result_df = classify_urls(pages, [], seeds, verdicts_only=True).filter(
        f"verdict = '{BLOCK}'"
    )
    assert (
        len(files.list_entries(scratch.get_shared_folder(spark)))
        <= initial_entry_count + 3
    )
    blocked = np.flatnonzero((distrust >= 0.1) & (distrust > 2 * trust)).tolist()
    assert (
        sorted(row.page_id for row in result_df.collect()) == blocked
        and 10 < len(blocked) < 50
    )
