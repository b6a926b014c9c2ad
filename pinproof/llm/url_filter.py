"""URL filtering using rules and link-based host reputation.

Rules classify the URLs they match, and those hosts become seeds. Trust propagates from allowed
seeds along links as personalised PageRank (Gyongyi et al., VLDB 2004). Distrust propagates from
blocked seeds in reverse, to the hosts that link to them (Krishnan and Raj, AIRWeb 2006). A URL
that matches no rule is blocked if its host's distrust outweighs its trust.

Only joins and aggregations are used. Pages are reduced to host-level edges before any shuffle.
The edges are written once to a bucketed table, so each iteration shuffles only scores, and its
output replaces the previous iteration's table in the shared folder.
"""

from collections.abc import Sequence
from itertools import count
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pinproof.llm.tables import broadcast_if_small
from pinproof.operators.relational import join_lookup
from pinproof.storage.bucketed import BucketedTable
from pinproof.storage.scratch import MaterializedTable, release, store, temp_folder

ALLOW, BLOCK = "allow", "block"
_SCORES = ("trust", "distrust")

# The tolerance must be positive because the residual never reaches zero in a cyclic graph.
_MIN_TOLERANCE = 1e-12
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = (
    r"""(?i)<a(?:\s[^<>]*?)?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the path; empty if absent."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment; empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (``src``, ``dst``) host edges from anchor tags, excluding self-loops."""
    target_hosts = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_HREF_HOST_PATTERN), 1)
    )
    return (
        pages.select(
            url_host(F.col("url")).alias("src"), F.explode(target_hosts).alias("dst")
        )
        .withColumn("dst", _lower_ascii(F.col("dst")))
        .filter("src != '' AND src != dst")
        .distinct()
    )


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    passes: int | None = None,
    tolerance: float = 1e-4,
    pass_limit: int = 1000,
    margin: Column | None = None,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from the seeds.

    ``seeds`` has a ``host``, its ``verdict`` and a positive ``weight``. In each iteration, a host
    distributes ``damping`` times its newly received score evenly among its neighbours. The sums are
    personalised PageRank in units of seed weight, so thresholds do not depend on graph size.

    Iteration stops when the total residual is at most ``tolerance``. Reaching ``pass_limit`` first
    raises ``RuntimeError``. Set ``passes`` to count only paths of up to that many links.
    The optional ``margin`` is how far a host's scores can rise without affecting the outcome.
    Iteration also stops once the residual is below every host's margin, including unreached hosts.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = links.sparkSession
    margin = F.lit(0.0) if margin is None else margin
    seed_exprs = (
        f"double(IF(verdict = '{verdict}', weight, 0))" for verdict in (ALLOW, BLOCK)
    )
    seed_scores, total, min_margin = _aggregate_scores(
        seeds.selectExpr("host", *seed_exprs), margin
    )
    edges = _build_transition_weights(links)
    scores = seed_scores
    delta = total
    if not edges.rows:
        return scores
    unreached_margin = (
        spark.sql("SELECT 0D AS trust, 0D AS distrust").select(margin).first()[0]
    )
    with temp_folder(spark) as folder:
        edge_table = BucketedTable(spark, folder, "host")
        edge_table.replace(edges.table)
        release(edges.table)
        edges_by_host = edge_table.for_joins()
        for iteration in count():
            # Upper bound on the remaining score mass, even if propagation continues indefinitely.
            residual = delta * damping / (1 - damping)
            if (
                iteration == passes
                or residual <= tolerance
                or residual < min(min_margin, unreached_margin)
            ):
                return scores
            if iteration == pass_limit:
                raise RuntimeError(
                    f"the reputation has not settled after {pass_limit} passes"
                )
            contribution_exprs = (
                f"{damping}D * {column} * {column}_share" for column in _SCORES
            )
            contributions = edges_by_host.join(scores).rows.selectExpr(
                "receiver", *contribution_exprs
            )
            prev_scores, prev_total = scores, total
            scores, total, min_margin = _aggregate_scores(
                contributions.union(seed_scores), margin
            )
            delta = total - prev_total
            if prev_scores is not seed_scores:
                release(prev_scores)


def _build_transition_weights(links: DataFrame) -> MaterializedTable:
    """Compute the fraction of a ``host``'s trust and distrust propagated to each ``receiver``."""
    bidirectional_expr = (
        "stack(2, 1, src, dst, 0, dst, src) AS (forward, host, receiver)"
    )
    edges = store(links.selectExpr(bidirectional_expr))
    if not edges.rows:
        return edges
    degrees = edges.table.groupBy("forward", "host").count()
    weight_exprs = (
        "forward / count AS trust_share",
        "(1 - forward) / count AS distrust_share",
    )
    edges_with_degree = join_lookup(edges.table, degrees, ["forward", "host"])
    weighted_edges = store(
        edges_with_degree.selectExpr("host", "receiver", *weight_exprs)
    )
    release(edges.table)
    return weighted_edges


def _aggregate_scores(
    contributions: DataFrame, margin: Column
) -> tuple[DataFrame, float, float]:
    """Return the materialized per-host scores, their total and the minimum margin."""
    nonzero_df = contributions.toDF("host", *_SCORES).filter("trust + distrust > 0")
    observation = Observation()
    scores = nonzero_df.groupBy("host").agg(
        *(F.sum(column).alias(column) for column in _SCORES)
    )
    metrics = (F.expr("sum(trust + distrust) AS total"), F.min(margin).alias("margin"))
    return store(scores.observe(observation, *metrics)).table, *(
        n or 0.0 for n in observation.get.values()
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    extra_seeds: DataFrame | None = None,
    min_distrust: float = 0.1,
    distrust_ratio: float = 2.0,
    passes: int = 1000,
    verdicts_only: bool = False,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host scores.

    The longest matching rule sets the verdict, with block rules winning ties. If no rule matches,
    a page is blocked when its host's distrust is at least ``min_distrust`` and exceeds
    ``distrust_ratio`` times its trust. A host's seed weights are the fractions of its pages that
    the rules allow and block. Pass large lists of known hosts as ``extra_seeds`` (see
    ``compute_host_reputation``). Scores propagate until the residual is at most
    ``min_distrust / 1000`` or, with ``verdicts_only``, until no verdict can change. Raises
    ``RuntimeError`` if that takes more than ``passes`` iterations.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null HTML has no
    links, and duplicate links count once. Duplicate rows and null ids are preserved, empty input
    produces empty output, and other input columns are ignored.
    """
    url = F.col("url")
    parsed_df = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    rule_results = parsed_df.withColumn("fit", _match_longest_rule(rules)).select(
        *parsed_df.columns, "fit.*"
    )
    seeds = (
        rule_results.groupBy("host")
        .agg(
            *(
                F.expr(f"avg(int(verdict <=> '{verdict}')) AS {verdict}")
                for verdict in (ALLOW, BLOCK)
            )
        )
        .unpivot("host", [ALLOW, BLOCK], "verdict", "weight")
        .filter("weight > 0")
    )
    if extra_seeds is not None:
        seeds = seeds.union(extra_seeds.select(*seeds.columns))
    links = extract_host_links(pages)
    tolerance = max(min_distrust / 1000, _MIN_TOLERANCE)
    distrust = F.col("distrust")
    scaled_trust = distrust_ratio * F.col("trust")
    is_distrusted = (distrust >= min_distrust) & (distrust > scaled_trust)
    margin = F.when(
        is_distrusted, (distrust - scaled_trust) / max(distrust_ratio, 1)
    ).otherwise(F.greatest(F.lit(min_distrust), scaled_trust) - distrust)
    margin = margin if verdicts_only else None
    stopping_criteria = {"tolerance": tolerance, "pass_limit": passes, "margin": margin}
    scores = store(compute_host_reputation(links, seeds, **stopping_criteria))
    return (
        join_lookup(rule_results, broadcast_if_small(scores), ["host"])
        .fillna(0.0, ["trust", "distrust"])
        .withColumn(
            "verdict",
            F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)),
        )
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest ``rule`` matching a row's host and path with its ``verdict``, or null."""
    dotted_host = F.concat(F.lit("."), F.col("host"))
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    )
    return F.coalesce(
        *matches, F.lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )
