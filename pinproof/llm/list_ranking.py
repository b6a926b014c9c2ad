"""Prefix sums over linked lists whose elements are distributed across a cluster.

Elements are hash-partitioned into groups of bounded size, and each group contracts every run of
adjacent elements it contains into one element. In later rounds, an element is partitioned by
whichever of its two links has the lower hash. A third of all links hash lower than both adjacent
links and co-locate their two elements, so the total work is linear. The sums are then propagated
back down through the contraction levels.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import store

GROUP_ROWS = 65_536


def compute_exclusive_prefix_sums(
    elements: DataFrame,
    weight_cols: Sequence[str],
    locality_key: Column,
    estimated_rows: int,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """For each ``id``, sum the integer ``weight_cols`` over all preceding elements of its list.

    ``next`` is the successor's id, or null at the end of a list. ``locality_key`` should be shared
    by many adjacent elements without being heavily skewed, and ``estimated_rows`` is the
    approximate element count; both affect only performance. A list with a cycle fails the job.
    """
    total_cols = [f"total_{name}" for name in weight_cols]
    schema = ", ".join(
        f"{name} BIGINT" for name in ("id", "head", *weight_cols, "next", *total_cols)
    )

    def contract(group: pa.Table) -> pa.Table:
        return _contract_runs(group, weight_cols)

    levels = []
    parallelism = elements.sparkSession.sparkContext.defaultParallelism
    num_groups = max(math.ceil(estimated_rows / group_rows), parallelism)
    while True:
        group_id = F.pmod(F.xxhash64(locality_key), num_groups)
        bucketed = elements.select("id", "next", *weight_cols, group_id.alias("to"))
        observation = Observation()
        runs = bucketed.groupBy("to").applyInArrow(contract, schema)
        metrics = (
            F.expr("count_if(id = head) AS heads"),
            F.expr("count(next) AS links"),
        )
        levels.append(store(runs.observe(observation, *metrics)).table)
        if not estimated_rows or not observation.get["links"]:
            break
        heads = levels[-1].filter("id = head").select("id", "next", *total_cols)
        elements = heads.toDF("id", "next", *weight_cols)
        num_groups = -(-observation.get["heads"] // group_rows)
        endpoints = ("id", F.coalesce("next", "id"))
        locality_key = F.least(
            *(F.xxhash64(F.lit(len(levels)), endpoint) for endpoint in endpoints)
        )

    prefix_sums = levels.pop().select("id", *weight_cols)
    while levels:
        head_offsets = prefix_sums.select(
            F.col("id").alias("head"), F.struct(*weight_cols).alias("earlier")
        )
        prefix_sums = join_lookup(
            levels.pop(), head_offsets, ["head"], "inner"
        ).selectExpr(
            "id", *(f"earlier.{name} + {name} AS {name}" for name in weight_cols)
        )
        prefix_sums = store(prefix_sums).table if levels else prefix_sums
    return prefix_sums


def _contract_runs(group: pa.Table, weight_cols: Sequence[str]) -> pa.Table:
    """Compute each element's run ``head`` and its exclusive prefix sums within the run.

    Head rows also carry the run's totals and its ``next`` pointer.
    """
    weights = np.stack([group[name].to_numpy() for name in weight_cols], axis=1).astype(
        np.int64
    )
    next_idx = pc.index_in(group["next"], group["id"]).fill_null(-1).to_numpy()
    non_tails = np.flatnonzero(next_idx >= 0)
    tails = np.flatnonzero(next_idx < 0)
    head = np.arange(len(group))
    prefix_sums = np.zeros_like(weights)
    head[next_idx[non_tails]], prefix_sums[next_idx[non_tails]] = (
        non_tails,
        weights[non_tails],
    )
    for _ in range(len(group).bit_length()):
        prefix_sums = prefix_sums + prefix_sums[head]
        head = head[head]
        if np.array_equal(head, head[head]):
            break
    if np.isin(head, next_idx).any():
        raise ValueError("a list runs in a circle")

    tail_by_head = np.full(len(group), -1)
    tail_by_head[head[tails]] = tails
    tail_by_head = pa.array(tail_by_head, mask=tail_by_head < 0)
    columns = {"id": group["id"], "head": group["id"].take(head)}
    columns |= dict(zip(weight_cols, prefix_sums.T, strict=True)) | {
        "next": group["next"].take(tail_by_head)
    }
    for name, inclusive_sums in zip(
        weight_cols, (prefix_sums + weights).T, strict=True
    ):
        columns[f"total_{name}"] = pa.array(inclusive_sums).take(tail_by_head)
    return pa.table(columns)
