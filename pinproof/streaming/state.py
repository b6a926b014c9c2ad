"""Stateful streaming operators for business anomaly status and officer sessions."""

from collections.abc import Iterable, Iterator
from itertools import batched, chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pinproof.functions.times import time_bucket_sql
from pinproof.vocabulary import IS_FOUND

# Structs of these columns sort in check order, so the maximum is the latest check.
BUSINESS_STATE_SCHEMA = (
    "moment BIGINT, check_id BIGINT, regency_label STRING, is_open BIGINT"
)
_SESSION_FIELDS = ("started", "ended", "checks", "found")


def compute_count_deltas(business_states: DataFrame) -> DataFrame:
    """Compute per-regency count deltas from a stream of ``idsbr`` and ``BUSINESS_STATE_SCHEMA``.

    A newer check retracts and replaces the previous one for its business. This uses a built-in
    aggregation in update mode, so no Python runs per business. Aggregates do not expose their
    previous value, so each state is stored with the timestamp of the batch in which it arrived.
    The input must contain only the latest check per business in each batch.
    """
    # In a streaming query, current_timestamp() is the batch timestamp, even on replay.
    batch_time_expr = "current_timestamp() AS batch_time"
    state_expr = "struct(moment, check_id, regency_label, is_open) AS standing"
    history_expr = "filter(arrivals, arrival -> arrival.batch_time != batch_time)"
    return (
        business_states.selectExpr("idsbr", state_expr, batch_time_expr)
        .groupBy("idsbr")
        .agg(F.expr("collect_list(struct(standing, batch_time)) AS arrivals"))
        .selectExpr("arrivals", batch_time_expr)
        .selectExpr(
            "array_max(arrivals.standing) AS latest",
            f"array_max({history_expr}.standing) AS earlier",
        )
        .filter("NOT latest <=> earlier")
        .selectExpr("stack(2, 1L, latest, -1L, earlier) AS (businesses, standing)")
        .filter("standing IS NOT NULL")
        .selectExpr(
            "standing.regency_label",
            "businesses",
            "businesses * standing.is_open AS open_anomalies",
        )
    )


def sessionize_checks(checks: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize a stream of deduplicated checks, emitting new, extended and merged sessions.

    Each task pre-aggregates by officer and time slot of ``gap_seconds``, since checks in one slot
    always share a session. An officer's input and state therefore grow with elapsed time rather
    than with the number of checks.
    """

    def update_sessions(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        sessions = previous = (
            list(batched(state.get[0], len(_SESSION_FIELDS))) if state.exists else []
        )
        for chunk in chunks:
            intervals = (tuple(row[1:]) for row in chunk.to_numpy().tolist())
            sessions = _merge_intervals(chain(sessions, intervals), gap_seconds * 10**6)
        state.update((list(chain.from_iterable(sessions)),))
        changed = [(*key, *session) for session in set(sessions) - set(previous)]
        yield pd.DataFrame(changed, columns=["gc_username", *_SESSION_FIELDS])

    schema = ", ".join(
        ["gc_username STRING", *(f"{name} BIGINT" for name in _SESSION_FIELDS)]
    )
    bucketed_checks = checks.selectExpr(
        "gc_username",
        f"{time_bucket_sql('checked_at', gap_seconds)} AS slot",
        "unix_micros(checked_at) AS moment",
        f"IF({IS_FOUND}, 1L, 0L) AS found",
    )
    by_officer = bucketed_checks.mapInArrow(_aggregate_time_slots, schema).groupBy(
        "gc_username"
    )
    return by_officer.applyInPandasWithState(
        update_sessions,
        schema,
        "sessions ARRAY<BIGINT>",
        "append",
        GroupStateTimeout.NoTimeout,
    ).selectExpr(
        "gc_username",
        "timestamp_micros(started) AS started_at",
        "timestamp_micros(ended) AS ended_at",
        "checks",
        "found",
    )


def _aggregate_time_slots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    aggregations = [
        ("moment", "min"),
        ("moment", "max"),
        ("moment", "count"),
        ("found", "sum"),
    ]
    for batch in batches:
        by_slot = pa.table(batch).group_by(["gc_username", "slot"], use_threads=False)
        intervals = by_slot.aggregate(aggregations).select(
            ["gc_username", *map("_".join, aggregations)]
        )
        yield from intervals.rename_columns(
            ["gc_username", *_SESSION_FIELDS]
        ).to_batches()


def _merge_intervals(intervals: Iterable[tuple], gap_micros: int) -> list[tuple]:
    sessions = []
    for start, end, checks, found in sorted(intervals):
        if sessions and start - sessions[-1][1] <= gap_micros:
            start, prev_end, prev_checks, prev_found = sessions.pop()
            end = max(end, prev_end)
            checks = checks + prev_checks
            found = found + prev_found
        sessions.append((start, end, checks, found))
    return sessions
