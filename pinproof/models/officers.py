"""Detect outliers among field officers by comparing their behaviour metrics with their peers'."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.analysis.field_checks import (
    flag_checks,
    is_impossible_travel_sql,
    compute_officer_moves,
)
from pinproof.functions.coordinates import HAS_POSITION, with_position
from pinproof.operators.containment import BoundaryMap
from pinproof.storage.scratch import checkpoint
from pinproof.vocabulary import HAS_OFFICER, IS_FOUND, IS_INVALID, IS_OUTSIDE

# Maps each metric to the minimum scale used when standardising its deviations.
_BEHAVIOUR_METRICS = {
    "found_share": 0.03,
    "outside_share": 0.02,
    "invalid_share": 0.02,
    "same_spot_share": 0.02,
    "jump_share": 0.02,
    "log_pace_s": 0.1,
    "log_step_m": 0.1,
}
# The number of checks at which the shrinkage weight is 0.5.
_MIN_OBSERVATIONS = 20
# The interquartile range (IQR) of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_officer_metrics(checks: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    """Compute per-officer metrics for reported results, position spread and travel speed."""
    checks = checks.filter(HAS_OFFICER)
    result_metrics = (
        with_position(flag_checks(checks, boundaries.merging_copies()))
        .withColumn("spot", F.expr(f"IF({HAS_POSITION}, struct(lon, lat), NULL)"))
        .groupBy("gc_username")
        .agg(
            F.expr("count(*) AS checks"),
            F.expr(f"count_if({IS_FOUND}) / count(*) AS found_share"),
            F.expr(
                f"try_divide(count_if({IS_OUTSIDE}), count_if({IS_FOUND})) AS outside_share"
            ),
            F.expr(
                f"try_divide(count_if({IS_INVALID}), count_if({IS_FOUND})) AS invalid_share"
            ),
            F.expr(
                "1 - try_divide(count(DISTINCT spot), count(spot)) AS same_spot_share"
            ),
        )
    )
    travel_metrics = (
        compute_officer_moves(checks)
        .groupBy("gc_username")
        .agg(
            F.expr(f"avg(int({is_impossible_travel_sql()})) AS jump_share"),
            F.expr("log1p(approx_percentile(seconds, 0.5)) AS log_pace_s"),
            F.expr("log1p(approx_percentile(distance_m, 0.5)) AS log_step_m"),
        )
    )
    return result_metrics.join(travel_metrics, "gc_username", "left")


def compute_outlier_scores(
    checks: DataFrame, boundaries: BoundaryMap, threshold: float = 3.0
) -> DataFrame:
    """Return each officer's metrics with ``score``, ``main_reason`` and ``is_outlier``.

    Each metric is standardised by its median and IQR, so outliers cannot skew the baseline. The
    score is the root mean square of these robust z-scores, shrunk towards zero for officers with
    few checks.
    """
    metrics = checkpoint(compute_officer_metrics(checks, boundaries))
    quartiles = ", ".join(
        f"approx_percentile({m}, array(0.25, 0.5, 0.75)) AS {m}"
        for m in _BEHAVIOUR_METRICS
    )
    sum_of_squares = "aggregate(deviations, 0D, (total, d) -> total + d.size * d.size)"
    shrinkage_weight = f"checks / (checks + {_MIN_OBSERVATIONS})"
    return (
        metrics.withColumn(
            "normal", metrics.selectExpr(f"struct({quartiles})").scalar()
        )
        .withColumn(
            "deviations",
            F.expr(f"array({', '.join(map(_deviation_sql, _BEHAVIOUR_METRICS))})"),
        )
        .selectExpr(
            *metrics.columns,
            f"sqrt({sum_of_squares} / {len(_BEHAVIOUR_METRICS)} * {shrinkage_weight}) AS score",
            "array_max(deviations).habit AS main_reason",
            f"score > {threshold}D AS is_outlier",
        )
    )


def _deviation_sql(habit: str) -> str:
    q1, median, q3 = (f"normal.{habit}[{quartile}]" for quartile in range(3))
    scale = f"greatest(({q3} - {q1}) / {_NORMAL_IQR}D, {_BEHAVIOUR_METRICS[habit]}D)"
    return f"struct(coalesce(abs({habit} - {median}) / {scale}, 0D) AS size, '{habit}' AS habit)"
