"""Ground check progress and quality metrics by area, officer and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.analysis.flags import with_verdicts
from pinproof.analysis.register_quality import get_latest_records
from pinproof.functions.times import utc_date_sql
from pinproof.operators.containment import BoundaryMap
from pinproof.operators.ordering import top_per_group, with_sequence
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import checkpoint
from pinproof.vocabulary import (
    AREA_CODES,
    HAS_OFFICER,
    IS_ANOMALY,
    IS_FOUND,
    IS_INVALID,
    IS_OUTSIDE,
    IS_UNCHECKED,
)

_CHECK_DATE = f"{utc_date_sql('checked_at')} AS check_date"


def build_area_rollup(register: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    """Count checked, found and anomalous records by village, district, regency and overall."""
    village_counts = (
        with_verdicts(register, boundaries)
        .groupBy(*AREA_CODES)
        .agg(
            F.expr("count(*) AS records"),
            F.expr(f"count_if(NOT {IS_UNCHECKED}) AS checked"),
            F.expr(f"count_if({IS_FOUND}) AS found"),
            F.expr(f"count_if({IS_ANOMALY}) AS anomalous"),
        )
    )
    count_cols = ("records", "checked", "found", "anomalous")
    # A rollup of empty input has no grand total, so add a row of zeros and drop its subtotals.
    zero_row = register.sparkSession.sql(
        f"SELECT {', '.join(f'0L AS {name}' for name in count_cols)}"
    )
    level_sql = (
        "elt(bit_count(grouping_id()) + 1, 'village', 'district', 'regency', 'all')"
    )
    return (
        village_counts.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*AREA_CODES)
        .agg(
            F.expr(f"{level_sql} AS area_level"),
            *(F.expr(f"sum({n}) AS {n}") for n in count_cols),
        )
        .filter("records > 0 OR area_level = 'all'")
        .selectExpr(
            "area_level",
            *AREA_CODES,
            *count_cols,
            "try_divide(anomalous, found) AS anomaly_rate",
        )
    )


def build_officer_scorecard(register: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    """Summarise each officer's workload and anomalies.

    ``place`` is the rank by descending anomaly count; ties share a rank.
    """
    officer_stats = checkpoint(
        with_verdicts(register, boundaries)
        .filter(HAS_OFFICER)
        .groupBy("gc_username")
        .agg(
            F.expr("count(*) AS records"),
            F.expr(f"count_if({IS_FOUND}) AS found"),
            F.expr(f"count_if({IS_OUTSIDE}) AS outside"),
            F.expr(f"count_if({IS_INVALID}) AS invalid"),
            F.expr("count(DISTINCT nullif(kode_wilayah, '')) AS villages"),
        )
        .selectExpr(
            "*",
            "outside + invalid AS anomalies",
            "try_divide(anomalies, found) AS anomaly_rate",
        )
    )
    # The global window ranks only distinct totals: at most sqrt(2n) + 1 rows for n anomalies.
    ranks = (
        officer_stats.groupBy("anomalies")
        .agg(F.expr("count(*) AS tied"))
        .selectExpr(
            "anomalies", "sum(tied) OVER (ORDER BY anomalies DESC) - tied + 1 AS place"
        )
    )
    return join_lookup(officer_stats, ranks, ["anomalies"]).drop("anomalies")


def rank_villages_by_anomalies(
    anomalous_records: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each regency's ``top_n`` villages by anomaly count, with their share of its total."""
    village_counts = (
        anomalous_records.filter(" AND ".join(f"{code} != ''" for code in AREA_CODES))
        .groupBy(*AREA_CODES)
        .agg(F.expr("count(*) AS anomalies"))
    )
    regency_totals = village_counts.groupBy("kdkab").agg(
        F.expr("sum(anomalies) AS total")
    )
    return (
        top_per_group(village_counts, ["kdkab"], "anomalies DESC, kdkec, kddesa", top_n)
        .join(regency_totals, "kdkab")
        .selectExpr(
            "kdkab",
            "place",
            "kdkec",
            "kddesa",
            "anomalies",
            "anomalies / total AS share",
        )
    )


def compute_daily_progress(register: DataFrame, checks: DataFrame) -> DataFrame:
    """Count newly visited businesses per regency and fieldwork day, with a running total."""
    visits = checks.filter("checked_at IS NOT NULL").selectExpr("idsbr", _CHECK_DATE)
    first_visits = visits.groupBy("idsbr").agg(F.expr("min(check_date) AS check_date"))
    # Both collected arrays hold at most one entry per calendar day.
    check_dates = visits.selectExpr("collect_set(check_date)").scalar()
    regency_counts = (
        get_latest_records(register)
        .join(first_visits, "idsbr", "left")
        .groupBy("kdkab", "check_date")
        .agg(F.expr("count(*) AS size"))
        .groupBy("kdkab")
        .agg(
            F.expr("sum(size) AS businesses"),
            F.expr("""map_from_entries(collect_list(struct(check_date, size))
                      FILTER (WHERE check_date IS NOT NULL)) AS by_day"""),
        )
    )
    running_total_sql = (
        "sum(newly_checked) OVER (PARTITION BY kdkab ORDER BY check_date)"
    )
    return (
        regency_counts.withColumn("days", check_dates)
        .selectExpr("kdkab", "businesses", "by_day", "explode(days) AS check_date")
        .withColumn(
            "newly_checked", F.expr("coalesce(try_element_at(by_day, check_date), 0)")
        )
        .selectExpr(
            "kdkab",
            "check_date",
            "newly_checked",
            f"{running_total_sql} AS checked_so_far",
            f"{running_total_sql} / businesses AS coverage",
        )
    )


def build_visit_sketches(
    register: DataFrame, checks: DataFrame, precision: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of the businesses visited per regency and day.

    At the default precision a sketch uses at most 16 KB and has a relative error of about 0.8%.
    """
    visits = checks.dropna(subset=["idsbr", "checked_at"]).selectExpr(
        "idsbr", _CHECK_DATE
    )
    regency_lookup = get_latest_records(register).select("idsbr", "kdkab")
    # Hash the ids because the sketch ignores empty strings.
    return (
        join_lookup(visits.distinct(), regency_lookup, ["idsbr"])
        .groupBy("kdkab", "check_date")
        .agg(F.expr(f"hll_sketch_agg(xxhash64(idsbr), {precision}) AS sketch"))
    )


def estimate_businesses_visited(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct businesses per regency-day, regency, day and overall."""
    return (
        sketches.cube("kdkab", "check_date")
        .agg(
            F.expr(
                "elt(int(grouping_id()) + 1, 'regency_day', 'regency', 'day', 'all') AS grain"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS businesses"),
        )
        .select("grain", "kdkab", "check_date", "businesses")
    )


def sample_for_recheck(
    register: DataFrame, one_in_n: int = 20, seed: int = 0
) -> DataFrame:
    """Sample 1/``one_in_n`` of each officer's found businesses, rounded up, for a second visit.

    Records are ordered by a hash of the seed and the record number, so the sample is
    deterministic regardless of row order or retries.
    """
    candidates = register.filter(f"{IS_FOUND} AND {HAS_OFFICER}").selectExpr(
        "gc_username", "record_no", f"xxhash64({seed}L, record_no) AS lot"
    )
    return (
        with_sequence(candidates, ["gc_username"], ["lot", "record_no"])
        .filter(f"(place - 1) * {one_in_n} < group_size")
        .selectExpr(
            "gc_username",
            "place AS draw_no",
            "group_size AS officer_records",
            "record_no",
        )
    )
