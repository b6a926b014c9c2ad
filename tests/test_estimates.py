"""Test that approximate, sampling and prediction queries stay within their stated error bounds."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from pinproof.analysis.progress import sample_for_recheck
from pinproof.queries import (
    field_work,
    field_work_sql,
    locations,
    locations_sql,
    predictions,
)
from pinproof.queries.dataset import Dataset
from pinproof.queries.register_sql import INDUSTRY_CODES
from pinproof.queries.shared_sql import COMMON_CTES
from tests.builders import box, polygon, read_rows, write_tables
from tests.compare import assert_same_rows, query_table, collect_rows


def test_approx_businesses_checked_is_within_tolerance(spark, any_dir):
    exact = {
        row[:3]: row[3]
        for row in collect_rows(query_table(any_dir, field_work_sql.BUSINESSES_VISITED))
    }
    estimated = {
        row[:3]: row[3]
        for row in collect_rows(field_work.approx_businesses_checked(spark, any_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03)


def test_approx_shift_quantiles_are_within_rank_error(spark, any_dir):
    shifts = defaultdict(list)
    for _, kdkab, _, metres in collect_rows(
        query_table(any_dir, locations_sql.POSITION_SHIFTS)
    ):
        shifts[kdkab].append(metres)
    rows = locations.approx_shift_quantiles(spark, any_dir).collect()
    assert_same_rows(
        (row[:2] for row in rows),
        ((kdkab, len(values)) for kdkab, values in shifts.items()),
    )
    for kdkab, size, *estimates in rows:
        values = sorted(shifts[kdkab])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * size), 1)
            max_rank = math.ceil((quantile + 0.005) * size)
            assert (
                values[min_rank - 1] * (1 - 1e-6)
                <= estimate
                <= values[max_rank - 1] * (1 + 1e-6)
            )


def test_recheck_sample_has_exact_sizes_and_no_bias(spark, any_dir):
    records = defaultdict(list)
    for row in read_rows(any_dir, "register_records"):
        if row["gcs_result"] == "1" and row["gc_username"]:
            records[row["gc_username"]].append(row["record_no"])
    sample = field_work.recheck_sample(spark, any_dir).collect()
    expected = (
        (officer, i + 1, len(record_nos))
        for officer, record_nos in records.items()
        for i in range(math.ceil(len(record_nos) / 20))
    )
    assert_same_rows((row[:3] for row in sample), expected)
    assert len({row.record_no for row in sample}) == len(sample)
    ranks = [
        (sorted(records[officer]).index(record_no) + 0.5) / size
        for officer, _, size, record_no in sample
    ]
    assert abs(sum(ranks) - len(ranks) / 2) <= 4 * math.sqrt(len(ranks) / 12)


def test_recheck_sample_depends_only_on_seed(spark, data_dir):
    register = Dataset(spark, data_dir).register()
    sample = set(sample_for_recheck(register, seed=1).collect())
    assert (
        set(sample_for_recheck(register.repartition(7).sort("idsbr"), seed=1).collect())
        == sample
    )
    assert set(sample_for_recheck(register, seed=2).collect()) != sample


def assert_subsets(result, is_labelled):
    expected = np.where(
        is_labelled, np.where(result.index % 5 == 0, "test", "train"), "unlabelled"
    )
    assert list(result.subset) == list(expected)


def index_by_record_no(table):
    return table.to_pandas().set_index("record_no").sort_index()


def test_predict_industry_code(spark, any_dir):
    result = index_by_record_no(
        predictions.predict_industry_code(spark, any_dir).toArrow()
    )
    labels_sql = f"""SELECT record_no, c.kbli
                 FROM ({INDUSTRY_CODES}) LEFT JOIN industry_codes c USING (kbli)"""
    assert_same_rows(result.known_kbli.items(), query_table(any_dir, labels_sql))
    assert_subsets(result, result.known_kbli.notna())
    train_pdf = result[result.subset == "train"]
    test_pdf = result[result.subset == "test"]
    assert result.predicted_kbli.isin(train_pdf.known_kbli).all()
    assert result.confidence.between(0, 1).all()
    if len(train_pdf) >= 2000:
        majority_baseline = (
            test_pdf.known_kbli == train_pdf.known_kbli.mode()[0]
        ).mean()
        assert (
            test_pdf.known_kbli == test_pdf.predicted_kbli
        ).mean() >= majority_baseline + 0.6


def test_predict_business_found(spark, any_dir):
    result = index_by_record_no(
        predictions.predict_business_found(spark, any_dir).toArrow()
    )
    labels_sql = "SELECT record_no, nullif(gcs_result, '') = '1' FROM register_records"
    assert_same_rows(result.was_found.items(), query_table(any_dir, labels_sql))
    assert_subsets(result, result.was_found.notna())
    assert result.chance.between(0, 1).all()
    if (result.subset == "train").sum() >= 2000:
        test_pdf = result[result.subset == "test"]
        probabilities = test_pdf.chance.to_numpy()
        was_found = test_pdf.was_found.to_numpy(bool)
        assert (
            probabilities[was_found][:, None] > probabilities[~was_found]
        ).mean() >= 0.7
        assert abs(probabilities.mean() - was_found.mean()) <= 0.05


def test_geocoding(spark, any_dir):
    result = index_by_record_no(predictions.geocode_addresses(spark, any_dir).toArrow())
    village_means_sql = f"""{COMMON_CTES},
        confirmed AS (SELECT * FROM agreements WHERE agreement = 'village')
        SELECT record_no, lon, lat, mean_lon, mean_lat FROM register_records
        LEFT JOIN (SELECT kdkab, kdkec, kddesa, avg(lon) AS mean_lon, avg(lat) AS mean_lat
                   FROM confirmed WHERE record_no % 5 != 0 GROUP BY ALL)
            USING (kdkab, kdkec, kddesa)
        LEFT JOIN confirmed USING (record_no)"""
    ground_truth = index_by_record_no(query_table(any_dir, village_means_sql))
    assert_subsets(result, ground_truth.lon.notna())
    assert result.est_lon.isna().equals(ground_truth.mean_lon.isna())
    assert result.est_lat.isna().equals(ground_truth.mean_lat.isna())
    if (result.subset == "train").sum() >= 1000:
        test_pdf = pd.concat([result, ground_truth], axis=1).query("subset == 'test'")
        error = np.hypot(
            test_pdf.est_lon - test_pdf.lon, test_pdf.est_lat - test_pdf.lat
        ).median()
        assert (
            error
            <= 0.3
            * np.hypot(
                test_pdf.mean_lon - test_pdf.lon, test_pdf.mean_lat - test_pdf.lat
            ).median()
        )


@pytest.mark.parametrize(("record_no", "can_learn"), [(5, False), (1, True)])
def test_models_with_one_labelled_record(spark, tmp_path, record_no, can_learn):
    input_dir = write_tables(
        tmp_path,
        register_records=[
            {"record_no": record_no, "gcs_result": "3", "kegiatan_usaha": "KBLI: 1"},
            {"record_no": 2},
        ],
        industry_codes=[{"kbli": "1", "sector": "A", "title": "t"}],
    )
    codes = [
        row.predicted_kbli
        for row in predictions.predict_industry_code(spark, input_dir).collect()
    ]
    probs = [
        row.chance
        for row in predictions.predict_business_found(spark, input_dir).collect()
    ]
    assert (codes, probs) == (
        (["1"] * 2, [0.0] * 2) if can_learn else ([None] * 2, [None] * 2)
    )


def test_stationary_officer_is_flagged_as_outlier(spark, tmp_path):
    def make_check(officer, visit):
        minutes, lon = (
            (visit, 0.5)
            if officer == 0
            else (visit * (15 + officer % 4), 0.1 + visit / 900)
        )
        return {
            "check_id": officer * 100 + visit,
            "gc_username": f"officer {officer}",
            "gcs_result": "1" if officer == 0 or visit % 4 else "99",
            "latlong_status_gc": "valid",
            "longitude_gc": str(lon),
            "latitude_gc": "0.5",
            "checked_at": minutes * 60_000_000,
        }

    input_dir = write_tables(
        tmp_path,
        ground_checks=[
            make_check(officer, visit) for officer in range(12) for visit in range(40)
        ],
        boundary_features=[{"feature_no": 1, "geometry": polygon(box(0, 0, 1, 1))}],
    )
    [outlier] = (
        predictions.officer_outlier_scores(spark, input_dir)
        .filter("is_outlier")
        .collect()
    )
    assert (outlier.gc_username, outlier.main_reason) == (
        "officer 0",
        "same_spot_share",
    )


def test_every_officer_gets_a_score(spark, any_dir):
    officers_sql = """SELECT gc_username, count(DISTINCT check_id)
                  FROM ground_checks WHERE gc_username != '' GROUP BY ALL"""
    scores = predictions.officer_outlier_scores(spark, any_dir).filter(
        "score BETWEEN 0 AND 1000"
    )
    assert_same_rows(
        scores.select("gc_username", "checks"), query_table(any_dir, officers_sql)
    )
