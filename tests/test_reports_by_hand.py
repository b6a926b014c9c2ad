"""Check dashboard, progress and audit reports against hand-computed results for seven records."""

import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from pinproof.queries import dashboard, field_work, register
from pinproof.vocabulary import AREA_NAMES, CHECK_COLUMNS, UNKNOWN_REGENCY
from tests.builders import box, polygon, write_tables
from tests.compare import assert_same_rows

AREA_COLUMNS = ("kode_wilayah", "kdkab", "kddesa", *AREA_NAMES)
# Each record is (id, declared area, check); a check is (result, latitude, longitude, status, officer).
# The map extends to 2 degrees, so records 2 to 5 are anomalous; 5 only because it shares an id with 4.
RECORDS = [
    ("a", ("1801001001", "01", "001", "A", "x", "p"), ("1", "1", "1", "valid", "u")),
    ("b", ("1801001001", "01", "001", "A", "x", "P"), ("1", "1", "5", "valid", "u")),
    (
        "c",
        ("1801001002", "01", "002", "A", "y", "q"),
        ("1", None, None, "invalid", "v"),
    ),
    ("d", (None, "02", "", "", "z", "r"), ("1", "3", "7", "valid", "v")),
    ("d", (None, "02", "", "", "z", "r"), ("1", "1", "1", "valid", "w")),
    ("e", ("9", "01", "001", "A", "x", "p"), (None, None, None, None, None)),
    ("f", ("1801001001", "01", "001", "a", "x", "p"), ("3", None, None, None, "t")),
]
MONDAY = datetime(2026, 3, 2, 23, 0)
A_MINUTE_LATER = datetime(2026, 3, 2, 23, 1)
TUESDAY = datetime(2026, 3, 3, 9, 0)
CHECKS = [
    ("b", MONDAY, ("1", "1", "5", "valid", "u")),
    ("b", A_MINUTE_LATER, ("1", "1", "1", "valid", "u")),
    ("c", TUESDAY, ("1", None, None, "invalid", "v")),
    ("b", TUESDAY, ("3", None, None, None, "v")),
]
SELECTIONS = [
    (1, None, None, None, None),
    (2, "A", "y", None, None),
    (3, "", None, None, "w"),
]
FOUR_DEGREES_IN_METRES = (
    2 * 6_371_000 * math.asin(math.cos(math.radians(1)) * math.sin(math.radians(2)))
)
NULL_BBOX = (None,) * 4

EXPECTED = {
    dashboard.anomaly_summary: [
        *[(1, 0, None, 3), (1, 1, UNKNOWN_REGENCY, 2), (1, 2, "A", 1)],
        *[(2, 0, None, 0), (3, 0, None, 1), (3, 1, UNKNOWN_REGENCY, 1)],
    ],
    dashboard.facet_options: [
        ("nmkab", "A", 1, True),
        *[("nmkec", "x", 1, True), ("nmkec", "y", 2, False), ("nmkec", "z", 3, True)],
        *[
            ("nmdesa", "P", 1, True),
            ("nmdesa", "q", 2, False),
            ("nmdesa", "r", 3, True),
        ],
        *[
            ("gc_username", name, position, True)
            for position, name in enumerate("uvw", 1)
        ],
    ],
    dashboard.cascading_options: [
        *[
            (1, "nmkec", "x", 1),
            (1, "nmkec", "z", 2),
            (1, "nmdesa", "P", 1),
            (1, "nmdesa", "r", 2),
        ],
        *[(2, "nmkec", "x", 1), (3, "nmkec", "z", 1), (3, "nmdesa", "r", 1)],
    ],
    dashboard.resolve_selection: [
        (1, None, None, None, None, False),
        (2, "A", None, None, None, True),
        (3, "", None, None, "w", False),
    ],
    dashboard.selection_extent: [
        (1, 3, *NULL_BBOX),
        (2, 0, *NULL_BBOX),
        (3, 1, 1.0, 1.0, 1.0, 1.0),
    ],
    field_work.check_progress_rollup: [
        ("all", None, None, None, 7, 6, 5, 4, 0.8),
        ("regency", "01", None, None, 5, 4, 3, 2, 2 / 3),
        ("regency", "02", None, None, 2, 2, 2, 2, 1.0),
        ("district", "01", "001", None, 5, 4, 3, 2, 2 / 3),
        ("district", "02", "001", None, 2, 2, 2, 2, 1.0),
        ("village", "01", "001", "001", 4, 3, 2, 1, 0.5),
        ("village", "01", "001", "002", 1, 1, 1, 1, 1.0),
        ("village", "02", "001", "", 2, 2, 2, 2, 1.0),
    ],
    field_work.officer_scorecard: [
        ("v", 2, 2, 1, 1, 1, 1.0, 1),
        ("u", 2, 2, 1, 0, 1, 0.5, 2),
        ("w", 1, 1, 1, 0, 0, 1.0, 2),
        ("t", 1, 0, 0, 0, 1, None, 4),
    ],
    field_work.worst_villages: [
        ("01", 1, "001", "001", 1, 0.5),
        ("01", 2, "001", "002", 1, 0.5),
    ],
    field_work.daily_check_progress: [
        *[("01", date(2026, 3, 2), 1, 1, 0.2), ("01", date(2026, 3, 3), 1, 2, 0.4)],
        *[("02", date(2026, 3, 2), 0, 0, 0.0), ("02", date(2026, 3, 3), 0, 0, 0.0)],
    ],
    field_work.check_history: [
        ("b", 1, "1", "valid", MONDAY, TUESDAY, 2),
        ("b", 2, "3", None, TUESDAY, None, 1),
        ("c", 1, "1", "invalid", TUESDAY, None, 1),
    ],
    field_work.impossible_travel: [(2, "u", 1, FOUR_DEGREES_IN_METRES, 60.0)],
    field_work.anomaly_fix_times: [
        ("b", 1, MONDAY, A_MINUTE_LATER, 1 / 60),
        ("c", 1, TUESDAY, None, None),
    ],
    register.area_code_audit: [
        *[(2, "name_mismatch"), (3, "unknown_village"), (4, "missing_code")],
        *[(5, "missing_code"), (6, "code_mismatch"), (7, "name_mismatch")],
    ],
    register.area_name_variants: [
        ("nmkab", "1801", "a", 1, "A"),
        ("nmkec", "1801001", "y", 1, "x"),
        ("nmdesa", "1801001001", "P", 1, "p"),
    ],
    register.repeated_id_report: [("d", 2, 2, 2, 4, True)],
}


@pytest.fixture(scope="module")
def by_hand_dir(tmp_path_factory):
    records = [
        {"record_no": record_no, "idsbr": idsbr, "kdprov": "18", "kdkec": "001"}
        | dict(zip((*AREA_COLUMNS, *CHECK_COLUMNS), (*area, *check), strict=True))
        for record_no, (idsbr, area, check) in enumerate(RECORDS, 1)
    ]
    checks = [
        {
            "check_id": check_id,
            "idsbr": idsbr,
            "checked_at": checked_at,
            "received_at": TUESDAY,
        }
        | dict(zip(CHECK_COLUMNS, check, strict=True))
        for check_id, (idsbr, checked_at, check) in enumerate(CHECKS, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        register_records=records,
        ground_checks=[*checks, checks[0]],
        dashboard_selections=SELECTIONS,
        boundary_features=[
            (1, "18010010010001", "A", "x", "p", polygon(box(0, 0, 2, 2)))
        ],
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, by_hand_dir, query):
    assert_same_rows(query(spark, by_hand_dir), EXPECTED[query])


def test_missing_record_no_raises(spark, tmp_path):
    folder = write_tables(tmp_path, register_records=[{"idsbr": "a"}])
    with pytest.raises(PySparkException, match="needs a record_no"):
        register.area_code_audit(spark, folder).collect()
