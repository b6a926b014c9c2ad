from pinproof.plans.business_frame import build_frame
from pinproof.queries import register
from pinproof.queries.dataset import Dataset
from pinproof.vocabulary import REGISTER_COLUMNS
from tests.builders import box, polygon, read_rows, write_tables
from tests.compare import assert_same_rows


def checked(lon, lat, status="valid"):
    position = {"longitude_gc": str(lon), "latitude_gc": str(lat)}
    return {"gcs_result": "1", "latlong_status_gc": status, **position}


def registered(lon, lat):
    return {"latlong_status": "valid", "longitude": str(lon), "latitude": str(lat)}


def test_selects_best_position_and_latest_industry_code_per_business(spark, tmp_path):
    features = [
        {
            "feature_no": 2,
            "idsls": "18010010010001",
            "geometry": polygon(box(104, -6, 106, -5)),
        },
        {"feature_no": 1, "geometry": polygon(box(105, -6, 106, -5))},
    ]
    records = [
        {"idsbr": "a", "kegiatan_usaha": "KBLI: 111"} | checked(104.1, -5.5),
        {"idsbr": "a"} | checked(104.2, -5.5) | registered(104.9, -5.9),
        {"idsbr": "a", "kegiatan_usaha": "KBLI: 222"} | checked(104.3, 5.5),
        {"idsbr": "b"} | checked(-5.5, 105.5, status="invalid"),
        {"idsbr": "b"} | registered(104.4, -5.5),
        {"idsbr": "c", "nama_usaha": "Toko Maju"}
        | registered(104.5, -5.5)
        | checked(9, 9),
        {"idsbr": "d", "nama_usaha": "Toko Majo"} | registered(104.5001, -5.5),
        {"idsbr": "e", "gcs_result": "3"} | registered(9, 9),
        {"idsbr": "e"},
        {},
    ]
    numbered_records = [
        record | {"record_no": n} for n, record in enumerate(records, 1)
    ]
    data_dir = write_tables(
        tmp_path, register_records=numbered_records, boundary_features=features
    )
    dataset = Dataset(spark, data_dir)
    frame = build_frame(
        dataset.register(), dataset.boundaries(), str(tmp_path / "frame")
    )

    village = (2, "1801001001")
    no_location = ("none", None, None, None, None)
    assert_same_rows(
        frame.businesses.drop(*REGISTER_COLUMNS[1:]),
        [
            (2, 1, 3, "222", True, "check", 104.2, -5.5, *village, "a"),
            (4, 4, 2, None, True, "repair", 105.5, -5.5, 1, None, "b"),
            (7, 6, 2, None, True, "register", 104.5001, -5.5, *village, "d"),
            (9, 8, 2, None, False, *no_location, "e"),
            (10, 10, 1, None, False, *no_location, None),
        ],
    )
    assert_same_rows(frame.links, enumerate([1, 1, 1, 4, 4, 6, 6, 8, 8, 10], 1))


def test_every_record_belongs_to_one_business(spark, any_dir):
    businesses = register.build_business_frame(spark, any_dir).collect()
    assert sum(row.records for row in businesses) == len(
        read_rows(any_dir, "register_records")
    )
    assert all(
        (row.located_by == "none") == (row.feature_no is None) for row in businesses
    )
