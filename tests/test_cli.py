import io
import json

import pyarrow.parquet as pq
import pytest

from pinproof import cli
from pinproof.storage.tables import read_table
from tests.builders import (
    arrow_table,
    box,
    feature_collection,
    polygon,
    write_files,
    write_tables,
)
from tests.compare import assert_same_rows

RECORD = """[{"idsbr": 1, "kdkab": "01", "nmkab": "KAB. A", "gcs_result": 1,
              "latlong_status_gc": "valid", "longitude_gc": "5,5", "latitude_gc": 1}]"""


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_ground_check_fails_on_invalid_coordinates_unless_lenient(tmp_path, capsys):
    downloads = write_files(tmp_path / "in", {"a.json": RECORD})
    boundaries = write_files(
        tmp_path / "map",
        {"m": feature_collection([{"geometry": polygon(box(0, 0, 2, 2))}])},
    )
    command = ["ground-check", downloads, f"{boundaries}/m", str(tmp_path / "out")]
    with pytest.raises(SystemExit, match="5,5.*--lenient"):
        cli.main(command)
    cli.main([*command, "--lenient"])
    assert capsys.readouterr().out.count(" 1 rows") == 4
    assert [path.name for path in tmp_path.rglob("*.xlsx")] == [
        "data_anomali_1801.xlsx"
    ]


def test_dashboard_shows_published_run(tmp_path, monkeypatch):
    with pytest.raises(SystemExit, match="ground-check first"):
        cli.main(["dashboard", str(tmp_path / "out")])
    anomaly = {"gcs_result": 1, "latitude_gc": 1}
    records = [
        anomaly | {"idsbr": i, "longitude_gc": i, "nmkab": regency, "nmkec": district}
        for i, (regency, district) in enumerate(["Ax", "Ay", "Bz"])
    ]
    downloads = write_files(tmp_path / "in", {"a.json": json.dumps(records)})
    boundaries = write_files(tmp_path / "map", {"m": feature_collection([])})
    cli.main(["ground-check", downloads, boundaries, str(tmp_path / "out")])

    filters = ["--regency", "A", "--district", "z"]
    cli.main(
        [
            "dashboard",
            str(tmp_path / "out"),
            *filters,
            "--output",
            str(tmp_path / "view"),
        ]
    )
    panels = {path.stem: pq.read_table(path) for path in (tmp_path / "view").iterdir()}
    assert_same_rows(panels["selection"], [("A", None, None, None, True)])
    assert_same_rows(
        panels["options"],
        [("nmkab", 1, "A"), ("nmkab", 2, "B"), ("nmkec", 1, "x"), ("nmkec", 2, "y")],
    )
    assert_same_rows(panels["summary"], [(0, None, 2), (1, "A", 2)])
    assert_same_rows(panels["extent"], [(2, 0.0, 1.0, 1.0, 1.0)])
    assert_same_rows(
        panels["recap"].select(["idsbr", "nmdesa"]), [("0", "-"), ("1", "-")]
    )

    monkeypatch.setattr("sys.stdin", io.StringIO('{"nmkab": "B"}\n\n{}\n'))
    cli.main(
        [
            "dashboard",
            str(tmp_path / "out"),
            "--keep-open",
            "--output",
            str(tmp_path / "all"),
        ]
    )
    assert [
        len(pq.read_table(tmp_path / "all" / n / "recap.parquet")) for n in "12"
    ] == [1, 3]


def test_analyst_can_explore_and_export_run(tmp_path, capsys):
    found = {
        "gcs_result": 1,
        "latlong_status_gc": "valid",
        "nmkab": "A",
        "latitude_gc": 0.005,
    }
    records = [
        found | {"idsbr": "inside", "longitude_gc": 0.005},
        found | {"idsbr": "outside", "longitude_gc": 0.5},
        found | {"idsbr": "nowhere"},
        found | {"idsbr": "other", "longitude_gc": 0.5, "nmkab": "B"},
    ]
    boundary = polygon(box(0, 0, 0.01, 0.01))
    features = [
        {"idsls": "1", "nmkab": "A", "geometry": boundary},
        {"idsls": "2", "nmkab": "B"},
    ]
    downloads = write_files(tmp_path / "in", {"a.json": json.dumps(records)})
    boundaries = write_files(
        tmp_path / "map", {"_m.geojson": feature_collection(features)}
    )
    run_dir = str(tmp_path / "out")
    cli.main(["ground-check", downloads, boundaries, run_dir])

    cli.main(
        [
            "dashboard",
            run_dir,
            "--analyst",
            "--regency",
            "A",
            "--output",
            str(tmp_path / "view"),
        ]
    )
    panels = {path.stem: pq.read_table(path) for path in (tmp_path / "view").iterdir()}
    assert_same_rows(
        panels["anomalies"].select(["idsbr"]), [("outside",), ("nowhere",)]
    )
    assert_same_rows(
        panels["markers"].select(["idsbr", "lon", "lat"]), [("outside", 0.5, 0.005)]
    )
    [geometry] = panels["boundaries"]["geometry"].to_pylist()
    assert json.loads(geometry) == json.loads(boundary)

    for product in (
        "tiles",
        "villages",
        "simplified",
        "resolved",
        "point-shards",
        "businesses",
    ):
        cli.main(["export", product, run_dir, str(tmp_path / product)])
        assert any((tmp_path / product).iterdir())
    businesses = pq.read_table(tmp_path / "businesses" / "businesses")
    # Shifting the decimal point two places moves both points at longitude 0.5 inside the map.
    located_by = ["check", "repair", "none", "repair"]
    assert_same_rows(
        businesses.select(["record_no", "located_by"]), enumerate(located_by, 1)
    )

    clean_dir = tmp_path / "out" / "attempt-1" / "clean"
    assert len(pq.read_table(clean_dir).columns) == 33
    (inbox := tmp_path / "inbox").mkdir()
    check = {"check_id": 1, "idsbr": "other", "gcs_result": "1"}
    pq.write_table(arrow_table("ground_checks", [check]), inbox / "checks.parquet")
    options = ["--map", boundaries, "--register", str(clean_dir), "--partitions", "2"]
    cli.main(["watch", "open-anomalies", str(inbox), str(tmp_path / "live"), *options])
    assert "|B|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_watch_downloads_resumes_from_checkpoint(tmp_path):
    for name in ("a.json", "b.json"):
        inbox = write_files(tmp_path / "in", {name: RECORD})
        cli.main(["watch", "downloads", inbox, str(tmp_path / "out")])
    clean = pq.read_table(list((tmp_path / "out" / "clean").glob("*/*.parquet")))
    assert_same_rows(
        clean.select(["file_name", "idsbr"]), [("a.json", "1"), ("b.json", "1")]
    )


def test_watch_open_anomalies_reads_register_and_map_index(tmp_path, capsys):
    write_tables(
        tmp_path, register_records=[{"record_no": 1, "idsbr": "5", "nmkab": "A"}]
    )
    boundaries = write_files(
        tmp_path / "map",
        {"m": feature_collection([{"geometry": polygon(box(0, 0, 2, 2))}])},
    )
    found = {"gcs_result": "1", "latlong_status_gc": "valid", "latitude_gc": "1"}
    checks = [found | {"check_id": int(x), "idsbr": x, "longitude_gc": x} for x in "15"]
    (inbox := tmp_path / "inbox").mkdir()
    pq.write_table(arrow_table("ground_checks", checks), inbox / "checks.parquet")
    cli.main(["index-map", boundaries, index_dir := str(tmp_path / "index")])
    inputs = [
        "--map",
        index_dir,
        "--register",
        str(tmp_path / "register_records.parquet"),
    ]
    cli.main(["watch", "open-anomalies", str(inbox), str(tmp_path / "out"), *inputs])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|A|1|1|" in stdout and "|TidakDiketahui|1|0|" in stdout


def test_split_register(tmp_path, capsys):
    cli.main(
        [
            "split-register",
            write_files(tmp_path / "in", {"a.json": RECORD}),
            str(tmp_path / "out"),
        ]
    )
    assert "1 rows  a.json" in capsys.readouterr().out
    assert (tmp_path / "out" / "SBR_01_KAB A.xlsx").exists()


def test_merge_listings_creates_restorable_versions(spark, tmp_path, capsys):
    listings = write_files(tmp_path / "in", {"a.json": RECORD})
    table = str(tmp_path / "table")
    cli.main(["merge-listings", listings, table])
    cli.main(["merge-listings", listings, table, "--open"])
    assert "record" in read_table(spark, table).columns
    cli.main(["versions", table, "--restore", "1"])
    assert (
        spark.read.parquet(capsys.readouterr().out.split()[-1]).first().nmkab
        == "KAB. A"
    )


def test_lists_and_runs_queries(spark, tiny_dir, tmp_path, capsys):
    cli.main(["queries"])
    assert "register_column_profile" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "register_column_profile",
            tiny_dir,
            "--output",
            str(tmp_path / "profile"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 33


def test_register_start_merge_and_checks_commands(spark, tmp_path, capsys):
    register_dir, clean, checks = (
        str(tmp_path / name) for name in ("register", "clean", "checks")
    )
    updates = [{"idsbr": 2, "nama_usaha": "new"}, {"idsbr": 3}, {"nama_usaha": "no id"}]
    downloads = write_files(tmp_path / "in", {"a.json": json.dumps(updates)})
    with pytest.raises(SystemExit, match="register start"):
        cli.main(["register", "merge", downloads, register_dir])

    records = [
        {"record_no": n, "idsbr": id_, "nama_usaha": str(n)}
        for n, id_ in enumerate("112")
    ]
    check_rows = [
        {"check_id": 7, "idsbr": "3", "gcs_result": "99"},
        {"check_id": 8, "idsbr": "4"},
    ]
    pq.write_table(arrow_table("register_records", records), clean)
    pq.write_table(arrow_table("ground_checks", check_rows), checks)
    expected_reports = {
        ("start", clean): "2 businesses",
        ("merge", downloads): "1 inserted 1 kept 1 updated 1 set aside",
        ("checks", checks): "2 kept 1 updated 1 set aside",
    }
    for command, report in expected_reports.items():
        cli.main(["register", *command, register_dir])
        assert " ".join(capsys.readouterr().out.split()).startswith(report)
    df = read_table(spark, f"{register_dir}/records").select(
        "idsbr", "nama_usaha", "gcs_result"
    )
    assert_same_rows(df, [("1", "1", None), ("2", "new", None), ("3", None, "99")])
