from pathlib import Path

import pytest

from pinproof.analysis.flags import flag_register
from pinproof.analysis.register_quality import get_latest_records
from pinproof.plans import register_updates
from pinproof.queries import register
from pinproof.queries.dataset import Dataset
from pinproof.session import session_settings
from pinproof.storage.bucketed import BucketedTable
from pinproof.storage.partitioned import HashedTable
from pinproof.storage.tables import VersionedTable
from pinproof.vocabulary import FLAG, INVALID, REGISTER_COLUMNS
from tests import brute_force
from tests.builders import (
    box,
    frame,
    build_boundary_map,
    polygon,
    read_rows,
    write_files,
)
from tests.compare import assert_same_rows
from tests.plans import count_shuffled_rows


def index_by_id(records):
    return {
        r["idsbr"]: [r[name] for name in REGISTER_COLUMNS]
        for r in records
        if r["idsbr"] is not None
    }


def register_tables(spark, folder, partition_bytes=30_000):
    register = HashedTable(spark, folder / "register", "idsbr", partition_bytes)
    return register, VersionedTable(spark, folder / "rejects")


def test_single_key_update_touches_only_its_partition(spark, tmp_path):
    record_rows = [{"record_no": n, "idsbr": str(n)} for n in range(99)]
    records_df = frame(spark, "register_records", record_rows)
    check_df = frame(
        spark, "ground_checks", [{"check_id": 5, "idsbr": "7", "gcs_result": "1"}]
    )
    input_dir = write_files(
        tmp_path / "inbox", {"a.json": '[{"idsbr": 7, "kdkab": "01"}]'}
    )
    table, rejects = register_tables(spark, tmp_path, 3700)
    flagged = HashedTable(spark, tmp_path / "flagged", "idsbr", 3700)
    empty_map = build_boundary_map(spark, [])
    table.replace(records_df)
    flagged.replace(flag_register(records_df, empty_map))

    # Corrupt all other partitions so that reading any of them fails the test.
    other_files = set()
    for target_table in (table, flagged):
        [(target_file,)] = (
            target_table.read()
            .filter("idsbr = '7'")
            .selectExpr("input_file_name()")
            .collect()
        )
        other_files |= set(target_table.read().inputFiles()) - {target_file}
    assert len(other_files) == 14
    for path in other_files:
        Path(path.removeprefix("file://")).write_text("made-up damage")

    register_updates.merge_download(
        table, register_updates.read_download(spark, input_dir), rejects
    )
    register_updates.apply_checks(table, check_df, rejects)
    register_updates.refresh_flagged(flagged, records_df, check_df, empty_map)
    assert_same_rows(table.matching(check_df).select("kdkab", "gcid"), [("01", "5")])
    assert_same_rows(flagged.matching(check_df).select(FLAG), [(INVALID,)])
    assert other_files < {*table.read().inputFiles(), *flagged.read().inputFiles()}


def test_upsert_and_its_audit_trail(spark, any_dir):
    existing = index_by_id(
        sorted(
            read_rows(any_dir, "register_records"),
            key=lambda record: record["record_no"],
        )
    )
    incoming = index_by_id(
        brute_force.download_records(read_rows(any_dir, "register_files"))
    )
    outcomes = dict.fromkeys(existing, "kept") | dict.fromkeys(incoming, "inserted")
    outcomes |= {
        key: "unchanged" if existing[key] == incoming[key] else "updated"
        for key in existing.keys() & incoming.keys()
    }
    expected_rows = (
        (*values, outcomes[key]) for key, values in (existing | incoming).items()
    )
    assert_same_rows(register.upsert_register(spark, any_dir), expected_rows)
    expected_changes = (
        (key, name, before, after)
        for key in existing.keys() & incoming.keys()
        for name, before, after in zip(
            REGISTER_COLUMNS, existing[key], incoming[key], strict=True
        )
        if before != after
    )
    assert_same_rows(register.register_field_changes(spark, any_dir), expected_changes)


def test_merge_is_idempotent_and_rejects_null_ids(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    table, rejects = register_tables(spark, tmp_path)
    table.replace(get_latest_records(dataset.register()))
    download_df = register_updates.read_download(
        spark, dataset.unpacked("register_files")
    )
    first_df, second_df = (
        register_updates.merge_download(table, download_df, rejects) for _ in range(2)
    )
    assert_same_rows(second_df.drop("outcome"), first_df.drop("outcome"))
    assert {row.outcome for row in second_df.collect()} == {"kept", "unchanged"}
    assert rejects.read().count() == download_df.filter("idsbr IS NULL").count() > 0


def test_apply_checks_is_idempotent_and_rejects_unknown_ids(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    table, rejects = register_tables(spark, tmp_path)
    table.replace(dataset.register())
    first_df, second_df = (
        register_updates.apply_checks(table, dataset.checks(), rejects)
        for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    known_ids = {
        record["idsbr"] for record in read_rows(odd_dir, "register_records")
    } - {None}
    expected_rejects = [
        (check["check_id"],)
        for check in read_rows(odd_dir, "ground_checks")
        if check["idsbr"] not in known_ids
    ]
    assert_same_rows(rejects.read().select("check_id"), expected_rejects)


def test_incremental_refresh_matches_full_recompute(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    flagged = HashedTable(spark, tmp_path, "idsbr", 30_000)
    boundaries = dataset.boundaries()
    flagged.replace(flag_register(dataset.register(), boundaries))
    refreshed_df = register_updates.refresh_flagged(
        flagged, dataset.register(), dataset.checks(), boundaries
    )
    updated_df = register_updates.with_latest_checks(
        dataset.register(), dataset.checks()
    ).drop("was_updated")
    assert_same_rows(refreshed_df, flag_register(updated_df, boundaries, strict=False))


def test_bucketed_refresh_does_not_shuffle_records(spark, tmp_path, monkeypatch):
    def make_found_row(idsbr, lon):
        position = {
            "longitude_gc": str(lon),
            "latitude_gc": "1",
            "latlong_status_gc": "valid",
        }
        return {"idsbr": idsbr, "gcs_result": "1", **position}

    ids = [*map(str, range(30)), "7", *[None, "hot", "hot and checked"] * 12]
    record_rows = [
        make_found_row(idsbr, n % 3) | {"record_no": n} for n, idsbr in enumerate(ids)
    ]
    checked_ids = ["3", "4", "7", "7", "hot and checked", "unknown", None]
    check_rows = [
        make_found_row(idsbr, 1 + n % 2) | {"check_id": n}
        for n, idsbr in enumerate(checked_ids)
    ]
    records_df = frame(spark, "register_records", record_rows)
    checks_df = frame(spark, "ground_checks", check_rows)
    boundaries = build_boundary_map(spark, [polygon(box(0, 0, 2, 2))])
    register_table = BucketedTable(spark, tmp_path / "register", "idsbr", 4)
    register_table.replace(records_df)
    bucketed = register_table.for_joins()
    flagged = HashedTable(spark, tmp_path / "flagged", "idsbr")
    original_save = flagged._save
    shuffled_row_counts = []

    def save_spy(partitioned_df, *destination):
        original_save(partitioned_df, *destination)
        shuffled_row_counts.append(count_shuffled_rows(partitioned_df, "nama_usaha"))

    monkeypatch.setattr(flagged, "_save", save_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        flagged.replace(flag_register(bucketed, boundaries), bucketed.buckets)
        refreshed_df = register_updates.refresh_flagged(
            flagged, bucketed, checks_df, boundaries
        )
    assert shuffled_row_counts == [0, 0] and bucketed.hot_keys.count() == 3
    updated_df = register_updates.with_latest_checks(records_df, checks_df).drop(
        "was_updated"
    )
    assert_same_rows(refreshed_df, flag_register(updated_df, boundaries))

    # Other keyed updates also locate their rows in a table written with this bucket layout.
    key_df = checks_df.filter("idsbr = '3'").select("idsbr")
    flagged.update(
        key_df, lambda df: df.filter("NOT idsbr <=> '3'").selectExpr("*", "1 AS extra")
    )
    assert_same_rows(flagged.read(), refreshed_df.filter("NOT idsbr <=> '3'"))
    assert flagged.matching(checks_df.filter("idsbr = '7'")).count() == 4


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(100))
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(
            table.read().selectExpr(
                "IF(id = 99, raise_error('made-up fault'), -id) AS id"
            )
        )
    assert_same_rows(table.read(), spark.range(100))
    table.replace(table.read().filter("id < 3"))
    assert_same_rows(table.read(), spark.range(3))


def test_merge_preserves_extra_target_columns(spark, tmp_path):
    table = HashedTable(spark, tmp_path / "register", "idsbr")
    records = [{"record_no": number, "idsbr": str(number)} for number in (1, 2)]
    table.replace(frame(spark, "register_records", records))
    input_dir = write_files(
        tmp_path / "in", {"a.json": '[{"idsbr": 2, "gcid": "x"}, {"idsbr": 3}]'}
    )
    download_df = register_updates.read_download(spark, input_dir)
    register_updates.merge_download(
        table, download_df, VersionedTable(spark, tmp_path / "rejects")
    )
    merged_df = table.read().select("idsbr", "record_no", "gcid")
    assert_same_rows(merged_df, [("1", 1, None), ("2", 2, "x"), ("3", None, None)])
