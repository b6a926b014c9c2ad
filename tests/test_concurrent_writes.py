"""Test that concurrent writes to the same table or output directory cause no lost updates."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from pinproof.plans.ground_check import STAGE_OUTPUTS, Attempt, published_stages
from pinproof.sinks.regency_store import RegencyStore
from pinproof.storage.files import ConcurrentWrite, AppendOnlyLog
from pinproof.storage.partitioned import HashedTable
from pinproof.storage.tables import VersionedTable
from tests.test_storage import TABLE_FACTORIES, ids


def inject_concurrent_write(monkeypatch, table, concurrent_write):
    """Run ``concurrent_write`` once, between the table's next data write and its commit."""
    original_commit = table._commit
    pending = [concurrent_write]

    def delayed_commit(*args):
        while pending:
            pending.pop()()
        original_commit(*args)

    monkeypatch.setattr(table, "_commit", delayed_commit)


def test_concurrent_appends_lose_no_log_entries(tmp_path):
    log = AppendOnlyLog(str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        results = list(
            pool.map(lambda _: log.extend(lambda last: last + 1, 0), range(100))
        )
    assert sorted(results) == [log[i] for i in range(100)] == list(range(1, 101))
    assert len(list(tmp_path.iterdir())) == 100


def test_log_entries_are_write_once_without_hard_links(tmp_path, monkeypatch):
    def raise_unsupported(*_):
        raise PermissionError("made-up file system without hard links")

    monkeypatch.setattr(os, "link", raise_unsupported)
    log = AppendOnlyLog(str(tmp_path))
    log.add(0, "first")
    with pytest.raises(ConcurrentWrite):
        log.add(0, "second")
    assert log[0] == "first" and [path.name for path in tmp_path.iterdir()] == [
        "0.json"
    ]


@pytest.mark.parametrize("kind", TABLE_FACTORIES)
def test_conflicting_replace_fails_without_modifying_table(
    spark, tmp_path, monkeypatch, kind
):
    slow, fast = (
        TABLE_FACTORIES[kind](spark, tmp_path, f"overtaken_{kind}") for _ in range(2)
    )
    inject_concurrent_write(monkeypatch, slow, lambda: fast.replace(spark.range(5, 7)))
    with pytest.raises(ConcurrentWrite):
        slow.replace(spark.range(2))
    assert ids(slow.read()) == ids(spark.table(f"overtaken_{kind}")) == [5, 6]


def test_update_retries_on_commit_conflict(spark, tmp_path, monkeypatch):
    def insert(table, key):
        new_df = spark.range(key, key + 1)
        return table.update(new_df, lambda df: df.union(new_df))

    slow, fast = (HashedTable(spark, tmp_path, "id") for _ in range(2))
    slow.replace(spark.range(2))
    inject_concurrent_write(monkeypatch, slow, lambda: insert(fast, 10))
    assert ids(insert(slow, 20).rewritten) == ids(fast.read()) == [0, 1, 10, 20]


def test_different_regency_partitions_can_be_replaced_concurrently(
    spark, tmp_path, monkeypatch
):
    df = spark.range(4).selectExpr("id", "string(id % 2) AS kdkab")
    slow, fast = (RegencyStore(spark, tmp_path) for _ in range(2))
    slow.replace(df.filter("id < 2"))
    inject_concurrent_write(
        monkeypatch, slow, lambda: fast.replace_partitions(df.filter("id = 2"))
    )
    slow.replace_partitions(df.filter("id = 3"))
    assert ids(slow.read()) == [2, 3]


@pytest.mark.parametrize("column", ["string(id) AS id", "id AS other"])
def test_replace_partitions_rejects_schema_mismatch(spark, tmp_path, column):
    store = RegencyStore(spark, tmp_path)
    store.replace(spark.range(2).selectExpr("id", "'1' AS kdkab"))
    with pytest.raises(ValueError, match="needs id as bigint"):
        store.replace_partitions(spark.range(1).selectExpr(column, "'1' AS kdkab"))
    assert ids(store.read()) == [0, 1]


def test_refresh_view_picks_up_external_writes(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "following_view")
    table.replace(spark.range(1))
    VersionedTable(spark, tmp_path).replace(spark.range(3))
    assert ids(spark.table("following_view")) == [0]
    table.refresh_view()
    assert ids(spark.table("following_view")) == [0, 1, 2]


def test_concurrent_attempts_use_separate_directories_and_publish_in_order(
    spark, tmp_path
):
    def run_stages(attempt):
        for stage in STAGE_OUTPUTS:
            attempt.run(stage, id(attempt), lambda path: 0)
        return attempt

    slow = Attempt(spark, tmp_path)
    fast = Attempt(spark, tmp_path)
    run_stages(fast).publish()
    with pytest.raises(ConcurrentWrite, match="attempt 2 was published"):
        run_stages(slow).publish()
    assert published_stages(spark, tmp_path)["flag"].attempt == 2
    assert "/attempt-3/" in run_stages(Attempt(spark, tmp_path)).publish()["flag"].path
