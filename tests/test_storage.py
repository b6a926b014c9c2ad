"""Table replacement never moves or deletes files, and a failed replacement changes nothing."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pinproof.sinks.regency_store import RegencyStore
from pinproof.storage.bucketed import BucketedTable
from pinproof.storage.partitioned import HashedTable
from pinproof.storage.scratch import release, store
from pinproof.storage.tables import VersionedTable, read_table

TABLE_FACTORIES = {
    "plain": VersionedTable,
    "bucketed": lambda spark, folder, name: BucketedTable(spark, folder, "id", 2, name),
    "hashed": lambda spark, folder, name: HashedTable(spark, folder, "id", 10, name),
}


def ids(df):
    return sorted(row.id for row in df.collect())


def data_file_mtimes(folder) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*.parquet")
    }


def build_failing_df(spark):
    return spark.range(1).selectExpr("bigint(raise_error('made-up fault')) AS id")


@pytest.mark.parametrize("kind", TABLE_FACTORIES)
def test_table_version_lifecycle(spark, tmp_path, kind):
    folder = tmp_path / "it's 100% a $table"
    view = f"versions_{kind}"
    table = TABLE_FACTORIES[kind](spark, folder, view)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    v1_dfs = (table.read(), spark.table(view))
    v1_mtimes = data_file_mtimes(folder)

    v2 = table.replace(table.read().filter("id > 0").selectExpr("id + 10 AS id"))
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(build_failing_df(spark))
    assert (v2.rows, table.versions()) == (2, 2)
    assert (
        ids(v2.table)
        == ids(spark.table(view))
        == ids(read_table(spark, folder))
        == [11, 12]
    )
    assert all(ids(df) == [0, 1, 2] for df in (*v1_dfs, table.read(1)))
    assert v1_mtimes.items() < data_file_mtimes(folder).items()

    table.replace(spark.range(0))
    assert ids(spark.table(view)) == ids(table.read()) == []
    table.restore(1)
    assert ids(spark.table(view)) == [0, 1, 2]

    # Simulate a new session, which starts with an empty catalog.
    spark.sql(f"DROP VIEW {view}")
    for row in spark.sql("SHOW TABLES LIKE 'pinproof_*'").collect():
        if tmp_path.name in spark.sql(f"SHOW CREATE TABLE {row.tableName}").first()[0]:
            spark.sql(f"DROP TABLE {row.tableName}")
    TABLE_FACTORIES[kind](spark, folder, view)
    assert ids(spark.table(view)) == [0, 1, 2]


def test_replace_is_atomic_for_concurrent_view_readers(spark, tmp_path):
    def build_version_df(version):
        return spark.range(0, 500, numPartitions=4).withColumn(
            "edition", F.lit(version)
        )

    table = VersionedTable(spark, tmp_path, "busy_view")
    observed = set()
    table.replace(build_version_df(0))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: [table.replace(build_version_df(n)) for n in range(1, 6)]
        )
        while not future.done():
            summary_df = spark.sql(
                "SELECT count(*), max(edition) - min(edition) FROM busy_view"
            )
            observed.add(tuple(summary_df.first()))
    assert len(future.result()) == 5 and observed == {(500, 0)}


def test_replace_allows_schema_change(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "changing_view")
    table.replace(spark.range(1))
    table.replace(spark.range(1).selectExpr("'a' AS `odd name`", "array(id) AS ids"))
    assert spark.table("changing_view").first().asDict() == {
        "odd name": "a",
        "ids": [0],
    }


def test_replacing_regency_partition_retains_previous_version(spark, tmp_path):
    df = spark.range(4).selectExpr("id", "string(id % 2) AS kdkab")
    regency_store = RegencyStore(spark, tmp_path)
    regency_store.replace(df.filter("id < 3"))
    regency_store.replace_partitions(df.filter("id = 3"))
    assert (ids(regency_store.read()), ids(regency_store.read(1))) == (
        [0, 2, 3],
        [0, 1, 2],
    )


def test_unused_folders_are_not_referenced_by_retained_versions(spark, tmp_path):
    df = spark.range(6).selectExpr("id", "string(id % 2) AS kdkab")
    regency_store = RegencyStore(spark, tmp_path / "all")
    regency_store.replace(df.filter("id < 2"))
    for predicate in ("id = 3", "id = 5"):
        regency_store.replace_partitions(df.filter(predicate))
    # Simulate the folder of an in-progress write.
    (tmp_path / "all" / "v4-0123abcd").mkdir()
    assert regency_store.unused_folders(keep=2) == []
    [unused] = (Path(folder).name for folder in regency_store.unused_folders(keep=1))
    assert unused.startswith("v2-")

    shutil.copytree(
        tmp_path / "all", tmp_path / "pruned", ignore=shutil.ignore_patterns(unused)
    )
    pruned_store = RegencyStore(spark, tmp_path / "pruned")
    assert [pruned_store.is_intact(version) for version in (1, 2, 3)] == [
        True,
        False,
        True,
    ]
    with pytest.raises(FileNotFoundError, match="version 2"):
        pruned_store.restore(2)
    assert ids(pruned_store.read()) == [0, 5]


@pytest.mark.parametrize("kind", TABLE_FACTORIES)
def test_unused_folders_excludes_restored_version(spark, tmp_path, kind):
    table = TABLE_FACTORIES[kind](spark, tmp_path, None)
    for row_count in (1, 2):
        table.replace(spark.range(row_count))
    table.restore(1)
    assert [Path(folder).name[:3] for folder in table.unused_folders(keep=1)] == ["v2-"]


def test_rows_rewritten_by_update_do_not_scale_with_table_size(spark, tmp_path):
    for row_count in (2_000, 20_000):
        table = HashedTable(
            spark, tmp_path / str(row_count), "id", partition_bytes=4_000
        )
        table.replace(spark.range(row_count))
        rewritten_df, untouched_df = table.update(
            spark.range(7, 8), lambda df: df.filter("id != 7")
        )
        assert (
            len(table.locations()) == row_count // 500
            and 400 < rewritten_df.count() < 600
        )
        assert (
            rewritten_df.count() + untouched_df.count()
            == table.read().count()
            == row_count - 1
        )


def test_partitions_scale_with_table_size_and_may_be_empty(spark, tmp_path):
    table = HashedTable(spark, tmp_path, "id", partition_bytes=800)
    new_df = spark.range(50, 1000)
    table.replace(spark.range(50))
    table.update(new_df, lambda df: df.union(new_df))
    assert len(table.locations()) == 10 and ids(table.read()) == list(range(1000))
    _, untouched_df = table.update(spark.range(1), lambda df: df.filter("false"))
    assert 0 not in ids(untouched_df) == ids(table.read())
    assert ids(table.matching(spark.range(0))) == []


def test_only_scratch_tables_are_released(spark, tmp_path):
    scratch_df = store(spark.range(3)).table
    permanent_df = store(spark.range(3), tmp_path / "kept").table
    part_files = [
        Path(path.removeprefix("file://")) for path in scratch_df.inputFiles()
    ]
    release(scratch_df, permanent_df, spark.range(3))
    assert (
        part_files
        and not any(map(Path.exists, part_files))
        and ids(permanent_df) == [0, 1, 2]
    )
    with pytest.raises(Exception, match="already exists"):
        store(spark.range(1), tmp_path / "kept")
