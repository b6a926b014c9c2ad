"""Run corpus stages with checkpoints in a persistent directory, so interrupted runs can resume.

A stage is complete only once it has a numbered record in the commit log, so a restart reruns at
most the stage that was in progress. Each record also stores the input version, so that stages built
from different versions of the tables are never combined.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pinproof.storage import files
from pinproof.storage.scratch import MaterializedTable
from pinproof.storage.tables import VersionedTable

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class RunMismatchError(Exception):
    """The output directory contains stages built from different tables or in a different order."""


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    table_names: Sequence[str],
    output_dir: str,
) -> dict[str, MaterializedTable]:
    """Run pending stages and return all results by name, stored in ``output_dir/<name>``.

    Each result is stored as a ``VersionedTable``. ``table_names`` must list every table that the
    stages read from ``data_dir``, starting with the documents table.
    """
    input_paths = [f"{data_dir}/{name}.parquet" for name in table_names]
    output_dir = files.qualify_path(spark, output_dir)
    input_version = _version(spark, input_paths)
    commit_log = files.AppendOnlyLog(f"{output_dir}/_complete")
    docs = spark.read.parquet(input_paths[0])
    results = {}
    for stage_idx, (name, stage_fn) in enumerate(stages):
        table = VersionedTable(spark, f"{output_dir}/{name}")
        if stage_idx == len(commit_log):
            row_count = table.replace(stage_fn(spark, docs, data_dir)).rows
            commit_log.add(
                stage_idx, {"stage": name, "version": input_version, "rows": row_count}
            )
        record = commit_log[stage_idx]
        if (record["stage"], record["version"]) != (name, input_version):
            raise RunMismatchError(
                f"{output_dir} holds a run over other tables or stages"
            )
        docs = table.read()
        results[name] = MaterializedTable(docs, record["rows"])
    return results


def _version(spark: SparkSession, paths: list[str]) -> int | None:
    """Hash the paths, sizes and modification times of the tables' files without opening them."""
    listing = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return listing.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
