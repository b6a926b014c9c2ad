"""Intermediate results, materialized in the cluster's shared folder to survive executor loss."""

import atexit
import re
import tempfile
from collections.abc import Mapping
from contextlib import AbstractContextManager, ExitStack
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pinproof.session import BALANCED_JOIN_SETTINGS, session_defaults
from pinproof.storage import files

_cleanup_stack = ExitStack()
atexit.register(_cleanup_stack.close)
_cleanup_stacks_by_df: WeakKeyDictionary[DataFrame, ExitStack] = WeakKeyDictionary()


class MaterializedTable(NamedTuple):
    """A table that has been written and read back, with its row count."""

    table: DataFrame
    rows: int


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="pinproof-", ignore_cleanup_errors=True
        )
        folder = _cleanup_stack.enter_context(temp_dir)
    if checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return files.qualify_path(spark, folder)


def temp_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a new shared folder that is deleted on exit."""
    return files.temporary_folder(get_shared_folder(spark), "pinproof")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is kept until the application exits, for lazily read results."""
    return _cleanup_stack.enter_context(temp_folder(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that downstream steps can reuse them without recomputation."""
    if rows.sparkSession.sparkContext.getCheckpointDir() is None:
        get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(
    rows: DataFrame, path: str | None = None, options: Mapping[str, str] | None = None
) -> MaterializedTable:
    """Materialize ``rows`` as Parquet, by default in a scratch folder, and read them back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics, which iterative jobs
    rely on. Fails if ``path`` exists; use ``VersionedTable`` for tables that are overwritten.
    """
    spark = rows.sparkSession
    cleanup = ExitStack()
    observation = Observation()
    if path:
        path = files.qualify_path(spark, path)
    else:
        path = f"{cleanup.enter_context(temp_folder(spark))}/table"
        _cleanup_stack.push(cleanup)
    with session_defaults(spark, BALANCED_JOIN_SETTINGS):
        observed_rows = rows.observe(observation, F.expr("count(*) AS rows"))
        observed_rows.write.options(**options or {}).parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _cleanup_stacks_by_df[table] = cleanup
    return MaterializedTable(table, observation.get["rows"])


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed, such as results of earlier iterations.

    Only affects tables that ``store`` returned from a scratch folder it created itself.
    """
    for table in tables:
        _cleanup_stacks_by_df.pop(table, ExitStack()).close()
