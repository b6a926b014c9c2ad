"""Cluster Parquet files for data skipping."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Clustering:
    """Range clustering on the ``order`` columns, with Bloom filters on the ``scattered`` columns.

    Each row group covers a narrow range of the leading columns, so its min/max statistics let most
    filters on them skip it. A scattered column spans nearly its full range in every row group, so
    equality predicates on it are checked against the row group's dictionary or, if the cardinality
    is too high for dictionary encoding, against its Bloom filter.
    """

    order: Sequence[str]
    scattered: Sequence[str] = ()
    row_group_bytes: int = 16 << 20

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Range-partition and sort ``rows`` in one shuffle, after sampling to balance the ranges."""
        # The salt lets range boundaries split a skewed value, and even duplicates of one row.
        salt = F.struct(F.xxhash64(F.struct("*")), F.spark_partition_id())
        repartitioned = rows.withColumn("_apart", salt).repartitionByRange(
            *self.order, "_apart"
        )
        return repartitioned.drop("_apart").sortWithinPartitions(
            *self.order, *self.scattered
        )

    def writer_options(self) -> dict[str, str]:
        return {
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.bloom.filter.adaptive.enabled": "true",
            **{
                f"parquet.bloom.filter.enabled#{name}": "true"
                for name in self.scattered
            },
        }
