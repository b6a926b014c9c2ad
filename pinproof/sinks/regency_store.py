"""A Parquet table partitioned by regency code.

Spark infers the partition ``kdkab=04`` as the number 4 and cannot distinguish '' from null, so the
code stays a data column and the table is partitioned by a value derived from it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinproof.storage.partitioned import PartitionedTable


class RegencyStore(PartitionedTable):
    """Use ``replace`` to overwrite all regencies, or ``replace_partitions`` for a subset."""

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        super().__init__(spark, folder, _partition_value(F.col("kdkab")), name)

    def read_regency(self, kdkab: str | None) -> DataFrame:
        """Read one regency's rows, scanning only its partition."""
        return self.read_partitions(_partition_value(F.lit(kdkab).cast("string")))


def _partition_value(code: Column) -> Column:
    return (
        F.when(code.isNull(), "none")
        .when(code.rlike(r"\A[0-9]{1,16}\z"), F.concat(F.lit("code-"), code))
        .otherwise(F.concat(F.lit("text-"), F.sha2(code, 256)))
    )
