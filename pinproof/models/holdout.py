"""Deterministic train/test split of labelled records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IS_TRAINING = "subset = 'train'"
IS_HELD_OUT = "subset = 'test'"


def with_subset(records: DataFrame, is_labelled: str, test_every: int = 5) -> DataFrame:
    """Add ``subset``: 'unlabelled', 'test' for one in ``test_every`` record numbers, or 'train'."""
    subset = f"IF({is_labelled}, IF(record_no % {test_every} = 0, 'test', 'train'), 'unlabelled')"
    return records.withColumn("subset", F.expr(subset))
