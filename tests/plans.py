"""Helpers for inspecting executed Spark plans and their metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def executed_nodes(df: DataFrame, prefix: str) -> list:
    """Run a query and return the operators in its final plan whose names start with ``prefix``."""
    df.collect()
    nodes = _descendants(df._jdf.queryExecution().executedPlan())
    return [node for node in nodes if node.nodeName().startswith(prefix)]


def scan_metric(df: DataFrame, metric: str) -> int:
    """Sum a metric, such as numOutputRows or numFiles, over a query's Parquet scans."""
    scans = executed_nodes(df, "Scan parquet")
    return sum(scan.metrics().apply(metric).value() for scan in scans)


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Count the rows written by shuffle exchanges whose output includes ``column``."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in executed_nodes(df, "Exchange")
        if f"{column}#" in node.output().toString()
    )


def _descendants(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(n) for n in range(node.children().size())]
    for child in children:
        yield from _descendants(child)
