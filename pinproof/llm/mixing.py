"""Mix data sources to target weights using a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of words. Each slot is assigned a source by
looking up the next point of a golden-ratio sequence in the cumulative weights, so any contiguous
range of slots is close to the target proportions. Each source's documents are shuffled,
concatenated and split into fixed-size blocks, and its k-th slot is joined to its k-th block.

Planning shuffles only ids and sizes, and no stage processes an entire source in a single task.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinproof.llm.tables import (
    broadcast_if_small,
    document_key,
    shuffle_partitions,
    unpacked,
    with_documents,
    with_offsets,
)
from pinproof.operators.ordering import with_sequence
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import store

_GOLDEN_RATIO_CONJUGATE = (math.sqrt(5) - 1) / 2
_MAX_STRIDE_CANDIDATES = 200
_POINTS_PER_CELL = 256
_KEY_COLUMNS = ("source", "text")

WeightFunction = Callable[[DataFrame], DataFrame]


class Mix(NamedTuple):
    """A data mixing plan.

    ``documents`` holds each input row's ``row_no``, ``key``, ``size``, ``source``, ``source_size``
    and ``target``. Each ``schedule`` row assigns ``words`` words of a document, starting at
    ``first_word``, to offset ``at`` of a ``slot``, and records the source's ``epoch``.
    """

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words ``taken`` from each input row, summed across epochs."""
        words_taken = self.schedule.groupBy("row_no").agg(F.sum("words").alias("taken"))
        return self.documents.join(words_taken, "row_no", "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def corpus(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` rows once per use, adding ``epoch``, ``slot``, ``at`` and ``taken``.

        Sorting by ``slot`` and ``at`` orders the rows by start position in the mix. The text of
        each source's last document is truncated where the source reaches its target.
        """
        occurrences = self.schedule.groupBy("row_no", "epoch").agg(
            F.min("slot").alias("slot"),
            F.min_by("at", "slot").alias("at"),
            F.sum("words").alias("taken"),
        )
        keyed = occurrences.join(
            self.documents.select("row_no", "key", "size"), "row_no"
        )
        prefix_regex = F.format_string(r"^(?:\s*+\S++){%d}+", "taken")
        text = F.when(
            F.col("taken") < F.col("size"), F.regexp_substr("row.text", prefix_regex)
        )
        joined = with_documents(keyed, docs, document_key(*_KEY_COLUMNS))
        truncated_row = F.col("row").withField(
            "text", text.otherwise(F.col("row.text"))
        )
        return unpacked(
            joined.withColumn("row", truncated_row), "epoch", "slot", "at", "taken"
        )


def make_cyclic_weight_fn(cycle: Sequence[float]) -> WeightFunction:
    """Build a function that assigns weights round-robin to sources sorted by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.selectExpr("*", "source IS NULL AS unnamed")
        rank = F.when(F.col("unnamed"), sources.count()).otherwise(F.col("place"))
        weight = F.lit(list(map(float, cycle)))[((rank - 1) % len(cycle)).cast("int")]
        return with_sequence(flagged, ["unnamed"], ["source"]).withColumn(
            "weight", weight
        )

    return assign_weights


def make_lookup_weight_fn(weights: DataFrame) -> WeightFunction:
    """Build a function that looks up ``weight`` by ``source``. Unmatched sources are not used."""
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return lambda sources: join_lookup(sources, source_weights, ["source"])


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the corpus word count, allocated by ``source`` weight.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed among the
    others. A source contributes its target rounded to whole words, so its last block may be
    partial. Empty input produces an empty mix.

    Null is treated as a separate source. Null and empty texts have size 0 and are never used; long
    texts span multiple blocks. Duplicate rows and rows with null ids all count. The plan depends
    on ``seed`` but not on the partitioning. Other input columns are ignored.
    """
    sizes = store(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            document_key(*_KEY_COLUMNS).alias("key"),
            F.col("source").cast("string").alias("source"),
            word_count(F.col("text")).alias("size"),
        )
    ).table
    totals = store(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ).table
    weighted = weight_fn(totals).selectExpr(
        "source", "source_size", "greatest(weight, 0D) AS weight"
    )
    targets = store(_with_targets(store(weighted).table, budget, max_epochs))
    documents = join_lookup(sizes, broadcast_if_small(targets), ["source"])
    chunks = _shuffle_and_split_documents(documents, block_words, seed)
    slots = _rank_slots(targets.table, block_words)
    schedule = join_lookup(chunks, slots, ["source", "block"], "inner")
    return Mix(documents.drop("quota"), schedule.drop("block"))


def find_golden_stride(num_slots: int) -> int:
    """Find a stride coprime to ``num_slots``, near ``num_slots`` divided by the golden ratio.

    A coprime stride visits each of the ``num_slots`` lattice points once, so every source gets its
    exact block count. Smaller continued-fraction terms give more evenly distributed points.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * _GOLDEN_RATIO_CONJUGATE)
    candidates = range(
        max(ideal - _MAX_STRIDE_CANDIDATES, 1), ideal + _MAX_STRIDE_CANDIDATES
    )
    coprimes = (stride for stride in candidates if math.gcd(stride, num_slots) == 1)
    return min(
        coprimes,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add targets by water-filling: raise words per unit weight until no new source is capped."""
    limit = max_epochs * F.col("source_size")
    level, prev_capped = 0.0, -1
    while True:
        is_capped = level * F.col("weight") > limit
        stats = sources.agg(
            F.count_if(is_capped).alias("full"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_capped, limit).otherwise(0)).alias("given"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if stats.full <= prev_capped or not stats.open_weight:
            break
        level = (budget * stats.words - stats.given) / stats.open_weight
        prev_capped = stats.full
    target = F.least(level * F.col("weight"), limit.cast("double"))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.round(target).cast("long").alias("quota"),
    )


def _rank_slots(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a ``source`` and a ``block``, its zero-based rank within that source."""
    spark = targets.sparkSession
    block_counts = targets.filter("quota > 0").selectExpr(
        "source", f"(quota + {block_words - 1}) DIV {block_words} AS blocks"
    )
    num_slots = block_counts.agg(F.sum("blocks")).first()[0] or 0
    stride = f"CAST({find_golden_stride(num_slots)} AS DECIMAL(17))"
    points = spark.range(num_slots, numPartitions=shuffle_partitions(spark)).selectExpr(
        "id AS slot", f"bigint(id * {stride} % {max(num_slots, 1)}) AS point"
    )
    cells = f"sequence(offset DIV {_POINTS_PER_CELL}, (offset + blocks - 1) DIV {_POINTS_PER_CELL})"
    ranges = with_offsets(
        block_counts, [], F.xxhash64("source"), "blocks", ["source"]
    ).selectExpr("*", f"explode({cells}) AS cell")
    join_condition = f"point DIV {_POINTS_PER_CELL} = cell AND point >= offset AND point < offset + blocks"
    assigned = store(
        points.join(ranges, F.expr(join_condition)).select("slot", "source")
    ).table
    return with_sequence(assigned, ["source"], ["slot"]).selectExpr(
        "slot", "source", "place - 1 AS block"
    )


def _shuffle_and_split_documents(
    documents: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle documents within each source and epoch, then split them at block boundaries."""
    doc_epochs = documents.filter("size > 0 AND quota > 0").selectExpr(
        "*", "explode(sequence(0L, (quota - 1) DIV source_size)) AS epoch"
    )
    sort_key = F.xxhash64(F.lit(seed), "epoch", "key")
    blocks = f"sequence(begin DIV {block_words}, (stop - 1) DIV {block_words})"
    return (
        with_offsets(
            doc_epochs, ["source", "epoch"], sort_key, "size", ["key", "row_no"]
        )
        .selectExpr("*", "epoch * source_size + offset AS begin")
        .filter("begin < quota")
        .selectExpr("*", "least(begin + size, quota) AS stop")
        .selectExpr("*", f"explode({blocks}) AS block")
        .selectExpr("*", f"greatest(begin, block * {block_words}) AS cut")
        .selectExpr(
            "row_no",
            "key.doc_id",
            "source",
            "epoch",
            "block",
            f"cut - block * {block_words} AS at",
            "cut - begin AS first_word",
            f"least(stop, (block + 1) * {block_words}) - cut AS words",
        )
    )
