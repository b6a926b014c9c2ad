"""Detect and remove benchmark contamination in training documents.

Documents and benchmark items are tokenised into words: runs of digits, ASCII letters and non-ASCII
characters, with A-Z lower-cased. The hashes of all benchmark word windows are broadcast. Each task
computes the same rolling hash over its documents and verifies every hit word by word, so the corpus
is never shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pinproof.llm.spans import merge_spans, replace_spans
from pinproof.llm.tables import pack_rows, unpacked, with_offsets
from pinproof.operators.arrays import expand_ranges, run_starts
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import release, store

WINDOW_WORDS = 13
# This much benchmark text produces an index of about 70 MB.
BROADCAST_BYTES = 16_000_000

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_spans": _SPANS_TYPE,
        "spans": _SPANS_TYPE,
        "items": pa.list_(pa.string()),
    }
)


class WindowIndex:
    """Index of the distinct word windows in benchmark items, sorted by hash per window length."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window_words: int):
        self.item_ids = [item_id for item_id, _ in items]
        self.codes: dict[bytes, int] = {}
        encoded_items = (
            [
                self.codes.setdefault(word, len(self.codes) + 1)
                for word in _split_words(text)
            ]
            for _, text in items
        )
        item_codes = [np.array(codes, np.uint32) for codes in encoded_items]
        word_counts = np.array([len(codes) for codes in item_codes], np.int64)
        self.words = np.concatenate([np.empty(0, np.uint32), *item_codes])
        self.item_ends = np.cumsum(word_counts)

        window_lengths = np.minimum(word_counts, window_words)
        self.tables = {}
        for length, hashes in _iter_rolling_hashes(self.words, window_words):
            if (item_mask := window_lengths == length).any():
                ends = self.item_ends[item_mask]
                _, positions = expand_ranges(
                    ends - word_counts[item_mask], ends - length + 1
                )
                positions = positions[
                    np.argsort(hashes[positions], kind="stable")
                ].astype(np.int32)
                columns = (self.words[positions + offset] for offset in range(length))
                group_starts = np.flatnonzero(run_starts(*columns)).astype(np.int32)
                bounds = np.append(group_starts, np.int32(len(positions)))
                self.tables[length] = (
                    hashes[positions[group_starts]],
                    bounds,
                    positions,
                )

    def overlap(self, text: bytes) -> dict:
        """Return a text's word count, the spans matching benchmark windows and their item ids."""
        words = _split_words(text)
        codes = np.fromiter(
            map(self.codes.get, words, repeat(0)), np.uint32, len(words)
        )
        covered = np.zeros(len(words), bool)
        matched_ids = set()
        for length, hashes in _iter_rolling_hashes(codes, max(self.tables, default=0)):
            if length not in self.tables:
                continue
            index_hashes, bounds, positions = self.tables[length]
            left = index_hashes.searchsorted(hashes)
            hits = np.flatnonzero(index_hashes.take(left, mode="clip") == hashes)
            if not len(hits):
                continue
            hit_idx, window_idx = expand_ranges(
                left[hits], index_hashes.searchsorted(hashes[hits], "right")
            )
            doc_positions = hits[hit_idx, None] + np.arange(length)
            benchmark_positions = positions[bounds[window_idx], None] + np.arange(
                length
            )
            verified = (codes[doc_positions] == self.words[benchmark_positions]).all(
                axis=1
            )
            covered[doc_positions[verified]] = True
            matched_windows = np.unique(window_idx[verified])
            _, occurrences = expand_ranges(
                bounds[matched_windows], bounds[matched_windows + 1]
            )
            item_indices = np.unique(
                self.item_ends.searchsorted(positions[occurrences], "right")
            )
            matched_ids.update(self.item_ids[item_idx] for item_idx in item_indices)
        word_spans, spans = (
            _find_covered_spans(text, covered) if matched_ids else ([], [])
        )
        return {
            "n_words": len(words),
            "word_spans": word_spans,
            "spans": spans,
            "items": sorted(matched_ids - {None}),
        }


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add each document's overlap with the ``benchmark`` items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    The added columns are ``n_words``; ``n_hit``, the number of words covered by a matching window;
    ``spans``, the matched passages as code point offsets; and ``items``, the matched item ids as
    sorted strings.

    Null and empty texts have no words, and long texts are not truncated. Each row is evaluated
    independently of its id. Duplicate items count once; an item with a null id is matched but not
    listed. A benchmark larger than ``broadcast_bytes`` is broadcast in chunks, with one scan per
    chunk, and only the hits are materialised. Empty ``docs`` yields no rows, and an empty benchmark
    yields no hits.
    """
    text = F.col("text")
    indexes = _build_window_indexes(benchmark, window_words, broadcast_bytes)
    digest = F.sha2(text, 256).alias("digest")
    annotated = pack_rows(docs, found=_scan(text, next(indexes)), digest=digest)
    hits = None
    for index in indexes:
        scanned = docs.select(digest, _scan(text, index).alias("found"))
        new_hits = scanned.filter("size(found.spans) > 0").distinct()
        previous_hits = hits
        if previous_hits is not None:
            joined = new_hits.join(
                previous_hits.toDF("digest", "more"), "digest", "full"
            )
            new_hits = joined.select(
                "digest", _merge_overlaps(F.col("found"), F.col("more")).alias("found")
            )
        hits = store(new_hits).table
        if previous_hits is not None:
            release(previous_hits)
    if hits is not None:
        annotated = join_lookup(annotated, hits.toDF("digest", "more"), ["digest"])
        annotated = annotated.withColumn(
            "found", _merge_overlaps(F.col("found"), F.col("more"))
        )
    hit_count = F.aggregate(
        "found.word_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    flattened = annotated.select("row", "found.*", hit_count.alias("n_hit"))
    return unpacked(flattened, "n_words", "n_hit", "spans", "items")


def is_contaminated(percent: int = 5) -> Column:
    """Return whether a ``with_overlap`` row has hits on at least ``percent``% of its words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, percent: int = 5
) -> DataFrame:
    """Filter out contaminated rows and return the rest unchanged."""
    annotated = with_overlap(pack_rows(docs, text=F.col("text")), benchmark)
    return unpacked(annotated.filter(~is_contaminated(percent)))


def remove_contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Replace each benchmark passage in ``text`` with a newline, keeping all rows."""
    annotated = with_overlap(pack_rows(docs, text=F.col("text")), benchmark)
    cleaned_text = replace_spans(
        F.col("text"), F.col("spans"), lambda span: F.lit("\n")
    )
    return unpacked(
        annotated.withColumn("row", F.col("row").withField("text", cleaned_text))
    )


def _build_window_indexes(
    benchmark: DataFrame, window_words: int, max_bytes: int
) -> Iterator[WindowIndex]:
    """Yield at least one index, each covering at most ``max_bytes`` of items plus one more item."""
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "binary(text) AS text")
        .filter("length(text) > 0")
        .distinct()
        .selectExpr("*", "length(text) + coalesce(octet_length(item_id), 0) AS size")
    )
    item_offsets = with_offsets(
        items, [], F.xxhash64("item_id", "text"), "size", ["item_id", "text"]
    )
    parts = store(
        item_offsets.selectExpr("item_id", "text", f"offset DIV {max_bytes} AS part")
    ).table
    for part in range((parts.agg(F.max("part")).first()[0] or 0) + 1):
        rows = parts.filter(F.col("part") == part).collect()
        yield WindowIndex(
            [(row.item_id, bytes(row.text)) for row in rows], window_words
        )


def _scan(text: Column, index: WindowIndex) -> Column:
    """Compute the overlap of ``text`` with ``index`` in an Arrow UDF.

    Spark broadcasts the UDF closure, which holds the index, once to each executor.
    """

    @F.arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def benchmark_overlap(texts: pa.Array) -> pa.Array:
        return pa.array(
            [index.overlap(text.as_py() or b"") for text in texts], _OVERLAP_TYPE
        )

    # Mark the UDF nondeterministic to block filter pushdown, which would scan every text twice.
    return benchmark_overlap.asNondeterministic()(text.cast("binary"))


def _merge_overlaps(found: Column, other: Column) -> Column:
    """Merge one text's overlaps with two benchmark chunks. Either overlap may be null."""
    merged = F.struct(
        found["n_words"].alias("n_words"),
        merge_spans(F.concat(found["word_spans"], other["word_spans"])).alias(
            "word_spans"
        ),
        merge_spans(F.concat(found["spans"], other["spans"])).alias("spans"),
        F.sort_array(F.array_union(found["items"], other["items"])).alias("items"),
    )
    return F.when(found.isNull(), other).when(other.isNull(), found).otherwise(merged)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _iter_rolling_hashes(
    codes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length up to ``max_length`` with the window hash at every position."""
    hashes = codes_u64 = codes.astype(np.uint64)
    for length in range(1, min(max_length, len(codes)) + 1):
        yield length, hashes
        hashes = hashes[:-1] * _MULTIPLIER + codes_u64[length:]


def _find_covered_spans(
    text: bytes, covered: np.ndarray
) -> tuple[list[tuple], list[tuple]]:
    """Return the spans of consecutive covered words, as word offsets and as code point offsets."""
    boundaries = np.flatnonzero(np.diff(covered, prepend=False, append=False)).tolist()
    word_spans = list(zip(boundaries[::2], boundaries[1::2]))
    offsets = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
    return word_spans, [
        (offsets[start][0], offsets[end - 1][1]) for start, end in word_spans
    ]
