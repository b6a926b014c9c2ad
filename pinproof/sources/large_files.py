"""Split large JSON files into small documents so that no task has to parse an entire file.

A task scanning a byte range knows neither its initial nesting depth nor whether it starts inside a
string. Each range is therefore summarized twice, assuming it starts inside and outside a string.
Window functions over these small summaries resolve the actual state, which determines the comma to
split at. The last chunk keeps the file's original text around the array and the others get a
minimal envelope, so all chunks are well-formed if and only if the whole file is.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pinproof.storage import files
from pinproof.storage.scratch import checkpoint

_INITIAL_READ_BYTES = 1 << 12
# Matches a string (plus the opening '[' if it is the key of an array), or a bracket or brace.
_TOKEN_PATTERN = re.compile(
    rb'("(?:[^"\\]++|\\.)*+"?)(?:\s*+:\s*+(\[))?|([][{}])', re.DOTALL
)
_DEPTH_DELTAS = np.zeros(256, dtype=np.int8)
_DEPTH_DELTAS[list(b"[{")], _DEPTH_DELTAS[list(b"]}")] = 1, -1

# A range's net depth change, minimum depth, and first comma offset at each running minimum depth.
_DEPTH_SUMMARY_TYPE = pa.struct(
    {
        "change": pa.int64(),
        "lowest": pa.int64(),
        "commas": pa.map_(pa.int64(), pa.int64()),
    }
)
_RANGE_SUMMARY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "range_no": pa.int64(),
        "quotes": pa.int64(),
        "from_outside": _DEPTH_SUMMARY_TYPE,
        "from_inside": _DEPTH_SUMMARY_TYPE,
    }
)


class Envelope(NamedTuple):
    """Defines how to locate a file's main array and the minimal JSON to wrap its chunks in.

    ``find`` takes the first bytes of a file. It returns the offset after the array's opening
    bracket, 0 if the file has no such array, or None if it needs more input.
    """

    find: Callable[[bytes], int | None]
    opening: bytes
    closing: bytes


def _find_array(head: bytes) -> int | None:
    stripped = head.lstrip()
    if not stripped:
        return None
    return len(head) - len(stripped) + 1 if stripped.startswith(b"[") else 0


def _find_features(head: bytes) -> int | None:
    depth = 0
    for token in _TOKEN_PATTERN.finditer(head):
        key, array_open, bracket = token.groups()
        with suppress(ValueError):
            if array_open and depth == 1 and json.loads(key) == "features":
                return token.end()
        depth += int(_DEPTH_DELTAS[ord(array_open or bracket or " ")])
        if depth <= 0 or (depth == 1 and bracket == b"["):
            return 0
    return None


ARRAY = Envelope(_find_array, b"[", b"]")
FEATURE_COLLECTION = Envelope(
    _find_features, b'{"type":"FeatureCollection","features":[', b"]}"
)


def split_files(
    files_df: DataFrame,
    envelope: Envelope,
    chunk_bytes: int,
    num_partitions: int,
    by_line: bool,
) -> DataFrame:
    """Split the listed files (``path``, ``length``, ``modified_at``) into one row per chunk.

    Adds ``piece_no``, ``content`` and ``mid_lines``. A file without the envelope's array is split
    at newlines if ``by_line`` is set, and is otherwise left whole. ``mid_lines`` flags every chunk
    of such a file after the first, since it could start with '[' and be mistaken for an array.
    """

    def find_array_starts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = (
                _find_array_start(path, envelope) for path in batch["path"].to_pylist()
            )
            yield batch.append_column("array_start", pa.array(starts, pa.int64()))

    def summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            start = row["range_no"] * chunk_bytes
            with files.open_input(row["path"]) as stream:
                summary = _summarize_range(
                    stream, start, start + chunk_bytes, row["array_start"], by_line
                )
            yield pa.RecordBatch.from_pylist([row | summary], _RANGE_SUMMARY_SCHEMA)

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            [row] = chunk.to_pylist()
            is_continuation = row["piece_no"] > 0 and not row["array_start"]
            with files.open_input(row["path"]) as stream:
                content = _read_chunk(
                    stream, row["array_start"], row["cut"], row["next_cut"], envelope
                )
            yield chunk.append_column("mid_lines", [is_continuation]).append_column(
                "content", [content]
            )

    array_start_schema = files_df.selectExpr(
        "*", "0L AS array_start"
    ).schema.toNullable()
    files_df = checkpoint(
        files_df.repartition(num_partitions).mapInArrow(
            find_array_starts, array_start_schema
        )
    )
    preceding_window = """OVER (PARTITION BY path ORDER BY range_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    in_string = f"sum(quotes) {preceding_window} % 2 = 1"
    is_array_closed = f"min(depth + course.lowest) {preceding_window} < 0"
    split_offsets_df = (
        files_df.selectExpr(
            "*", f"explode(sequence(0L, length DIV {chunk_bytes})) AS range_no"
        )
        .repartition(num_partitions)
        .mapInArrow(summarize_ranges, from_arrow_schema(_RANGE_SUMMARY_SCHEMA))
        .selectExpr(
            "path", "range_no", f"IF({in_string}, from_inside, from_outside) AS course"
        )
        .selectExpr("*", f"coalesce(sum(course.change) {preceding_window}, 0) AS depth")
        .selectExpr(
            "path", f"IF({is_array_closed}, NULL, course.commas[-depth]) AS cut"
        )
        .dropna()
        .union(files_df.selectExpr("path", "-1L"))
    )
    offset_window = "OVER (PARTITION BY path ORDER BY cut)"
    chunks_df = (
        split_offsets_df.selectExpr("*", f"rank() {offset_window} - 1L AS piece_no")
        .selectExpr("*", f"lead(cut) {offset_window} AS next_cut")
        .join(files_df, "path")
        .repartition(num_partitions)
    )
    output_schema = chunks_df.selectExpr(
        "*", "false AS mid_lines", "binary('') AS content"
    ).schema
    return chunks_df.mapInArrow(read_chunks, output_schema.toNullable())


def _find_array_start(path: str, envelope: Envelope) -> int:
    with files.open_input(path) as stream:
        head = stream.read(_INITIAL_READ_BYTES)
        while (start := envelope.find(head)) is None and len(head) < stream.size():
            head += stream.read(len(head))
    return start or 0


def _skip_escapes(stream: pa.NativeFile, offset: int) -> int:
    """Return the first offset at or after ``offset`` that does not split an escape sequence."""
    offset = min(offset, stream.size())
    while offset < stream.size() and stream.read_at(1, offset - 1) == b"\\":
        offset += 1
    return offset


def _summarize_range(
    stream: pa.NativeFile, start: int, stop: int, array_start: int, by_line: bool
) -> dict:
    if not array_start:
        line_end = stream.read_at(stop - start, start).find(b"\n") if by_line else -1
        delimiters = [(0, start + line_end)] if line_end >= 0 else []
        return {
            "quotes": 0,
            "from_outside": {"change": 0, "lowest": 0, "commas": delimiters},
        }

    start, stop = (
        _skip_escapes(stream, max(bound, array_start)) for bound in (start, stop)
    )
    masked = (
        stream.read_at(stop - start, start)
        .replace(b"\\\\", b"  ")
        .replace(b'\\"', b"  ")
    )
    byte_values = np.frombuffer(masked, dtype=np.uint8)
    is_quote = byte_values == ord('"')
    after_odd_quotes = np.logical_xor.accumulate(is_quote)
    is_structural = (_DEPTH_DELTAS[byte_values] != 0) | (byte_values == ord(","))
    return {
        "quotes": np.count_nonzero(is_quote),
        "from_outside": _summarize_depth(
            byte_values, np.flatnonzero(is_structural & ~after_odd_quotes), start
        ),
        "from_inside": _summarize_depth(
            byte_values, np.flatnonzero(is_structural & after_odd_quotes), start
        ),
    }


def _summarize_depth(
    byte_values: np.ndarray, token_offsets: np.ndarray, start: int
) -> dict:
    deltas = _DEPTH_DELTAS[byte_values[token_offsets]]
    depth = deltas.cumsum(dtype=np.int64)
    running_min = np.minimum.accumulate(np.minimum(depth, 0))
    is_candidate = (deltas == 0) & (depth == running_min)
    depths, first_indices = np.unique(depth[is_candidate], return_index=True)
    commas = zip(
        depths.tolist(),
        (start + token_offsets[is_candidate][first_indices]).tolist(),
        strict=True,
    )
    return {
        "change": deltas.sum(),
        "lowest": depth.min(initial=0),
        "commas": list(commas),
    }


def _read_chunk(
    stream: pa.NativeFile,
    array_start: int,
    split_offset: int,
    next_offset: int | None,
    envelope: Envelope,
) -> bytes:
    is_first = split_offset < 0
    is_last = next_offset is None
    start = array_start if is_first else split_offset + 1
    body = stream.read_at((stream.size() if is_last else next_offset) - start, start)
    if not array_start:
        return body
    if body.lstrip()[:1] in (b"", b"]") and not (is_first and is_last):
        # The split removed a dangling comma; restore it so the file is still detected as malformed.
        body = b"," + body
    if is_last:
        return stream.read_at(array_start, 0) + body
    return envelope.opening + body + envelope.closing
