"""Token alignment between two tokenizers, for cross-tokenizer model distillation.

Byte offsets where both tokenizers end a token split a text into *groups*. A *link* is the pair of
tokens that ends a group. An inverted index over all links in the corpus gives the frequency of each
token id pair, and therefore the best token in A to substitute for a token in B.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pinproof.llm.pair_bitmaps import (
    PairIndex,
    build_index_entries,
    encode_pairs,
    store_index,
)
from pinproof.llm.token_arrays import Tokens, prepend_space, split_batch, concat_parts
from pinproof.llm.tokenizing import Encoder

_BYTES_PER_BATCH = 1 << 20
_SEPARATORS = (",", "|", ";", "")
_WITHIN_SIDE, _BETWEEN_SIDES, _BETWEEN_GROUPS, _AT_END = range(len(_SEPARATORS))
_ALIGNMENT_SCHEMA = "n_a BIGINT, n_b BIGINT, n_groups BIGINT, groups STRING"


def align_corpus(
    docs: DataFrame,
    encoder_a: Encoder,
    encoder_b: Encoder,
    summarise: Callable[[Column], Column] = lambda groups: groups,
) -> PairIndex:
    """Tokenize each full text, prefixed with a space, with both encoders and align the tokens.

    Returns the index of all links. Its ``document_scores`` also include ``doc_id``, the token
    counts ``n_a`` and ``n_b``, ``n_groups``, and ``groups``, the token ids serialized as
    ``a1,a2|b1;a3|b2,b3``. That string is several times longer than the text, so only the result of
    applying ``summarise`` to it is stored.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its
    bytes. Each input row produces one output row, including duplicates and rows with a null id.
    Empty input produces empty output, and other columns are dropped. Task memory scales with the
    longest text in the task. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    aligner = _Aligner(encoder_a, encoder_b)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(
                batch, pc.binary_length(batch["text"]), _BYTES_PER_BATCH
            ):
                columns = {"doc_id": chunk["doc_id"], **aligner.align(chunk["text"])}
                links = columns.pop("links")
                row = pa.record_batch(columns).to_struct_array()
                yield pa.record_batch({"row": row, "links": links})

    texts_df = docs.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    row_schema = StructType(
        [texts_df.schema["doc_id"], *StructType.fromDDL(_ALIGNMENT_SCHEMA)]
    )
    summary_row = F.col("row").withField("groups", summarise(F.col("row.groups")))
    return store_index(
        build_index_entries(texts_df, row_schema, align_batches).withColumn(
            "row", summary_row
        )
    )


class _Aligner:
    def __init__(self, *encoders: Encoder):
        self._encoders = encoders
        self._widths = [
            pc.binary_length(encoder.spellings).to_numpy() for encoder in encoders
        ]
        token_ids = range(max(map(len, self._widths)))
        serialized = [
            f"{token_id}{separator}"
            for token_id in token_ids
            for separator in _SEPARATORS
        ]
        self._written = pa.array(serialized, pa.large_string())

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        a, b = self._faithful_tokens(texts)
        ends_a = self._widths[0][a.ids].cumsum()
        ends_b = self._widths[1][b.ids].cumsum()
        end_counts = np.zeros(ends_a.max(initial=0) + 1, dtype=np.uint8)
        end_counts[ends_a] = 1
        end_counts[ends_b] += 1
        last_a, last_b = (
            np.flatnonzero(end_counts[ends] == 2) for ends in (ends_a, ends_b)
        )
        group_offsets = np.searchsorted(last_a, a.bounds)
        links = encode_pairs(a.ids[last_a], b.ids[last_b])
        return {
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            "n_groups": np.diff(group_offsets),
            "groups": self._as_text(a, b, last_a, last_b),
            "links": pa.ListArray.from_arrays(group_offsets.astype(np.int32), links),
        }

    def _faithful_tokens(self, texts: pa.Array) -> list[Tokens]:
        prefixed, encodings = prepend_space(texts), []
        is_lossless = np.ones(len(texts), dtype=bool)
        for encoder in self._encoders:
            encodings.append(encoder.encode(texts if encoder.adds_space else prefixed))
            is_lossless &= pc.equal(encoder.spell(encodings[-1]), prefixed).to_numpy(
                zero_copy_only=False
            )
        return (
            encodings
            if is_lossless.all()
            else [tokens.only(is_lossless) for tokens in encodings]
        )

    def _as_text(
        self, a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray
    ) -> pa.Array:
        """Serialize the ids of A and B, interleaved by group, each followed by its separator."""
        entries_a, entries_b = (
            tokens.ids * len(_SEPARATORS) + _WITHIN_SIDE for tokens in (a, b)
        )
        entries_a[last_a] += _BETWEEN_SIDES
        entries_b[last_b] += _BETWEEN_GROUPS
        entries_b[b.bounds[1:][np.diff(b.bounds) > 0] - 1] += _AT_END - _BETWEEN_GROUPS
        group_sizes = np.diff(np.stack([last_a, last_b], axis=1), axis=0, prepend=-1)
        is_from_a = np.repeat(
            np.tile([True, False], len(group_sizes)), group_sizes.ravel()
        )
        entries = np.empty(len(is_from_a), dtype=entries_a.dtype)
        entries[is_from_a], entries[~is_from_a] = entries_a, entries_b
        return concat_parts(self._written.take(entries), a.bounds + b.bounds).cast(
            pa.string()
        )
