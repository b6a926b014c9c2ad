"""Language identification with a byte-level convolutional network.

Spark draws a bounded sample of windows from labelled texts, and the network trained on them is sent
to every task. Each task splits its texts, without truncation, into fixed-length windows, classifies
them in batches and averages the predictions. Inference takes one pass and no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinproof.functions.sql import let_sql
from pinproof.llm import byte_network
from pinproof.llm.byte_network import WINDOW_BYTES, ByteNetwork
from pinproof.llm.tables import sample_per_label
from pinproof.storage.scratch import store

UNDETERMINED = "und"
_WINDOWS_PER_BATCH = 25


class LanguageModel(NamedTuple):
    """The language labels and a network with one output class per language."""

    languages: list[str]
    network: ByteNetwork | None


def fit_language_model(
    labelled: DataFrame,
    sample_rows: int = 8_000,
    sample_windows: int = 32_000,
    filters_per_width: int = 16,
) -> LanguageModel:
    """Train a classifier for every ``lang`` that has a ``text`` containing a letter.

    Training samples at most ``sample_rows`` distinct texts and ``sample_windows`` of their windows.
    Both limits are totals split equally across languages, and ``sample_windows`` also sets the
    number of training steps. Texts and windows are deduplicated, and empty input yields a model
    with no languages. Many languages need larger samples and more filters, which increase the
    runtime proportionally.
    """
    text = F.col("text")
    valid = (
        labelled.selectExpr("string(lang) AS label", "text")
        .dropna()
        .filter(_has_letter(text))
    )
    sampled = sample_per_label(valid, "text", sample_rows)
    texts = store(
        sampled.select("label", _to_lowercase_bytes(text).alias("text"))
    ).table
    windows_expr = f"""transform(sequence(1, length(whole), {WINDOW_BYTES}),
                        start -> substring(whole, start, {WINDOW_BYTES}))"""
    windows = texts.selectExpr(
        "label", f"explode({let_sql('whole', 'text', windows_expr)}) AS bytes"
    )
    examples: dict[str, list[bytes]] = {}
    for label, window in sorted(
        sample_per_label(windows, "bytes", sample_windows).collect()
    ):
        examples.setdefault(label, []).append(window.ljust(WINDOW_BYTES, b"\0"))
    if not examples:
        return LanguageModel([], None)
    matrices = [
        np.frombuffer(b"".join(label_windows), np.uint8).reshape(-1, WINDOW_BYTES)
        for label_windows in examples.values()
    ]
    steps = -(-sample_windows // _WINDOWS_PER_BATCH)
    return LanguageModel(
        list(examples), byte_network.train(matrices, filters_per_width, steps)
    )


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the most likely ``lang`` and its mean probability as ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has
    no languages. Ties are broken by language name in ascending order.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined

    @F.arrow_udf("lang STRING, score DOUBLE")
    def classify(texts: pa.Array) -> pa.Array:
        probabilities = np.concatenate(
            list(_predict_mean_probabilities(texts, model.network))
        )
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        predicted_idx = np.where(
            is_valid, probabilities.argmax(axis=1), len(model.languages)
        )
        labels = pa.array([*model.languages, UNDETERMINED]).take(predicted_idx)
        scores = pa.array(is_valid * probabilities.max(axis=1))
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])

    return classify(F.when(_has_letter(text), _to_lowercase_bytes(text)))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _to_lowercase_bytes(text: Column) -> Column:
    return F.lower(text).cast("binary")


def _predict_mean_probabilities(
    texts: pa.Array, network: ByteNetwork, batch_size: int = 128
) -> Iterator[np.ndarray]:
    """Yield batches of per-text probabilities, weighting each window by its non-zero byte count."""
    for start in range(0, len(texts), batch_size):
        text_windows = [
            byte_network.split_into_windows(text.as_py() or b"")
            for text in texts.slice(start, batch_size)
        ]
        windows = np.concatenate(text_windows)
        weighted = network.chances(windows) * np.count_nonzero(
            windows, axis=1, keepdims=True
        )
        totals = np.add.reduceat(weighted, np.cumsum([0, *map(len, text_windows[:-1])]))
        yield totals / totals.sum(axis=1, keepdims=True)
