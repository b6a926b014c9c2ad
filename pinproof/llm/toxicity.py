"""Toxicity scoring with class-conditional Kneser-Ney language models.

Spark counts n-grams in a bounded sample of labelled documents. The resulting toxic and non-toxic
models are sent to every task, so scoring the corpus takes one pass and no shuffle. Each text's
per-word log-likelihood ratio is converted to a probability by a calibration curve fitted on
out-of-fold scores.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinproof.llm import kneser_ney
from pinproof.llm.logistic import fit_logistic
from pinproof.llm.tables import (
    broadcast_if_small,
    shuffle_partitions,
    downsample_per_label,
    top_per_label,
)
from pinproof.storage.scratch import store

THRESHOLD = 0.7
# In scripts written without spaces, each character is treated as a word.
_UNSPACED_SCRIPTS = r"\u0E00-\u0E7F\u3040-\u9FFF"
_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]+|[{_UNSPACED_SCRIPTS}]"
_HALVES, _WHOLE = (0, 1), 2
# Compress ratios beyond this many nats per word so that short texts do not dominate calibration.
_RATIO_SCALE = 0.01
_CALIBRATION_L2_PENALTY = 0.1


class ToxicityModel(NamedTuple):
    """Two word-level language models and the logistic calibration of their likelihood ratio."""

    models: kneser_ney.ClassModels
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 3000,
    words_per_class: int = 1_000_000,
) -> ToxicityModel:
    """Train a toxicity model on the documents in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Whole documents are sampled by hash, up to both per-class limits. The model has at most one
    entry per word in the sample, which bounds the data collected and broadcast.

    Null ids, null labels and texts without words are ignored. Duplicate rows count once, and an
    id with both labels is treated as toxic. If either class has no examples, as with empty input,
    nothing scores as toxic.
    """
    labelled_df = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample_df = _sample_training_docs(
        docs, store(labelled_df).table, rows_per_class, words_per_class
    )
    *fold_models, full_models = kneser_ney.fit_class_models(
        continuation_counts(sample_df), (*_HALVES, _WHOLE)
    )
    out_of_fold_scores = [
        row
        for fold in _HALVES
        for row in sample_df.filter(F.col("half") != fold)
        .select(
            _scaled_log_likelihood_ratio(F.col("words"), fold_models[fold]), "label"
        )
        .collect()
    ]
    return ToxicityModel(
        full_models,
        *_fit_calibration_curve(np.array(sorted(out_of_fold_scores)).reshape(-1, 2)),
    )


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic under equal priors; 0 if null or without words."""
    log_ratio = _scaled_log_likelihood_ratio(_hash_words(text), model.models)
    logit = model.intercept + model.slope * log_ratio
    return F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Scores depend only on ``text``."""
    return docs.filter(toxicity_score(F.col("text"), model) < threshold)


def _hash_words(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _scaled_log_likelihood_ratio(
    words: Column, models: kneser_ney.ClassModels
) -> Column:
    """Return the asinh-scaled log-likelihood ratio per word, or null if there are no words."""

    @F.arrow_udf("double")
    def mean_log_ratio(word_hashes: pa.Array) -> pa.Array:
        lengths = word_hashes.value_lengths().to_numpy()
        ratios = models.mean_log_ratios(word_hashes.flatten().to_numpy(), lengths)
        return pa.array(ratios, mask=lengths == 0)

    return F.asinh(mean_log_ratio(words) / _RATIO_SCALE)


def _sample_training_docs(
    docs: DataFrame, labelled_df: DataFrame, max_rows: int, max_words: int
) -> DataFrame:
    """Sample documents within per-class limits, returning ``label``, ``half`` and ``words``."""
    candidates = downsample_per_label(labelled_df, "doc_id", 2 * max_rows)
    sampled_ids = broadcast_if_small(
        store(top_per_label(candidates, "doc_id", max_rows))
    )
    tokenized_df = store(
        docs.select("doc_id", "text")
        .join(sampled_ids, "doc_id")
        .select("label", F.xxhash64("text").alias("digest"), "text")
        .repartition(shuffle_partitions(docs.sparkSession), "digest")
        .distinct()
        .select("label", "digest", _hash_words(F.col("text")).alias("words"))
    ).table
    cumulative_words = F.sum("size").over(Window.partitionBy("label").orderBy("digest"))
    within_budget = (
        tokenized_df.select("label", "digest", F.size("words").alias("size"))
        .filter(F.col("size").between(1, max_words))
        .withColumn("so_far", cumulative_words)
        .filter(F.col("so_far") <= max_words)
    )
    return tokenized_df.join(
        within_budget, ["label", "digest"], "left_semi"
    ).selectExpr("label", f"pmod(digest, {len(_HALVES)}) AS half", "words")


def continuation_counts(sample_df: DataFrame) -> DataFrame:
    """Count the distinct words preceding each bigram by class, per fold and for the full sample."""
    part_filters = {fold: f"half = {fold}" for fold in _HALVES} | {_WHOLE: "true"}
    column_filters = {
        f"{class_name}{part}": f"{predicate} AND label = {label}"
        for part, predicate in part_filters.items()
        for label, class_name in enumerate(kneser_ney.CLASSES)
    }
    stack_args = ", ".join(
        f"{part}, ordinary{part}, toxic{part}" for part in part_filters
    )
    start_token = f"{kneser_ney.START}L"
    return (
        sample_df.selectExpr("*", "posexplode(words) AS (place, word)")
        .groupBy(
            F.expr(f"coalesce(get(words, place - 2), {start_token}) AS earlier"),
            F.expr(f"coalesce(get(words, place - 1), {start_token}) AS previous"),
            "word",
        )
        .agg(
            *(
                F.expr(f"bool_or({predicate}) AS {column}")
                for column, predicate in column_filters.items()
            )
        )
        .groupBy("previous", "word")
        .agg(
            *(
                F.expr(f"int(count_if({column})) AS {column}")
                for column in column_filters
            )
        )
        .selectExpr(
            "previous", "word", f"stack(3, {stack_args}) AS (part, ordinary, toxic)"
        )
        .filter("ordinary + toxic > 0")
    )


def _fit_calibration_curve(out_of_fold_scores: np.ndarray) -> tuple[float, float]:
    """Fit a logistic intercept and slope to (log ratio, label) rows with balanced class weights."""
    log_ratios = out_of_fold_scores[:, 0]
    labels = out_of_fold_scores[:, 1].astype(int)
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return 0.0, 0.0
    features = np.stack([np.ones(len(labels)), log_ratios], axis=1)
    weights = class_counts.min() / class_counts[labels]
    intercept, slope = fit_logistic(
        features, labels, weights, np.array([0.0, 1.0]), _CALIBRATION_L2_PENALTY
    )
    # Small samples can produce a non-positive slope; fall back to the uncalibrated ratio.
    return (float(intercept), float(slope)) if slope > 0 else (0.0, 1.0)
