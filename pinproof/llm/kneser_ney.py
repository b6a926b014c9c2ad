"""A pair of interpolated Kneser-Ney bigram models that share their backoff counts.

Both orders use continuation counts: an n-gram counts once per distinct preceding word (Kneser and
Ney, ICASSP 1995), so duplicates and boilerplate do not inflate it. At each order, a class's own
discounted count is weighted by the posterior probability that the n-gram is typical of a class.
The remaining counts are pooled into a Kneser-Ney model to which both classes back off::

    P(w | v, class) = own(v w) + rest(v) * (own(w) + rest * shared(w | v))
    shared(w | v)   = pooled(v w) + unpooled(v) * pooled(w)

A rare n-gram therefore adds no noise to the likelihood ratio of the two models. Where neither class
has a class-specific count, the shared probability cancels out of that ratio. Spark thus aggregates
all bigrams, but only the discriminative ones are collected to the driver.

Words are 64-bit hashes. Array columns hold the ordinary, toxic and shared values, in that order.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinproof.llm.tables import broadcast_if_small
from pinproof.storage.scratch import store

CLASSES = ("ordinary", "toxic")
START = 0
DISCOUNT = 0.75
# Prior: one n-gram in a thousand is typical of each class, meaning that it is about fifty times
# as frequent in that class.
TYPICAL_SHARE = 1e-3
TYPICAL_RATIO = 50.0
# Lower posteriors are zeroed so weak evidence cannot accumulate in a text that repeats one n-gram.
MIN_POSTERIOR = 0.25
_WORDS_PER_BATCH = 65_536


class ClassModels(NamedTuple):
    """Lookup tables for the formulas above. Each table's last row is the default for other keys."""

    words: pd.Index
    word_chance: np.ndarray
    rest: np.ndarray
    rest_after: np.ndarray
    pairs: pd.Index
    pair_chance: np.ndarray

    def log_ratios(self, previous: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return the toxic minus ordinary log-probability of each word given the previous word."""
        previous_idx = self.words.get_indexer(previous)
        word_idx = self.words.get_indexer(word)
        p_bigram = self.pair_chance.take(
            self.pairs.get_indexer(_encode_pair_keys(previous_idx, word_idx)), axis=0
        )
        backoff = self.rest_after.take(previous_idx, axis=0)
        p_unigram = self.word_chance.take(word_idx, axis=0)
        p_shared = p_bigram[:, 2] + backoff[:, 2] * p_unigram[:, 2]
        p_ordinary, p_toxic = (
            p_bigram[:, label]
            + backoff[:, label] * (p_unigram[:, label] + self.rest[label] * p_shared)
            for label in (0, 1)
        )
        return np.log(p_toxic / p_ordinary)

    def mean_log_ratios(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the mean log-ratio per word for each concatenated text, or 0 for an empty text."""
        ends = np.cumsum(lengths)
        totals = np.zeros(len(lengths))
        for start in range(0, len(words), _WORDS_PER_BATCH):
            positions = np.arange(start, min(start + _WORDS_PER_BATCH, len(words)))
            text_idx = ends.searchsorted(positions, "right")
            previous = np.where(
                positions == (ends - lengths)[text_idx], START, words[positions - 1]
            )
            totals += np.bincount(
                text_idx, self.log_ratios(previous, words[positions]), len(lengths)
            )
        return totals / np.maximum(lengths, 1)


def fit_class_models(bigrams: DataFrame, parts: Iterable[int]) -> list[ClassModels]:
    """Fit the class models for each ``part`` from its bigram (``previous``, ``word``) counts."""
    bigrams = store(bigrams).table
    total_exprs = (
        F.expr(f"greatest(sum({name}), 1) AS all_{name}") for name in CLASSES
    )
    class_totals = broadcast_if_small(store(bigrams.groupBy("part").agg(*total_exprs)))

    def with_posterior(counts: DataFrame) -> DataFrame:
        return counts.join(class_totals, "part").select(
            *counts.columns, _compute_typical_posterior().alias("typical")
        )

    count_cols = (*CLASSES, "ordinary_after", "toxic_after", "followers")
    unpivot_expr = (
        "stack(2, word, ordinary, toxic, 0, 0, 0, previous, 0, 0, ordinary, toxic, 1)"
    )
    word_counts = (
        bigrams.selectExpr("part", f"{unpivot_expr} AS (word, {', '.join(count_cols)})")
        .groupBy("part", "word")
        .agg(*(F.expr(f"int(sum({name})) AS {name}") for name in count_cols))
    )
    words = store(with_posterior(word_counts)).table
    typical_words = store(
        words.filter("typical > 0").selectExpr("part", "word", "typical AS last")
    )
    typical_bigrams = (
        with_posterior(bigrams)
        .join(broadcast_if_small(typical_words), ["part", "word"], "left")
        .withColumn("typical", F.greatest("typical", "last"))
        .filter("typical > 0")
    )
    tables = [df.toArrow().sort_by("word") for df in (words, typical_bigrams)]
    return [
        _build_class_models(
            *(table.filter(pc.field("part") == part) for table in tables)
        )
        for part in parts
    ]


def _compute_typical_posterior() -> Column:
    """Return the posterior probability that an n-gram is typical of a class rather than shared."""
    count = F.col("ordinary") + F.col("toxic")
    total = F.col("all_ordinary") + F.col("all_toxic")

    def compute_bayes_factor(name: str) -> Column:
        normaliser = 1 + (TYPICAL_RATIO - 1) * F.col(f"all_{name}") / total
        return F.exp(
            F.col(name) * float(np.log(TYPICAL_RATIO)) - count * F.log(normaliser)
        )

    posterior = 1 - 1 / (1 + TYPICAL_SHARE * sum(map(compute_bayes_factor, CLASSES)))
    return F.when(posterior >= MIN_POSTERIOR, posterior).otherwise(0.0)


def _build_class_models(words: pa.Table, bigrams: pa.Table) -> ClassModels:
    def to_matrix(table: pa.Table, *names: str) -> np.ndarray:
        """Stack the named columns and append a row of zeros as the default for other keys."""
        return np.pad(
            np.column_stack([table[name].to_numpy() for name in names]),
            [(0, 1), (0, 0)],
        )

    counts = to_matrix(words, *CLASSES)
    class_mass = to_matrix(words, "typical") * np.maximum(counts - DISCOUNT, 0)
    pooled = (counts - class_mass).sum(axis=1) + DISCOUNT
    p_unigram = np.column_stack(
        [class_mass / np.maximum(counts.sum(axis=0), 1), pooled / pooled.sum()]
    )

    vocab = pd.Index(words["word"].to_numpy())
    previous_idx, word_idx = (
        vocab.get_indexer(bigrams[name].to_numpy()) for name in ("previous", "word")
    )
    posterior = to_matrix(bigrams, "typical")
    counts = to_matrix(bigrams, *CLASSES)
    context_idx = np.append(previous_idx, -1)
    context_counts = to_matrix(words, "ordinary_after", "toxic_after")
    context_totals = np.maximum(context_counts.sum(axis=1, keepdims=True), DISCOUNT)
    class_mass = (
        posterior
        * np.maximum(counts - DISCOUNT, 0)
        / np.maximum(context_counts[context_idx], 1)
    )
    discounted = (
        np.maximum(counts.sum(axis=1, keepdims=True) - DISCOUNT, 0)
        / context_totals[context_idx]
    )

    # The shared model's backoff weight is its discount mass plus the mass assigned to the classes.
    discount_mass = (
        DISCOUNT * np.maximum(to_matrix(words, "followers"), 1) / context_totals
    )
    backoff = np.column_stack([np.ones(context_counts.shape), discount_mass])
    np.add.at(
        backoff, context_idx, np.column_stack([-class_mass, posterior * discounted])
    )
    return ClassModels(
        words=vocab,
        word_chance=p_unigram.astype(np.float32),
        rest=1 - p_unigram[:, :2].sum(axis=0),
        rest_after=backoff.astype(np.float32),
        pairs=pd.Index(_encode_pair_keys(previous_idx, word_idx)),
        pair_chance=np.column_stack([class_mass, (1 - posterior) * discounted]).astype(
            np.float32
        ),
    )


def _encode_pair_keys(previous_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
    """Pack two word indices into one key, which is negative if either index is (an unseen word)."""
    return previous_idx << 32 | word_idx
