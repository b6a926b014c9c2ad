from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pinproof.llm import kneser_ney
from pinproof.llm.toxicity import (
    THRESHOLD,
    continuation_counts,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    Writer,
    documents,
    table,
    with_edge_case_rows,
)

# Nonsense words used as placeholders for insults.
INSULTS = ("grunk", "snarfle", "blort")
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def written(generator: Writer, word_count: int, toxic: bool) -> str:
    words = generator.words(word_count)
    if toxic:
        words[::30] = generator.random.choices(INSULTS, k=len(words[::30]))
    return " ".join(words)


@pytest.fixture(scope="module")
def learned(spark):
    generator = Writer()
    rows = with_edge_case_rows(
        [written(generator, 120, n % 5 == 0) for n in range(300)]
    )
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    labels += [(0, 1), (5, 0), (None, 1), (7, None), (300, 1), (301, 0), (999, 1)]
    docs = documents(spark, rows)
    return docs, fit_toxicity(docs, table(spark, labels, LABEL_SCHEMA))


def reference_models(counts: np.ndarray) -> np.ndarray:
    """Return smoothed probabilities indexed like ``counts``: (previous word, word, class)."""
    discount = kneser_ney.DISCOUNT
    word_counts = counts.sum(axis=0)
    class_priors = word_counts.sum(axis=0) / counts.sum()

    def compute_posterior(observed: np.ndarray) -> np.ndarray:
        boosts = 1 + (kneser_ney.TYPICAL_RATIO - 1) * np.eye(2)
        odds = sum(
            ((boost / (class_priors @ boost)) ** observed).prod(axis=-1)
            for boost in boosts
        )
        posterior = 1 - 1 / (1 + kneser_ney.TYPICAL_SHARE * odds[..., None])
        return posterior * (posterior >= kneser_ney.MIN_POSTERIOR)

    def interpolate(
        weights: np.ndarray, observed: np.ndarray, backoff: np.ndarray
    ) -> np.ndarray:
        discounted = (
            weights
            * (observed - discount).clip(0)
            / observed.sum(axis=1, keepdims=True).clip(1)
        )
        return discounted + (1 - discounted.sum(axis=1, keepdims=True)) * backoff

    bigram_weights = np.maximum(
        compute_posterior(counts), compute_posterior(word_counts)
    )
    pooled = word_counts - compute_posterior(word_counts) * (
        word_counts - discount
    ).clip(0)
    pooled = pooled.sum(axis=1, keepdims=True) + discount
    shared_probs = interpolate(
        1 - bigram_weights, counts.sum(axis=2, keepdims=True), pooled / pooled.sum()
    )
    word_probs = interpolate(
        compute_posterior(word_counts), word_counts[None], shared_probs
    )
    return interpolate(bigram_weights, counts, word_probs)


def test_log_ratios_match_normalized_reference_distributions(spark):
    counts = np.random.default_rng(0).poisson(0.6, (30, 30, 2))
    counts[:, 3], counts[4, 26:], counts[:, 5] = [0, 2], [40, 0], 0
    counts[6, 5], counts[29], counts[:, 29] = [0, 1], 0, 0
    expected = reference_models(counts)
    assert expected.sum(axis=1) == pytest.approx(1) and (expected > 0).all()

    rows = [(0, v, w, *counts[v, w]) for v, w in np.argwhere(counts.any(axis=2))]
    schema = "part INT, previous BIGINT, word BIGINT, ordinary INT, toxic INT"
    [models] = kneser_ney.fit_class_models(
        table(spark, rows, schema).drop(*CONFLICTING_COLUMN_NAMES), [0]
    )
    ratios = models.log_ratios(*np.indices((30, 30)).reshape(2, -1)).reshape(30, 30)
    assert ratios == pytest.approx(
        np.log(expected[..., 1] / expected[..., 0]), abs=1e-4
    )
    frequent, rare, unseen = ratios[6, [3, 5, 29]]
    assert rare == pytest.approx(unseen, abs=1e-5) and frequent > rare + 1


def test_classifies_unlabelled_documents(learned):
    docs, model = learned
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    clean_ids = [n for n in range(300) if n % 5]
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        *clean_ids,
        300,
        301,
        302,
    ]


def test_scores_full_text_and_returns_zero_without_words(spark, learned):
    generator = Writer(seed=1)
    clean_text = generator.text(50_000)
    toxic_text = written(generator, 150_000, toxic=True).upper()
    texts = [clean_text, f"{clean_text} {toxic_text}", "unseen", "?!", "", None]
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", toxicity_score(F.col("text"), learned[1])
    )
    clean, toxic, unseen, *no_words = (
        score for _, score in sorted(scored_df.collect())
    )
    assert max(clean, unseen) < THRESHOLD <= toxic <= 1
    assert no_words == [0, 0, 0]


def test_single_class_model_respects_size_limit_and_drops_no_rows(spark, learned):
    docs = learned[0]
    model = fit_toxicity(
        docs, table(spark, [(n, 1) for n in range(300)], LABEL_SCHEMA), 50, 500
    )
    assert 0 < len(model.models.words) + len(model.models.pairs) <= 500
    assert drop_toxic(docs, model).count() == docs.count()


def test_word_with_insult_prefix_is_not_flagged(spark, learned):
    texts = [
        f"{Writer(seed=2).text(30)} {word}" for word in ("snarfle", "snarfleboard")
    ]
    scores = spark.range(1).select(
        *(toxicity_score(F.lit(text), learned[1]) for text in texts)
    )
    assert [score >= THRESHOLD for score in scores.first()] == [True, False]


def test_continuation_counts_match_reference(spark):
    rng = Writer().random
    predecessors = defaultdict(lambda: (set(), set()))
    rows = [(n % 2, n % 3 % 2, rng.choices(range(1, 7), k=n)) for n in range(1, 25)]
    for label, fold, words in rows:
        padded = [kneser_ney.START] * 2 + words
        for predecessor, previous, word in zip(padded, padded[1:], words):
            for part in (fold, 2):
                predecessors[previous, word, part][label].add(predecessor)
    counts_df = continuation_counts(
        spark.createDataFrame(rows, "label INT, half INT, words ARRAY<BIGINT>")
    )
    expected = ((*key, *map(len, by_label)) for key, by_label in predecessors.items())
    assert sorted(counts_df.collect()) == sorted(expected)
