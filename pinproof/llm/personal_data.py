"""Weakly supervised PII detection, based on data programming (Ratner et al., NeurIPS 2016).

Regex, gazetteer and context labeling functions vote on every candidate span in the corpus. No
ground truth is needed: expectation-maximisation infers their reliabilities from their agreement,
and the resulting probabilistic labels train the final span classifier.

Candidates, votes, counts and the classifier are Spark expressions, and no text is shuffled. Only
the learned names and the counts of distinct feature vectors are collected, and both are bounded.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinproof.llm.logistic import fit_logistic, sigmoid
from pinproof.llm.personal_rules import (
    NON_PERSON_WORDS,
    PII_TYPES,
    SALUTATION_WORDS,
    TITLED_NAME,
    SPAN_FEATURES,
    Gazetteers,
    EntityType,
    build_labeling_functions,
)
from pinproof.llm.spans import find_matches, let, mask_spans

THRESHOLD = 0.6
# Each labeling function's prior is equivalent to 85% accuracy over 20 votes.
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
_MAX_EM_STEPS = 500
_DROPOUT = 0.1
_RIDGE = 1.0
_MAX_NAME_LENGTH = 64


class SpanModel(NamedTuple):
    """Labeling function reliabilities, per-feature classifier weights and learned gazetteers."""

    reliabilities: dict[str, float]
    weights: list[float]
    gazetteers: Gazetteers


def fit_span_model(docs: DataFrame, gazetteer_size: int = 20_000) -> SpanModel:
    """Fit the model on the candidate spans in all texts.

    With no candidates (e.g. empty input), all labeling functions get equal weight. The model keeps
    the top ``gazetteer_size`` names that follow a title, ranked by document frequency.
    """
    gazetteers = learn_gazetteers(docs, gazetteer_size)
    labeling_fns = build_labeling_functions(gazetteers)
    vectors = F.explode(
        F.transform(
            _find_candidate_spans(F.col("text")),
            lambda s: _build_features(s, gazetteers),
        )
    )
    histogram = sorted(
        docs.select(vectors.alias("features")).groupBy("features").count().collect()
    )
    num_features = len(labeling_fns) + len(SPAN_FEATURES) + len(PII_TYPES)
    features = np.array([vector for vector, _ in histogram], float).reshape(
        -1, num_features
    )
    counts = np.array([count for _, count in histogram], float)
    votes = features[:, : len(labeling_fns)]
    type_flags = features[:, -len(PII_TYPES) :]
    reliabilities, priors = estimate_reliabilities(votes, counts, type_flags)
    labels = sigmoid(votes @ _log_odds(reliabilities) + type_flags @ _log_odds(priors))
    # Candidates on which all labeling functions abstain have no label and are never reported.
    weights = _train_classifier(
        features, labels, counts * votes.any(axis=1), reliabilities
    )
    return SpanModel(
        dict(zip(labeling_fns, reliabilities.tolist())), weights.tolist(), gazetteers
    )


def learn_gazetteers(docs: DataFrame, max_size: int) -> Gazetteers:
    """Collect the first and last words of names that follow a title in at least two documents."""
    titled_names = F.array_distinct(F.regexp_extract_all("text", F.lit(TITLED_NAME), 1))
    words = F.split(F.lower("name"), " ")
    name_parts = "stack(2, true, IF(size(words) > 1, words[0], NULL), false, element_at(words, -1))"
    name_counts = (
        docs.select(F.explode_outer(titled_names).alias("name"))
        .select(words.alias("words"))
        .filter(~F.arrays_overlap("words", F.lit(NON_PERSON_WORDS + SALUTATION_WORDS)))
        .selectExpr(f"{name_parts} AS (is_given, word)")
        .groupBy("is_given", "word")
        .count()
        .filter(f"count > 1 AND length(word) <= {_MAX_NAME_LENGTH}")
    )
    top_names = name_counts.orderBy(F.desc("count"), "word", "is_given").take(max_size)
    given, family = (
        [row.word for row in top_names if row.is_given == is_given]
        for is_given in (True, False)
    )
    return Gazetteers(given, family)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, type_flags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeling function's accuracy when it votes, and each entity type's PII prior.

    Each row has a vote vector (1, -1 or 0), its count and a one-hot entity type. Labeling functions
    are assumed to make independent errors and be no worse than chance. A single vote carries no
    information about accuracy, so only rows with multiple votes are used.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    vote_counts = counts @ np.abs(votes)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    priors = np.full(type_flags.shape[1], 0.5)
    for _ in range(_MAX_EM_STEPS):
        expected_pii = counts * sigmoid(
            votes @ _log_odds(reliabilities) + type_flags @ _log_odds(priors)
        )
        correct = expected_pii @ (votes > 0) + (counts - expected_pii) @ (votes < 0)
        previous = np.concatenate([reliabilities, priors])
        smoothed = (correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            vote_counts + _PRIOR_VOTES
        )
        reliabilities = np.maximum(smoothed, 0.5)
        priors = (expected_pii @ type_flags + _PRIOR_VOTES / 2) / (
            counts @ type_flags + _PRIOR_VOTES
        )
        if np.allclose(
            np.concatenate([reliabilities, priors]), previous, rtol=0, atol=1e-9
        ):
            break
    return reliabilities, priors


def detect_pii_spans(
    text: Column, model: SpanModel, threshold: float = THRESHOLD
) -> Column:
    """Return the PII spans in the full text, each with start, end, kind, ``base`` and ``score``.

    Well-formed email addresses, IP addresses, card numbers and international phone numbers are
    base spans, which are reported regardless of score. Other candidates need a positive vote and
    a score of at least ``threshold``. Null and empty texts have no spans.
    """
    weights = F.lit(model.weights)

    def score_span(span: Column, features: Column) -> Column:
        terms = F.zip_with(features, weights, lambda feature, weight: feature * weight)
        logit = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return F.struct(
            *(span[field].alias(field) for field in ("start", "end", "kind", "base")),
            (1 / (1 + F.exp(-logit))).alias("score"),
            F.array_contains(F.slice(features, 1, len(model.reliabilities)), 1).alias(
                "backed"
            ),
        )

    scored = F.transform(
        _find_candidate_spans(text),
        lambda span: let(
            _build_features(span, model.gazetteers),
            lambda vector: score_span(span, vector),
        ),
    )
    detected = F.filter(
        scored, lambda span: span.base | (span.backed & (span.score >= threshold))
    )
    return F.sort_array(F.transform(detected, lambda span: span.dropFields("backed")))


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in the text with its entity type, such as ``[EMAIL]``.

    All rows are kept. Null texts, texts without spans and other columns are unchanged. Rows are
    masked independently, so ids may be null or duplicated.
    """
    text = F.col("text")
    return docs.withColumn(
        "text",
        let(detect_pii_spans(text, model), lambda spans: mask_spans(text, spans)),
    )


def _find_candidate_spans(text: Column) -> Column:
    prefilters = sorted({pii_type.needs for pii_type in PII_TYPES})

    def find_spans(pii_type: EntityType, prefilter_hits: Column) -> Column:
        matches = find_matches(
            F.when(prefilter_hits[prefilters.index(pii_type.needs)], text),
            pii_type.pattern,
        )
        return F.transform(
            matches,
            lambda span: span.withField("kind", F.lit(pii_type.name)).withField(
                "well_formed", pii_type.check(span.value)
            ),
        )

    base_types = [pii_type.name for pii_type in PII_TYPES if pii_type.base]
    candidates = let(
        F.array(*(text.rlike(pattern) for pattern in prefilters)),
        lambda hits: F.concat(*(find_spans(pii_type, hits) for pii_type in PII_TYPES)),
    )
    return F.transform(
        candidates,
        lambda span: span.withField(
            "base", span.kind.isin(base_types) & span.well_formed
        ),
    )


def _build_features(span: Column, gazetteers: Gazetteers) -> Column:
    """Build a candidate's feature vector: votes, span features, then the one-hot entity type."""
    return F.array(
        *(
            labeling_fn(span)
            for labeling_fn in build_labeling_functions(gazetteers).values()
        ),
        *(feature_fn(span).cast("int") for feature_fn in SPAN_FEATURES.values()),
        *((span.kind == pii_type.name).cast("int") for pii_type in PII_TYPES),
    )


def _train_classifier(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to the probabilistic labels.

    Each example is augmented with copies that drop one vote. Without this dropout, the classifier
    would just reproduce the labeling functions and learn nothing from entity types or span features.
    """
    votes = features[:, : len(reliabilities)]
    augmented, weights = [features], [counts]
    for vote_idx, has_vote in enumerate(votes.T != 0):
        augmented.append(features * (np.arange(features.shape[1]) != vote_idx))
        weights.append(_DROPOUT * counts * has_vote)
    prior = np.pad(
        _log_odds(reliabilities), (0, features.shape[1] - len(reliabilities))
    )
    return fit_logistic(
        np.vstack(augmented),
        np.tile(labels, len(augmented)),
        np.concatenate(weights),
        prior,
        _RIDGE,
    )


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
