import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pinproof.llm.personal_data import (
    estimate_reliabilities,
    fit_span_model,
    mask_personal_data,
    detect_pii_spans,
)
from tests.llm.corpus import Writer, documents, with_edge_case_rows

# All names, addresses and numbers in this file are fake test values.
FRAGMENTS = [
    *("ann@example.org", "@", "a.b", "_x", "+", ".", "-", " ", "(", ")", "😀", "\n"),
    *("1", "255", "256"),
    *(
        "10.0.0.1",
        "0001.2.3.0255",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 555-0100",
    ),
]
MASKING_CASES = {
    "é😀 ann@example.org, 10.0.0.1": "é😀 [EMAIL], [IP]",
    "Call +1 (555) 555-0100 now": "Call [PHONE] now",
    "pay with 4111-1111-1111-1111.": "pay with [CARD].",
    "phone: 555-555-0100": "phone: [TELEPHONE]",
    "I met Mr Zorblat Quux and Mary Smith today": "I met Mr [NAME] and [NAME] today",
    "later Zorblat Quux spoke": "later [NAME] spoke",
    "born on 1990-02-03, SSN 219-09-9999": "born on [BIRTHDAY], SSN [SSN]",
    "to GB82 WEST 1234 5698 7654 32 please": "to [IBAN] please",
    "who lives at 12 Madeup Lane.": "who lives at [ADDRESS].",
}
TEXTS_WITHOUT_PII = [
    "Licensed under the Apache License, Version 2.0.",
    "at Smith College on 1990-02-03, Frobnic Vex spoke",
    "order 555-555-0100, lot 4111111111111112, form 123-45-6789, host 300.1.1.1",
]


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + position % 2) for position, digit in enumerate(digits[::-1])
    )
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(term, 10)) for term in weighted_digits) % 10 == 0
    )


def base_spans(text: str | None) -> list[tuple]:
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        "card": (
            "[0-9]([ -]?[0-9])+",
            lambda card: passes_luhn(re.sub(r"\D", "", card)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda phone: 9 <= sum(map(str.isdigit, phone)) <= 15,
        ),
    }
    return sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        documents(spark, with_edge_case_rows([*MASKING_CASES, *TEXTS_WITHOUT_PII] * 20))
    )


def test_base_spans_match_reference_regex_scan(spark, model):
    rng = Writer().random
    rows = with_edge_case_rows(
        ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(400)]
    )
    spans_df = documents(spark, rows).select(
        "doc_id", detect_pii_spans(F.col("text"), model)
    )
    assert Counter(
        (doc_id, *(span[:3] for span in spans if span.base))
        for doc_id, spans in spans_df.collect()
    ) == Counter((doc_id, *base_spans(text)) for doc_id, text in rows)


def test_masks_pii_and_preserves_other_text(spark, model):
    repetitive_texts = [
        "a" * 200_000 + " @",
        "1" * 200_000,
        "1 " * 100_000,
        "Ab" * 100_000,
    ]
    expected = MASKING_CASES | {
        text: text for text in [*TEXTS_WITHOUT_PII, *repetitive_texts, "", None]
    }
    expected |= {
        "é a@b.c " * 10_000: "é [EMAIL] " * 10_000,
        "a@b" + ".c" * 50_000: "[EMAIL]",
    }
    docs_df = documents(spark, enumerate(expected))
    masked_df = mask_personal_data(docs_df, model)
    assert masked_df.columns == docs_df.columns
    assert [row.text for row in masked_df.collect()] == list(expected.values())


def test_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.9, 0.75, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_reliabilities, labels, -labels)
    vote_patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    reliabilities, _ = estimate_reliabilities(
        vote_patterns, counts, np.ones((len(counts), 1))
    )
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)


def test_estimates_separate_prior_per_pii_kind():
    rng = np.random.default_rng(0)
    true_priors = np.array([0.9, 0.2])
    one_hot_kinds = np.eye(2)[rng.integers(2, size=20_000)]
    labels = np.where(rng.random(20_000) < one_hot_kinds @ true_priors, 1, -1)[:, None]
    votes = np.where(rng.random((20_000, 3)) < 0.8, labels, -labels)
    _, priors = estimate_reliabilities(votes, np.ones(20_000), one_hot_kinds)
    assert priors == pytest.approx(true_priors, abs=0.02)


def test_masks_names_when_training_corpus_has_none(spark, data_dir):
    model = fit_span_model(spark.read.parquet(f"{data_dir}/documents.parquet"))
    held_out_df = documents(
        spark,
        enumerate(["I met John Smith.", "Dear Kwame Mensah,", *TEXTS_WITHOUT_PII]),
    )
    masked_texts = [
        row.text for row in mask_personal_data(held_out_df, model).collect()
    ]
    assert masked_texts == ["I met [NAME].", "Dear [NAME],", *TEXTS_WITHOUT_PII]


def test_detects_learned_names_without_titles_in_held_out_texts(spark):
    generator = Writer()
    syllables = ("zo bri qua", "wen dor thi", "plu gar fex")
    given_names, surnames, other_words = (
        [word.title() for word in Writer(s).vocabulary[3:]] for s in syllables
    )

    def sample_name(first_words: list[str], second_words: list[str]) -> str:
        return f"{generator.random.choice(first_words)} {generator.random.choice(second_words)}"

    prefixes = ["Dear", "Mr.", "with", "Dear Valued Customer,"] * 100
    corpus = [
        f"{prefix} {sample_name(given_names, surnames)} and {sample_name(other_words, other_words)}"
        for prefix in prefixes
    ]
    model = fit_span_model(documents(spark, enumerate(corpus)))
    training_names = set(re.findall(r"(\w+ \w+) and", str(corpus)))
    person_names = {
        sample_name(given_names, surnames) for _ in range(200)
    } - training_names
    non_person_names = {
        "Valued Customer",
        *(sample_name(other_words, other_words) for _ in range(200)),
    }
    sentences = (
        f"{generator.text(5)} {name} spoke" for name in person_names | non_person_names
    )
    held_out_df = documents(spark, enumerate(sentences))
    flagged_rows = held_out_df.filter(
        F.size(detect_pii_spans(F.col("text"), model)) > 0
    ).collect()
    true_positives = sum(
        " ".join(row.text.split()[-3:-1]) in person_names for row in flagged_rows
    )
    assert true_positives >= 0.95 * len(person_names) and true_positives >= 0.98 * len(
        flagged_rows
    )
