import numpy as np
import pytest
from pyspark.sql import functions as F

from pinproof.llm import byte_network
from pinproof.llm.byte_network import (
    FILTER_WIDTHS,
    WINDOW_BYTES,
    ByteNetwork,
    split_into_windows,
)
from pinproof.llm.language import LanguageModel, fit_language_model, identify_language
from tests.llm.corpus import Writer, table

LABELLED_SCHEMA = "text STRING, lang STRING"
# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"ab": "kal mir tos", "ba": "lak rim sot", "cy": "же ну да"}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    float32_network = ByteNetwork.untrained(3, 4, rng)
    network = ByteNetwork(
        *(weights.astype(float) for weights in vars(float32_network).values())
    )
    windows = rng.integers(256, size=(6, WINDOW_BYTES))
    labels = np.arange(6) % 3

    def compute_loss() -> float:
        return -np.log(network.chances(windows)[np.arange(6), labels]).mean()

    for name, gradient in vars(network.gradients(windows, labels)).items():
        max_index = np.abs(gradient).argmax()
        initial_loss = compute_loss()
        vars(network)[name].flat[max_index] += 1e-7
        assert (compute_loss() - initial_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )


@pytest.mark.parametrize("length", [0, 123, 124, 250])
def test_windows_cover_every_ngram_of_max_filter_width(length):
    text = bytes(range(1, length + 1))
    width = max(FILTER_WIDTHS)
    windows = [window.tobytes() for window in split_into_windows(text)]
    assert windows and all(
        any(text[i : i + width] in w for w in windows) for i in range(length)
    )


def test_identifies_language_of_held_out_texts(spark):
    generators = {lang: Writer(syllables) for lang, syllables in SYLLABLES.items()}
    rows = [
        (generator.text(40), lang)
        for _ in range(50)
        for lang, generator in generators.items()
    ]
    edge_cases = [rows[0], (None, "zz"), ("123", "zz"), ("unlabelled", None)]
    model = fit_language_model(table(spark, rows[:90] + edge_cases, LABELLED_SCHEMA))
    assert model.languages == list(SYLLABLES)

    mostly_ba_text = (
        f"{generators['ab'].text(5_000)} {generators['ba'].text(50_000).upper()}"
    )
    held_out = [
        *rows[90:],
        (mostly_ba_text, "ba"),
        (None, "und"),
        ("", "und"),
        ("1 + 2 😀", "und"),
    ]
    held_out_df = table(spark, held_out, LABELLED_SCHEMA)
    for lang, prediction in held_out_df.select(
        "lang", identify_language(F.col("text"), model)
    ).collect():
        assert prediction.lang == lang
        assert prediction.score == 0 if lang == "und" else 0.5 < prediction.score <= 1


def test_forward_pass_matches_naive_implementation():
    rng = np.random.default_rng(1)
    max_width = max(FILTER_WIDTHS)
    network = ByteNetwork.untrained(3, 2, rng)
    window = rng.integers(256, size=WINDOW_BYTES)
    network.filter_bias += rng.standard_normal(6, np.float32)
    hidden = []
    for filter_index, width in enumerate(np.repeat(FILTER_WIDTHS, 2)):
        kernel = network.filters[:, filter_index].reshape(max_width, -1)
        responses = [
            sum(
                network.embedding[window[start + offset]] @ kernel[offset]
                for offset in range(width)
            )
            for start in range(WINDOW_BYTES - max_width + 1)
        ]
        hidden.append(max(max(responses) + network.filter_bias[filter_index], 0))
    exp_logits = np.exp(hidden @ network.output + network.output_bias)
    assert network.chances(window[None])[0] == pytest.approx(
        exp_logits / exp_logits.sum(), rel=1e-4
    )


def test_training_sample_respects_limits_with_duplicates_and_long_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(
        byte_network, "train", lambda examples, *_: list(map(len, examples))
    )
    duplicates_df = spark.range(200_000).selectExpr(
        "concat('kal ', id % 5) AS text", "'ab' AS lang"
    )
    other_rows = [
        (Writer().text(100_000), "ba"),
        *((f"же {n}", "cy") for n in range(200)),
    ]
    labelled_df = duplicates_df.union(
        table(spark, other_rows, LABELLED_SCHEMA).select("text", "lang")
    )
    assert fit_language_model(labelled_df, 30, 3000) == (
        ["ab", "ba", "cy"],
        [5, 1000, 10],
    )
    with pytest.raises(ValueError, match="too small for 3 labels"):
        fit_language_model(labelled_df, 2)


def test_ties_resolve_to_first_language(spark):
    network = ByteNetwork.untrained(2, 1, np.random.default_rng(0))
    network.output[:] = 0
    prediction = identify_language(F.lit("word"), LanguageModel(["ab", "ba"], network))
    assert spark.range(1).select(prediction).first()[0] == ("ab", 0.5)
