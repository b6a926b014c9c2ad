import itertools
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pinproof.functions.coordinates import (
    parse_coordinate_lenient,
    great_circle_distance_sql,
    parse_coordinate_strict,
)
from pinproof.functions.text import (
    default_if_blank,
    build_export_file_name,
    industry_code,
    one_edit_apart_sql,
    one_edit_signatures_sql,
    sanitize_label,
    village_id,
)
from tests.brute_force import within_one_edit
from tests.builders import frame

NOT_NUMBERS = [
    "1,2,3",
    "1.234,5",
    "n/a",
    "1.5d",
    "0x1p3",
    " 1.5",
    "1.5\n",
    "",
    ".",
    "١٢",
    "−5",
]


def evaluate(spark, column, texts):
    result_df = frame(spark, "text STRING", [(text,) for text in texts]).select(
        "text", column
    )
    return dict(result_df.collect())


def test_lenient_parsing_accepts_decimal_commas_and_nulls_invalid_values(spark):
    expected = {"-5.75": -5.75, "1e2": 100.0, "-5,75": -5.75, "5.": 5.0, "+.5": 0.5}
    expected |= dict.fromkeys([*NOT_NUMBERS, "NaN", "inf", "1e999", None])
    assert evaluate(spark, parse_coordinate_lenient("text"), expected) == expected


def test_strict_parsing_accepts_numbers_and_null(spark):
    parsed = evaluate(
        spark, parse_coordinate_strict("text"), ["-5.75", "-Infinity", "+nan", None]
    )
    assert math.isnan(parsed.pop("+nan"))
    assert parsed == {"-5.75": -5.75, "-Infinity": -math.inf, None: None}


@pytest.mark.parametrize("text", ["-5,75", *NOT_NUMBERS])
def test_strict_parsing_raises_on_malformed_coordinates(spark, text):
    with pytest.raises(PySparkException, match="unreadable coordinate"):
        evaluate(spark, parse_coordinate_strict("text"), [text])


def test_industry_code(spark):
    expected = {
        "[KBLI: 47111]": "47111",
        "KBLI: 47111, x": "47111",
        "KBLI: 47111,]": "47111",
        "KBLI: 47111],": "47111]",
        "KBLI:\u00a001111": "01111",
        "KBLI:\n7\u2003x": "7",
        "KBLI: 1][KBLI: 2]": "1][KBLI:",
        "KBLI: Produk: x": "Produk:",
    }
    expected |= dict.fromkeys(
        ["KBLI: - KBLI: 2", "[KBLI: -]", "KBLI: ]", "KBLI:", "kbli: 1", "", None]
    )
    assert evaluate(spark, industry_code("text"), expected) == expected


def test_sanitizes_labels_and_file_names(spark):
    expected_labels = {
        "KAB. A/B": "KAB AB",
        "\t É_1-x\u00a0": "É_1-x",
        ". a  b .": "a  b",
        "😀": "",
    }
    assert evaluate(spark, sanitize_label("text"), expected_labels) == expected_labels
    expected_names = {
        "04": "x04.xlsx",
        "../a": "x..%2Fa.xlsx",
        "%2F\\": "x%252F%5C.xlsx",
    }
    assert (
        evaluate(spark, build_export_file_name("x%s.xlsx", "text"), expected_names)
        == expected_names
    )


def test_default_if_blank_and_village_id(spark):
    expected_values = {None: "-", "": "-", " ": " ", "0": "0"}
    assert (
        evaluate(spark, default_if_blank("text", "-"), expected_values)
        == expected_values
    )
    expected_ids = {"18010010020003": "1801001002", "180": "180", None: None}
    assert evaluate(spark, village_id("text"), expected_ids) == expected_ids


@pytest.mark.parametrize(
    ("first", "second", "degrees"),
    [
        ((5, 5), (5, 5), 0),
        ((0, 0), (0, 1), 1),
        ((179.5, 0), (-179.5, 0), 1),
        ((10, 8), (-170, -8), 180),
    ],
)
def test_great_circle_distance(spark, first, second, degrees):
    point_prefixes = (
        f"named_struct('lon', {lon}D, 'lat', {lat}D)." for lon, lat in (first, second)
    )
    metres = spark.sql(f"SELECT {great_circle_distance_sql(*point_prefixes)}").first()[
        0
    ]
    assert metres == pytest.approx(math.radians(degrees) * 6_371_000)


@pytest.mark.parametrize("max_pieces", [2, 48])
def test_strings_within_one_edit_share_a_signature(spark, max_pieces):
    words = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product("AB", repeat=length)
    ]
    signatures = evaluate(
        spark, F.expr(one_edit_signatures_sql("text", max_pieces)), words
    )
    pairs_df = frame(spark, "a STRING, b STRING", itertools.product(words, repeat=2))
    matched_pairs = set(pairs_df.filter(one_edit_apart_sql("a", "b")).collect())
    assert matched_pairs == {
        pair for pair in itertools.product(words, repeat=2) if within_one_edit(*pair)
    }
    assert all(set(signatures[a]) & set(signatures[b]) for a, b in matched_pairs)
