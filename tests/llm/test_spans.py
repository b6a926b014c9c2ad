import random
import re

from pyspark.sql import functions as F

from pinproof.llm.spans import find_matches, replace_spans
from tests.llm.corpus import documents, table


def test_match_offsets_are_in_code_points(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab😀é \n", k=length)) for length in range(60)]
    matches_df = documents(spark, enumerate([*texts, None])).select(
        "text", find_matches(F.col("text"), "a+b?")
    )
    for text, matches in matches_df.collect():
        expected = [
            (*match.span(), match[0]) for match in re.finditer("a+b?", text or "")
        ]
        assert [match[:3] for match in matches] == expected


def test_overlapping_spans_are_merged_on_replacement(spark):
    cases = [
        ("0123456789", [(6, 8), (1, 5), (2, 3), (4, 6)], "0__89"),
        ("😀é﻿x😀", [(0, 2), (4, 5)], "_﻿x_"),
        ("whole", [(0, 5), (0, 5)], "_"),
        ("untouched", [], "untouched"),
        (None, [], None),
    ]
    df = table(
        spark,
        cases,
        "text STRING, cuts ARRAY<STRUCT<start: INT, end: INT>>, want STRING",
    )
    replaced = replace_spans(F.col("text"), F.col("cuts"), lambda span: F.lit("_"))
    assert all(
        actual == expected for actual, expected in df.select(replaced, "want").collect()
    )
