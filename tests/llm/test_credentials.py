import re
from collections import Counter

from pinproof.llm.credentials import find_secrets
from tests.llm.corpus import Writer, documents, with_edge_case_rows

# All credentials in this file are fake test values.
ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "Made+Up/Key0" * 3
FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "Passwd",
        "secret",
        " = ",
        ":",
        "=",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "ſecret=",
    ),
    *(
        "abc",
        "abcdefgh",
        "AKIA",
        "AKIA0",
        ACCESS_ID,
        "0123456789abcdef",
        "0123456789abcdeF",
    ),
]


def base_spans(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    return sorted(
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def test_base_spans_match_reference_regex_scan(spark):
    rng = Writer().random
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)]
    texts += [
        "token=secret: abcdefghij",
        "f" * 300_000,
        f"é user=ann {ACCESS_ID} pwd=abc\n" * 4000,
    ]
    rows = with_edge_case_rows(texts)
    actual = Counter(
        (doc_id, *(span[:3] for span in spans if span.base))
        for doc_id, spans in find_secrets(documents(spark, rows)).collect()
    )
    assert actual == Counter((doc_id, *base_spans(text)) for doc_id, text in rows)


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    expected_by_text = {
        "user=ann pwd=abc": ["user=ann", "pwd=abc"],
        "user=ann": [],
        "pwd=abc pass=xyz": [],
        "user=ann host=db.example.org": [],
        "host=db.example.org\npwd=abc": ["host=db.example.org", "pwd=abc"],
        "user=ann\n\npwd=abc": [],
        "user=ann\n[other]\npwd=abc": [],
        "user=ann" + " " * 200 + "pwd=abc": ["user=ann", "pwd=abc"],
        "user=ann" + " " * 201 + "pwd=abc": [],
        RANDOM_KEY: [],
        f"😀 {ACCESS_ID} {RANDOM_KEY}": [RANDOM_KEY],
        "login: ann password: abcdefgh": ["login: ann"],
        "see pg://ann:abc@db.example.org/x": [
            "pg://ann:abc@db.example.org/x",
            "://ann:abc@",
        ],
        f"see https://example.org/?v={RANDOM_KEY}": [],
    }
    texts = list(expected_by_text)
    results = find_secrets(
        documents(spark, [*enumerate(texts), (0, texts[0])])
    ).collect()
    assert len(results) == len(texts) + 1
    for doc_id, spans in results:
        text = texts[doc_id]
        assert [
            text[span.start : span.end] for span in spans if not span.base
        ] == expected_by_text[text]


def test_links_matches_across_entire_config_section(spark):
    settings = "retries=3\n" * 500
    prose = "Nothing is set in this line.\n" * 20
    expected_by_text = {
        f"user=ann\n{settings}pwd=abc": ["user=ann", "pwd=abc"],
        f"[db]\nuser=ann\n{prose}pwd=abc": ["user=ann", "pwd=abc"],
        f"login=bob\r\n[db]\r\nhost=db.example\r\n{prose}token=abcdefgh": [
            "host=db.example"
        ],
        "user: ann\n" + "# a remark\n" * 20_000 + "pwd: abc": ["user: ann", "pwd: abc"],
        f"user=ann\n{settings}[other]\npwd=abc": [],
        f"user=ann\n{settings}host=db.example": [],
        f"user=ann\n{settings}page=https://example.org/?v={RANDOM_KEY}": [],
        f"user=ann\n{prose}pwd=abc\n[other]\n{settings}": [],
    }
    texts = list(expected_by_text)
    results = (
        find_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [
        [texts[doc_id][span.start : span.end] for span in spans if not span.base]
        for doc_id, spans in results
    ] == list(expected_by_text.values())
