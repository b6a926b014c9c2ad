"""Tests that encoding with cached fragments yields the same ids as the tokenizer libraries."""

import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pinproof.llm import tokenizing
from pinproof.llm.tokenizing import load_tokenizer

BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,;:!?'aZs9éİΣя×́  \u0085▁\x00\x1c中😀",
    *("  ", "'ll", "word", "<|endoftext|>", "<s>", "<0x41>", "...", "\n\n"),
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@cache
def library_encoder(name: str, plain_specials: bool = False):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_texts(encoder: tokenizing.Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [BYTES, PIECES, WORDS])
def test_fragment_encoding_matches_full_text_encoding(name):
    encoder = load_tokenizer(name)
    assert encoder.may_cut and (name == PIECES or encoder.merger)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(TEXTS, max_size=6))
    def assert_matches_library(texts):
        assert encode_texts(encoder, texts) == list(map(library_encoder(name), texts))

    assert_matches_library()


@pytest.mark.parametrize("name", [BYTES, PIECES, WORDS])
def test_sample_document_token_ids_match_library(tiny_dir, name):
    texts = pq.read_table(f"{tiny_dir}/documents.parquet")["text"].to_pylist()
    texts += [" ".join(letter * n for letter in "aéЯ" for n in range(60))]
    assert encode_texts(load_tokenizer(name), texts) == list(
        map(library_encoder(name), texts)
    )


def test_splitting_is_disabled_when_it_would_change_token_ids(tmp_path):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTES).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    encoder = load_tokenizer("spaced.json", str(tmp_path))
    assert not encoder.may_cut
    assert encode_texts(encoder, ["One, two.", ""]) == [
        library_encoder(BYTES)(" One, two."),
        [],
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 0)
    encoder = load_tokenizer(PIECES)
    for text in ("red green", "green blue red"):
        assert encode_texts(encoder, [text]) == [library_encoder(PIECES)(text)]
