"""Fast executor-side batch tokenization of full texts with a pretrained tokenizer.

Most words in a corpus repeat, so texts are split at boundaries no token can span. Each distinct
fragment is encoded once and its ids are reused for every occurrence. Each optimisation is validated
at load time and disabled if it would change the tokenizer's output.
"""

import os
import unicodedata
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from pinproof.llm.token_arrays import (
    ID_TYPE,
    Tokens,
    prepend_space,
    as_binary,
    from_binary,
    concat_parts,
)
from pinproof.llm.word_merging import WordMerger
from pinproof.storage import files

_REMEMBERED_BYTES = 96 << 20
_BYTES_PER_ENTRY = 130
_TEXTS_PER_CALL = 512
# One- and two-byte Latin, Greek and Cyrillic letters that remain letters after normalisation.
_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x530))
    if letter.lower().isalpha() and unicodedata.is_normalized("NFC", letter)
)
_PROBE_TEXT = "Two  words,\n\nthree.\nIt's 1984!? Éé; ωΣ: да. \tEnd \n " + "".join(
    f"{letter}a{letter} " for letter in _LETTERS
)


def load_tokenizer(
    name: str, folder: str | None = None, plain_specials: bool = False
) -> "Encoder":
    """Load a ``tokenizers`` JSON file or a SentencePiece model, by default from TOKENIZER_DIR.

    With ``plain_specials``, special token strings are encoded as plain text, as SentencePiece
    always does. The encoder is serialized with each task, so executors do not need the file.
    """
    model_bytes = files.read_bytes(f"{folder or os.environ['TOKENIZER_DIR']}/{name}")
    if name.endswith(".json"):
        return _JsonEncoder(model_bytes, plain_specials)
    return _SentencePieceEncoder(model_bytes)


class Encoder(ABC):
    """Batch encoder that matches the underlying library's ids, without adding special tokens."""

    # Whether the tokenizer automatically adds a prefix space to each text.
    adds_space = False

    def __init__(self, token_bytes: Sequence[bytes], merger: WordMerger | None = None):
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self._ends_in_letter = _build_letter_suffix_mask()
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        self.merger = merger
        if merger and not self._passes_probe():
            self.merger = None
        is_split_safe = (
            len(self._cuts(*from_binary(self.spellings))) == len(token_bytes) + 1
        )
        self.may_cut = is_split_safe and self._passes_probe()

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize texts, which must be non-null. Memory use grows with their total length."""
        if self.may_cut:
            return self._by_fragments(texts)
        return _flatten_tokens(self._whole(texts.cast(pa.large_string()).to_pylist()))

    def spell(self, tokens: Tokens) -> pa.LargeBinaryArray:
        """Decode each text's tokens to bytes."""
        return concat_parts(self.spellings.take(tokens.ids), tokens.bounds)

    @abstractmethod
    def _whole(self, texts: list[str]) -> Iterable[list[int]]:
        """Encode full texts with the underlying library."""

    def _inner(self, fragments: list[str]) -> Iterable[list[int]]:
        """Encode mid-text fragments with the underlying library."""
        return self._whole(fragments)

    def _passes_probe(self) -> bool:
        return [self._by_fragments(pa.array([_PROBE_TEXT])).ids.tolist()] == list(
            self._whole([_PROBE_TEXT])
        )

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return split offsets: text bounds, whitespace after a word, punctuation after a letter."""
        is_split = np.zeros(len(data) + 1, dtype=bool)
        candidates = np.flatnonzero(_build_byte_mask(b" \n.,;:!?")[data[2:]]) + 2
        prev_bytes = data[candidates - 1]
        is_split[candidates] = self._ends_in_letter[
            data[candidates - 2], prev_bytes
        ] | (
            _build_byte_mask(b" \n")[data[candidates]]
            & _build_byte_mask(range(0x21, 0x7F))[prev_bytes]
        )
        is_split[bounds] = True
        return np.flatnonzero(is_split)

    def _by_fragments(self, texts: pa.Array) -> Tokens:
        data, bounds = from_binary(prepend_space(texts) if self.adds_space else texts)
        split_offsets = self._cuts(data, bounds)
        fragments = pc.dictionary_encode(as_binary(data, split_offsets))
        distinct = fragments.dictionary.cast(pa.large_string())
        indices = fragments.indices
        is_word = (
            self.merger.accepts(distinct)
            if self.merger
            else np.zeros(len(distinct), bool)
        )
        encoded = self._look_up(
            distinct.filter(~is_word).to_numpy(zero_copy_only=False)
        )
        if is_word.any():
            encoded_words = as_binary(*self.merger.encode(distinct.filter(is_word)))
            order = (
                np.where(is_word, len(encoded) + is_word.cumsum(), (~is_word).cumsum())
                - 1
            )
            encoded = pa.concat_arrays([encoded, encoded_words]).take(order)
        ids, offsets = from_binary(encoded.take(indices), ID_TYPE)
        return Tokens(ids, offsets[np.searchsorted(split_offsets, bounds)])

    def _look_up(self, fragments: Sequence[str]) -> pa.LargeBinaryArray:
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        cache = self._known
        if misses := [fragment for fragment in fragments if fragment not in cache]:
            ids = as_binary(*_flatten_tokens(self._inner(misses)))
            cache.update(zip(misses, ids.to_numpy(zero_copy_only=False), strict=True))
            self._known_bytes += (
                ids.nbytes + sum(map(len, misses)) + _BYTES_PER_ENTRY * len(misses)
            )
        return pa.array([cache[fragment] for fragment in fragments], pa.large_binary())


class _JsonEncoder(Encoder):
    def __init__(self, model_bytes: bytes, plain_specials: bool):
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._plain_specials = plain_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        alphabet = _byte_alphabet()
        byte_decoder = {ord(symbol): byte for byte, symbol in enumerate(alphabet)}
        vocab = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        is_bpe = isinstance(tokenizer.model, tokenizers.models.BPE)
        super().__init__(
            [
                (token or "").translate(byte_decoder).encode("latin-1", "replace")
                for token in vocab
            ],
            WordMerger(tokenizer, _LETTERS, alphabet) if is_bpe else None,
        )

    def _whole(self, texts: list[str]) -> Iterator[list[int]]:
        # Each task has one core, so library threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Reapply this setting because it is lost when the tokenizer is serialized for a task.
        self._tokenizer.encode_special_tokens = self._plain_specials
        for batch in batched(texts, _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            ):
                yield encoding.ids


class _SentencePieceEncoder(Encoder):
    def __init__(self, model_bytes: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        token_bytes = list(map(self._spelling, range(self._model.get_piece_size())))
        self.adds_space = token_bytes[self._model.encode("a")[0]].startswith(b" ")
        super().__init__(token_bytes)

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace("▁", " ").encode()

    def _whole(self, texts: list[str]) -> Iterator[list[int]]:
        for batch in batched(texts, _TEXTS_PER_CALL):
            yield from self._model.encode(list(batch), num_threads=1)

    def _inner(self, fragments: list[str]) -> Iterator[list[int]]:
        # Prepend a newline so the automatic prefix space cannot merge with the fragment.
        prefix_len = len(self._model.encode("\n"))
        return (
            ids[prefix_len:]
            for ids in self._whole([f"\n{fragment}" for fragment in fragments])
        )


def _flatten_tokens(encoded: Iterable[list[int]]) -> Tokens:
    ids, bounds = [], [0]
    for token_ids in encoded:
        ids += token_ids
        bounds.append(len(ids))
    return Tokens(np.array(ids, ID_TYPE), np.array(bounds))


def _build_byte_mask(byte_values: Sequence[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _build_letter_suffix_mask() -> np.ndarray:
    """Build a lookup table marking the byte pairs that end in one of ``_LETTERS``."""
    mask = np.zeros((256, 256), dtype=bool)
    for *lead_bytes, last_byte in map(str.encode, _LETTERS):
        mask[lead_bytes or slice(None), last_byte] = True
    return mask


def _byte_alphabet() -> str:
    """Return the byte-level alphabet, which maps unprintable bytes in order to U+0100 and up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    placeholders = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in printable else next(placeholders)) for byte in range(256)
    )
