"""Vectorized application of a byte-level BPE tokenizer's merges to batches of words.

Letter-only words need no pre-tokenization, only BPE merges. Words with the same number of symbols
are stacked into a matrix, and each step merges the highest-priority pair in every row.
"""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from pinproof.llm.token_arrays import ID_TYPE, Tokens, sizes_to_offsets, from_binary

_MAX_WORD_LENGTH = 48


class WordMerger:
    """BPE encoder for fragments of ``letters`` with an optional leading space (see ``accepts``).

    ``alphabet`` maps each byte value to the character that represents it in the vocabulary.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer, letters: str, alphabet: str):
        model = json.loads(tokenizer.to_str())["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner, self._last = (
            np.array([vocab.get(symbol + end, 0) for symbol in alphabet])
            for end in ("", suffix)
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]]
        )
        self._merged = np.array(
            [vocab.get(left + right, 0) for left, right in model["merges"]]
        )

        def tokenize(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        self._lowers = tokenize("A") == tokenize("a")
        self._dropped = "".join(
            char for char in " \n" if tokenize(f"{char}a") == tokenize("a")
        )
        self._pattern = rf"^[ {self._dropped}]?[{letters}]+$"

    def accepts(self, fragments: pa.Array) -> np.ndarray:
        is_word = pc.match_substring_regex(fragments, self._pattern).to_numpy(
            zero_copy_only=False
        )
        return is_word & (pc.binary_length(fragments).to_numpy() <= _MAX_WORD_LENGTH)

    def encode(self, words: pa.Array) -> Tokens:
        words = pc.ascii_ltrim(
            pc.utf8_lower(words) if self._lowers else words, self._dropped
        )
        data, bounds = from_binary(words)
        symbols = self._inner[data]
        lengths = np.diff(bounds)
        symbols[bounds[1:] - 1] = self._last[data[bounds[1:] - 1]]

        token_counts = np.zeros_like(lengths)
        finished = []
        word_indices = np.empty(0, np.int64)
        rows = np.empty((0, lengths.max(initial=0)), np.int64)
        for width in range(rows.shape[1], 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            word_indices = np.concatenate([word_indices, new_indices])
            rows = np.concatenate(
                [rows, symbols[bounds[new_indices, None] + np.arange(width)]]
            )
            is_done, merged_rows = self._merge_once(rows)
            finished.append((word_indices[is_done], rows[is_done]))
            token_counts[word_indices[is_done]] = width
            word_indices = word_indices[~is_done]
            rows = merged_rows

        tokens = Tokens(
            np.empty(token_counts.sum(), ID_TYPE), sizes_to_offsets(token_counts)
        )
        for word_indices, rows in finished:
            tokens.ids[tokens.bounds[word_indices, None] + np.arange(rows.shape[1])] = (
                rows
            )
        return tokens

    def _merge_once(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the highest-priority pair in each row, taking the leftmost on ties.

        Return a mask of the rows with no mergeable pair, and the remaining rows after merging.
        """
        if rows.shape[1] == 1:
            return np.ones(len(rows), dtype=bool), rows[:0]
        pairs = rows[:, :-1] << 32 | rows[:, 1:]
        # Unknown pairs get rank -1, which sorts last when viewed as unsigned.
        ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
        positions = ranks.view(np.uint64).argmin(axis=1)
        best_ranks = ranks[np.arange(len(rows)), positions]
        is_done = best_ranks < 0
        rows = rows[~is_done]
        positions = positions[~is_done]
        merged_rows = np.where(
            np.arange(pairs.shape[1]) < positions[:, None], rows[:, :-1], rows[:, 1:]
        )
        merged_rows[np.arange(len(rows)), positions] = self._merged[
            best_ranks[~is_done]
        ]
        return is_done, merged_rows
