"""Tokenization with a public byte-level BPE vocabulary, loaded once and serialized to tasks."""

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

from zonewatt.functions.text import WHITE_SPACE

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that the vocabulary expects before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Lookahead requires a slow, backtracking regex engine. Here it only splits the last character off a
# whitespace run, so text is pre-split at those positions and matched without the lookahead.
_PLAIN_PATTERN = SPLIT_PATTERN.replace(r"|\s+(?!\S)", "")
_END_OF_GAP = re.compile(f"[{WHITE_SPACE}][{WHITE_SPACE}][^{WHITE_SPACE}]")
# BPE merging is quadratic in the length of an unbroken run, so text is encoded in chunks.
_STRETCH_CHARS = 8_192
_WHOLE_WORDS = re.compile(r".*\S(?= )", re.DOTALL)


class Tokenizer:
    """BPE tokenizer with three special token ids after the vocabulary to delimit texts and turns.

    Input never encodes to a special token, so a document cannot inject a text or turn boundary.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self.end_of_text, self.turn_start, self.turn_end = range(
            len(ranks), len(ranks) + 3
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``.tiktoken`` rank file, defaulting to the one in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a rank file, or set TOKENIZER_DIR to its folder"
            )
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, rank_file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def __reduce__(self):
        return Tokenizer, (self._ranks,)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        # With no special tokens defined, tiktoken would stop at every character to look for one.
        special_tokens = {"<|endoftext|>": self.end_of_text}
        return tiktoken.Encoding(
            "corpus",
            pat_str=_PLAIN_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=special_tokens,
        )

    def encode(self, text: str) -> list[int]:
        """Encode a text in chunks, splitting at word boundaries so tokenization is unaffected.

        Only a run of thousands of characters without a space is split at the chunk size limit.
        """
        ids = []
        for chunk in _stretches(text):
            ids += self._encoding.encode_ordinary(chunk)
        return ids

    def encode_document(self, text: str) -> np.ndarray:
        """Return the :meth:`encode` ids plus end-of-text, avoiding a Python object per token."""
        encode = self._encoding.encode_to_numpy
        encoded_chunks = [
            encode(chunk, disallowed_special=()) for chunk in _stretches(text)
        ]
        return np.concatenate(
            [*encoded_chunks, np.array([self.end_of_text], np.uint32)]
        )

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text, skipping special tokens."""
        return self._encoding.decode(
            [token for token in ids if token < self.end_of_text]
        )


def _stretches(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        stop = start + _STRETCH_CHARS
        if stop < len(text) and (words_match := _WHOLE_WORDS.match(text, start, stop)):
            stop = words_match.end()
        for boundary in [
            *(m.start() + 1 for m in _END_OF_GAP.finditer(text, start, stop)),
            stop,
        ]:
            yield text[start:boundary]
            start = boundary
