"""Tests for the tokenizer against tiktoken with the vocabulary's full split pattern."""

from itertools import product

import tiktoken

from zonewatt.functions.text import WHITE_SPACE
from zonewatt.llm.tokens import SPLIT_PATTERN, Tokenizer


def test_token_ids_match_reference_encoding():
    # In this synthetic vocabulary any two bytes merge, so a misplaced split changes the token ids.
    tokens = (
        bytes(token) for size in (1, 2) for token in product(range(256), repeat=size)
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "all", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokenizer = Tokenizer(ranks)
    short_texts = map("".join, product(" \n\xa0s'1", repeat=5))
    whitespace_texts = (
        f"a{''.join(chars)}b" for chars in product(f"{WHITE_SPACE}\x1c\u200b", repeat=3)
    )
    for text in ("", "a <|endoftext|> b", *short_texts, *whitespace_texts):
        expected_ids = reference.encode_ordinary(text)
        assert tokenizer.encode(text) == expected_ids
        assert tokenizer.encode_document(text).tolist() == [
            *expected_ids,
            tokenizer.end_of_text,
        ]
