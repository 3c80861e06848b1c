"""Column expressions shared by the operators: tokenizers, hash keys and math."""

from wryspark.functions.text import (
    PUNCT_PATTERN,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    fill_missing_text,
    lowercase_tokens,
    pad_to_min,
    punct_tokens,
    remove_words,
    whitespace_tokens,
    word_tokens,
)
from wryspark.functions.hashing import hash_order_key, seeded_normal

__all__ = [
    "PUNCT_PATTERN",
    "WHITESPACE_PATTERN",
    "WORD_PATTERN",
    "fill_missing_text",
    "hash_order_key",
    "lowercase_tokens",
    "pad_to_min",
    "punct_tokens",
    "remove_words",
    "seeded_normal",
    "whitespace_tokens",
    "word_tokens",
]
