"""Tokenizers and token-array transforms as built-in Spark expressions.

Everything here stays inside the JVM (whole-stage codegen), so tokenizing a
corpus is a narrow, map-only step that scales with the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: Java's \s (space, \t, \n,
# \x0b, \f, \r), every Unicode space separator (\p{Z}: no-break, ideographic,
# line and paragraph separators and the other spaces), the information
# separators U+001C..U+001F and NEXT LINE U+0085.
_SPACE_CLASS = r"\s\p{Z}\x0b\x1c-\x1f\x85"

# Runs of two or more letters, digits or underscores (the naive Bayes tokens).
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Maximal runs of non-whitespace characters (the LSTM training tokens).
WHITESPACE_PATTERN = rf"[^{_SPACE_CLASS}]+"
# Word runs, or any single character that is neither a word character nor
# whitespace (the CNN and scoring tokens).
PUNCT_PATTERN = rf"[\p{{L}}\p{{N}}_]+|[^\p{{L}}\p{{N}}_{_SPACE_CLASS}]"

NA_TEXT = "nan"
PAD = "<pad>"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_missing_text(text: str | Column, fill: str = NA_TEXT, markers: Iterable[str] = ()) -> Column:
    """A null text becomes ``fill``; texts listed in ``markers`` too (opt-in)."""
    col = _col(text)
    markers = list(markers)
    if markers:
        col = F.when(col.isin(markers), F.lit(None)).otherwise(col)
    return F.coalesce(col, F.lit(fill))


def _extract_all(text: str | Column, pattern: str) -> Column:
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def word_tokens(text: str | Column) -> Column:
    """Runs of 2+ Unicode letters, digits or underscores; case kept; null stays null."""
    return _extract_all(text, WORD_PATTERN)


def whitespace_tokens(text: str | Column) -> Column:
    """Maximal runs of non-whitespace characters; null stays null, blank gives []."""
    return _extract_all(text, WHITESPACE_PATTERN)


def punct_tokens(text: str | Column) -> Column:
    """Word runs and single other non-space characters, in text order."""
    return _extract_all(text, PUNCT_PATTERN)


def lowercase_tokens(tokens: str | Column) -> Column:
    """Lower-case every token; the token count never changes."""
    return F.transform(_col(tokens), lambda t: F.lower(t))


def remove_words(tokens: str | Column, words: Iterable[str]) -> Column:
    """Drop tokens equal to one of ``words`` (case-sensitive), keeping order and repeats.

    The stop list is a small, fixed set, so it travels in the plan, as a hash lookup.
    """
    stop = sorted(set(words))
    if not stop:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(stop))


def pad_to_min(tokens: str | Column, min_len: int = 5, pad: str = PAD) -> Column:
    """Append ``pad`` until the list has ``min_len`` items; never truncates."""
    col = _col(tokens)
    missing = F.greatest(F.lit(min_len) - F.size(col), F.lit(0))
    return F.concat(col, F.array_repeat(F.lit(pad), missing))
