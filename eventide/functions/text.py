"""Tokenizers for the word-count jobs.

Two token rules are used across the jobs:

- word tokens: lower-case the whole text, split on runs of characters other
  than ASCII letters, digits and underscore, drop empty tokens. Punctuation
  never joins a word and non-ASCII letters separate words ('café' -> 'caf').
- white-space tokens: split on runs of white space (space, tab, line feed,
  carriage return, form feed, vertical tab), drop empty tokens; punctuation
  stays attached ('word,' differs from 'word'). Case folding is optional.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

NON_WORD = r"[^A-Za-z0-9_]+"
WHITE_SPACE = "[ \\t\\n\\r\\f\\x0B]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _non_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def word_tokens(text) -> Column:
    """Array of word tokens of ``text`` (lower-cased, split on non-word characters)."""
    return _non_empty(F.split(F.lower(_col(text)), NON_WORD))


def whitespace_tokens(text, lower: bool = True) -> Column:
    """Array of white-space separated tokens of ``text``, optionally lower-cased."""
    t = _col(text)
    if lower:
        t = F.lower(t)
    return _non_empty(F.split(t, WHITE_SPACE))


def explode_tokens(df, tokens: Column, word_col: str = "word", keep=()):
    """One row per token; ``keep`` names input columns carried along."""
    return df.select(*keep, F.explode(tokens).alias(word_col))


def explode_tokens_with_position(df, tokens: Column, word_col: str = "word", keep=()):
    """One row per token with its 1-based position among the line's kept tokens."""
    return df.select(*keep, F.posexplode(tokens).alias("pos0", word_col)).select(
        *keep, (F.col("pos0") + 1).cast("int").alias("position"), word_col)
