"""Tokenising and lexicon scoring of short posts.

A token is a maximal run of lower-case ASCII letters and digits, optionally
joined by single hyphens, found in the lower-cased text: ``#COVID19`` holds
``covid19`` and ``covid-19`` stays one token, while ``post-pandemic`` is one
token that is not ``pandemic``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[a-z0-9]+(?:-[a-z0-9]+)*"

# Everything before the first sentence end ('.', '!' or '?'); line breaks included.
FIRST_SENTENCE_PATTERN = r"^[^.!?]*"

# Names of the five sentiment classes, 0 to 4.
SENTIMENT_LABELS = ["Very Negative", "Negative", "Neutral", "Positive", "Very Positive"]

# Terms the post feed is filtered on.
PANDEMIC_TERMS = ["covid19", "covid-19", "coronavirus", "pandemic"]


def tokens(text: Column) -> Column:
    """Array of tokens of ``text`` in order, repeats kept; null for null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def first_sentence(text: Column) -> Column:
    """Text up to (not including) the first '.', '!' or '?', else the whole text."""
    return F.regexp_extract(text, FIRST_SENTENCE_PATTERN, 0)


def term_array(terms: Iterable[str]) -> Column:
    return F.array(*[F.lit(t) for t in terms])


def mentions_any(token_array: Column, terms: Iterable[str]) -> Column:
    """True when any term is one of the tokens (false for an empty token list)."""
    return F.arrays_overlap(token_array, term_array(terms))


def matched_terms(token_array: Column, terms: Iterable[str]) -> Column:
    """Distinct terms present among the tokens, sorted ascending."""
    return F.array_sort(F.array_intersect(term_array(terms), token_array))


def sentiment_label(klass: Column) -> Column:
    """Name of a class 0-4; ``None`` (the text) for a missing class."""
    labels = F.array(*[F.lit(x) for x in SENTIMENT_LABELS])
    return F.coalesce(F.get(labels, klass), F.lit("None"))
