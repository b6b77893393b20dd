"""Expressions for cleaning and matching free text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def strip_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Null becomes an empty string."""
    return F.btrim(or_empty(text), F.lit(WHITESPACE))


def clean_name(name: Column | str) -> Column:
    """Normalize a name for matching: lowercase it, remove whitespace and use ASCII parentheses."""
    return F.translate(F.lower(name), "（）" + WHITESPACE, "()")


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Avoids `$`, which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def char_ngrams(text: Column, n: int) -> Column:
    """Return the distinct character n-grams. A string shorter than `n` yields only itself."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.array_distinct(
        F.transform(starts, lambda start: F.substring(text, start, n))
    )


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    literals = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*literals), key)
