"""Tokenizing and case folding, kept JVM-side so they run inside whole-stage codegen.

A token is a maximal run of characters other than the five word separators:
space, tab, line feed, carriage return and form feed. Every other character,
including vertical tab, no-break space, ideographic space and zero-width space,
belongs to the token. Tokens keep their case and punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate words: space, tab, line feed, carriage return, form feed.
# Passed to the JVM as a regex through a Python string, never through a SQL literal,
# because a SQL literal would read the form-feed escape as the letter f.
SEPARATOR_RUN = "[ \\t\\n\\r\\f]+"


def split_tokens(text: Column) -> Column:
    """The tokens of ``text`` as an array; null, empty and blank text give an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR_RUN), "")


def fold_case(word: Column) -> Column:
    """Full, locale-independent Unicode lower-casing ('İ' becomes two code points)."""
    return F.lower(word)
