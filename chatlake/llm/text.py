"""Word splitting shared by the corpus operators.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters between words, as a regular-expression class body.
SPACES = r"\x20\x09-\x0D"


def spaced(text: Column) -> Column:
    """``text`` with a blank for every character between words, one for one; "" for NULL.

    Plain replacements and a split at single blanks run several times faster than a split
    at a regular expression.
    """
    out = F.coalesce(text, F.lit(""))
    for c in "\t\n\x0b\x0c\r":
        out = F.replace(out, F.lit(c), F.lit(" "))
    return out


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a NULL, empty or blank text."""
    return F.array_remove(F.split(spaced(text), " "), "")


def count_words(text: Column) -> Column:
    """The number of words of ``text`` as a long; 0 for a NULL text."""
    return F.size(words(text)).cast("long")
