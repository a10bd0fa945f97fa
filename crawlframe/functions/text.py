"""Whitespace flattening that makes a page fit on one line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's ASCII ``\s``: space, tab, LF, VT, FF, CR.
ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]{2,}"


def html_single_line(text: Column) -> Column:
    """Collapse white space so the text holds no CR, LF or tab.

    The order matters and is kept exactly: CR and tab each become a space;
    then every run of two or more ASCII white-space characters becomes one
    space; then each remaining LF is deleted.  So ``a\\nb`` becomes ``ab``
    while ``a\\r\\nb`` becomes ``a b``.  Nothing is trimmed, tags and entities
    are untouched, and non-ASCII spaces (NBSP, U+2028) stay.
    """
    step1 = F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\t"), F.lit(" "))
    step2 = F.regexp_replace(step1, ASCII_SPACE_RUN, " ")
    return F.replace(step2, F.lit("\n"), F.lit(""))


def count_char(text: Column, char: str) -> Column:
    """How often one character occurs in a string."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


REPLACEMENT_CHAR = "�"
