"""Column functions for words and lines. Words are delimited by ASCII whitespace."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_into_words(text: Column | str) -> Column:
    """Split text into words. Null text returns an empty array."""
    # Splitting on a single literal character lets the JVM skip the regex engine.
    normalised = null_to_empty(text)
    for character in string.whitespace.replace(" ", ""):
        normalised = F.replace(normalised, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(normalised, " "), "")


def split_into_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null text returns a single empty line."""
    return F.split(null_to_empty(text), "\n")


def has_word(text: Column) -> Column:
    """Check for non-whitespace text. ``ltrim`` stops at the first word, whereas a regex would decode the whole text."""
    return F.ltrim(text, F.lit(string.whitespace)) != ""


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of for every array element that references it."""
    return F.transform(F.array(value), func)[0]
