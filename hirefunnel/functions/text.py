"""Normalization and matching helpers for manually entered text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    sort_array,
    split,
    trim,
    when,
)

# Java's \s does not match no-break and ideographic spaces, which are common in pasted text.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    return null_to_empty(text) != ""


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or all whitespace, stopping at the first non-whitespace character."""
    return null_to_empty(text).rlike(rf"\A{WHITESPACE_PATTERN}*+\z")


def clean_text(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim. Return null if the result is empty."""
    text = as_column(text)
    # Fast path: most cells are already clean ASCII, and checking is much cheaper than a regex replace.
    is_clean = text.rlike(r"\A[ -~]*+\z") & ~text.contains("  ")
    return empty_to_null(
        trim(
            when(is_clean, text).otherwise(
                regexp_replace(text, f"{WHITESPACE_PATTERN}+", " ")
            )
        )
    )


def strip_space(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, leaving inner whitespace unchanged."""
    return regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}+|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def slugify(text: Column | str) -> Column:
    """Convert text to lowercase ASCII words joined by hyphens. Null and entirely non-Latin text return ''."""
    return btrim(
        regexp_replace(lower(null_to_empty(text)), r"\P{Alnum}+", "-"), lit("-")
    )


def slug_words(slug: Column | str) -> Column:
    """Return the distinct words of a slug, sorted for order-insensitive comparison."""
    return sort_array(array_distinct(array_remove(split(slug, "-"), "")))


def build_alternation_pattern(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words literally. It never matches if ``words`` is empty."""
    return "(?:" + ("|".join(map(re.escape, words)) or "(?!)") + ")"


def contains_any(text: Column | str, words: Iterable[str]) -> Column:
    """Check whether the lowercased text contains any of the words as a substring."""
    return lower(null_to_empty(text)).rlike(build_alternation_pattern(words))
