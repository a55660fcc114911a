"""Slug-based match and blocking keys for identifying rows that refer to the same job opening."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, left, length, substring_index

from hirefunnel.functions.text import empty_to_null

SEPARATOR = "::"


def exact_key(
    company_slug: Column | str, role_slug: Column | str, place_slug: Column | str
) -> Column:
    """Build the ``company::role::place`` key, omitting empty components."""
    return concat_ws(
        SEPARATOR, *map(empty_to_null, (company_slug, role_slug, place_slug))
    )


def match_prefix(company_slug: Column | str, role_slug: Column | str) -> Column:
    """Build the ``company::role`` prefix, keeping empty components."""
    return concat_ws(SEPARATOR, company_slug, role_slug)


def blocking_key(key: Column | str) -> Column:
    """Return the key's first component, normally the company. Keys in different blocks never match."""
    return substring_index(key, SEPARATOR, 1)


def sub_blocking_key(key: Column | str) -> Column:
    """Extend the blocking key by the next component's first character. Title prefixes match only within a sub-block."""
    return left(key, length(blocking_key(key)) + len(SEPARATOR) + 1)
