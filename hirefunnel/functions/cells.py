"""Parse statuses, scores, links and check marks from cleaned cells."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    try_element_at,
)

from hirefunnel.functions.text import as_column, clean_text, null_to_empty
from hirefunnel.vocabulary import CANONICAL_STATUSES, STATUS_ALIASES


def translate(value: Column, mapping: dict[str, str]) -> Column:
    """Map values by exact match against a small dictionary, leaving unmapped values unchanged."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(lookup_map, value), value)


def normalize_status(cell: Column | str) -> Column:
    """Return the canonical status of a cleaned cell. Unrecognized values are only lowercased."""
    return translate(lower(null_to_empty(cell)), STATUS_ALIASES)


def is_canonical(status: Column | str) -> Column:
    return as_column(status).isin(*CANONICAL_STATUSES)


def parse_score(cell: Column | str) -> Column:
    """Extract the first unsigned number in the cell. Scales are ignored, so '8/10' parses as 8."""
    return regexp_extract(cell, r"[0-9]+(?:\.[0-9]+)?", 0).try_cast("double")


def link_target(cell: Column | str) -> Column:
    """Extract the target of the first Markdown link in the cell."""
    return clean_text(regexp_extract(cell, r"\]\(([^)]+)\)", 1))


def checkmark_flag(cell: Column | str) -> Column:
    """Return 1 if the cell contains a check mark, otherwise 0."""
    return null_to_empty(cell).contains("✅").cast("int")


def is_link(url: Column | str) -> Column:
    """Check whether the value is a job posting URL rather than a manually entered placeholder."""
    return as_column(url).startswith("http")
