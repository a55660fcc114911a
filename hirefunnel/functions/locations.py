"""Extract locations from notes, flag remote jobs and map locations to regions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, split, transform, trim, when

from hirefunnel.functions.cells import translate
from hirefunnel.functions.text import (
    build_alternation_pattern,
    contains_any,
    is_blank,
    null_to_empty,
    strip_space,
)
from hirefunnel.vocabulary import NON_LOCATION_PREFIXES, LOCATION_KEYWORDS, REGIONS


def names_a_place(note: Column | str) -> Column:
    """Check whether a trimmed note contains a location keyword and does not start with a non-location prefix."""
    return contains_any(note, LOCATION_KEYWORDS) & ~lower(note).rlike(
        r"\A" + build_alternation_pattern(NON_LOCATION_PREFIXES)
    )


def places_in_notes(notes: Column | str) -> Column:
    """Split pipe-separated notes and return the full text of those that mention a location, in order."""
    return F.filter(
        transform(split(notes, r"\|"), lambda note: trim(note)), names_a_place
    )


def is_remote(location: Column | str) -> Column:
    return lower(null_to_empty(location)).contains("remote")


def remote_flag(location: Column | str) -> Column:
    return is_remote(location).cast("int")


def region(location: Column | str) -> Column:
    """Map a location to its reporting region, falling back to the location itself if it is unmapped."""
    region_by_location = {
        alias: name for name, aliases in REGIONS.items() for alias in aliases
    }
    return (
        when(is_blank(location), "Unknown")
        .when(is_remote(location), "Remote")
        .otherwise(translate(strip_space(location), region_by_location))
    )
