"""Detect PII and private notes in published fields."""

from pyspark.sql import Column
from pyspark.sql.functions import length, when

from hirefunnel.functions.text import as_column
from hirefunnel.settings import MAX_PUBLIC_LOCATION_LENGTH

# Detection only needs one character before the '@', which avoids costly backtracking on long words.
_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2}"
_PHONE_PATTERN = r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"


def has_email(text: Column | str) -> Column:
    text = as_column(text)
    return text.contains("@") & text.rlike(_EMAIL_PATTERN)


def has_phone(text: Column | str) -> Column:
    return as_column(text).rlike(_PHONE_PATTERN)


def is_pasted_note(location: Column | str) -> Column:
    """Flag overly long locations. Locations are extracted from notes, so a long one is likely a full private note."""
    return length(location) > MAX_PUBLIC_LOCATION_LENGTH


def public_location(location: Column | str) -> Column:
    """Return the location for publishing, or null if it is empty or likely a private note."""
    location = as_column(location)
    return when((location != "") & ~is_pasted_note(location), location)
