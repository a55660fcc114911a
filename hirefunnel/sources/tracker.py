"""Parse Markdown tables with rows like ``| 7 | date | company | role | score | status | PDF | report | notes |``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    get,
    greatest,
    lit,
    size,
    split,
    when,
)

from hirefunnel.functions.cells import (
    checkmark_flag,
    link_target,
    normalize_status,
    parse_score,
)
from hirefunnel.functions.dates import date_text, iso_date
from hirefunnel.functions.locations import places_in_notes
from hirefunnel.functions.text import WHITESPACE_PATTERN, clean_text, is_blank

# The cells between the row number and the notes.
_CELL_COLUMNS = (
    "date_cell",
    "company",
    "role",
    "score_cell",
    "raw_status",
    "pdf_cell",
    "report_cell",
)

# After splitting on pipes, index 0 is the empty string before the leading pipe and index 1 is the row number.
_FIRST_CELL_INDEX = 2
_FIRST_NOTE_INDEX = _FIRST_CELL_INDEX + len(_CELL_COLUMNS)


def drop_reason() -> Column:
    """Return the reason a line is dropped, or null for a valid data row."""
    line = col("line_text")
    return (
        when(is_blank(line), "blank")
        .when(~line.startswith("|"), "not_item")
        .when(~line.rlike(rf"\A(?:[^|]*+\|){{{_FIRST_NOTE_INDEX}}}"), "too_few_fields")
        .when(
            ~line.rlike(
                rf"\A\|{WHITESPACE_PATTERN}*+[+-]?[0-9]++{WHITESPACE_PATTERN}*+\|"
            ),
            "bad_number",
        )
    )


def split_cells(tracker_lines: DataFrame) -> DataFrame:
    """Split data rows into cleaned cells. Pipes cannot be escaped, and text after the last pipe is discarded."""
    tokenized = tracker_lines.where(drop_reason().isNull()).withColumn(
        "pieces", split("line_text", r"\|")
    )
    notes = F.slice(
        "pieces",
        _FIRST_NOTE_INDEX + 1,
        greatest(size("pieces") - _FIRST_NOTE_INDEX - 1, lit(0)),
    )
    return tokenized.select(
        "file_id",
        "line_no",
        *[
            clean_text(get("pieces", index)).alias(name)
            for index, name in enumerate(_CELL_COLUMNS, _FIRST_CELL_INDEX)
        ],
        clean_text(array_join(notes, " | ")).alias("notes"),
    )


def parse(tracker_lines: DataFrame) -> DataFrame:
    """Parse tracker lines into typed rows. The table has no location column, so it is extracted from the notes."""
    cells = split_cells(tracker_lines).withColumn("date_text", date_text("date_cell"))
    return cells.select(
        "file_id",
        "line_no",
        "date_text",
        iso_date("date_text").alias("date_found"),
        "company",
        "role",
        get(places_in_notes("notes"), 0).alias("location"),
        parse_score("score_cell").alias("score"),
        "raw_status",
        normalize_status("raw_status").alias("normalized_status"),
        checkmark_flag("pdf_cell").alias("pdf_ready"),
        link_target("report_cell").alias("report_path"),
        "notes",
    )


def extract_locations(tracker_lines: DataFrame) -> DataFrame:
    """Extract the first location from each row's notes. ``explode`` drops rows without one, avoiding a second search."""
    first_location = F.slice(places_in_notes("notes"), 1, 1)
    return split_cells(tracker_lines).select(
        "file_id", "line_no", explode(first_location).alias("location")
    )
