"""Parse raw spreadsheet rows consisting of ten string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lower, when

from hirefunnel.functions.cells import normalize_status
from hirefunnel.functions.dates import date_text, iso_date
from hirefunnel.functions.text import clean_text, is_blank
from hirefunnel.schemas import SHEET_COLUMNS


def is_header() -> Column:
    return col("line_no") <= 1


def _has_no_identifying_fields() -> Column:
    return is_blank("company") & is_blank("role") & is_blank("location")


def drop_reason() -> Column:
    """Return the reason :func:`parse` drops a raw row, or null for a valid row."""
    missing_fields_reason = when(
        is_blank(concat_ws("", *SHEET_COLUMNS)), "blank"
    ).otherwise("no_identity")
    return when(is_header(), "header").when(
        _has_no_identifying_fields(), missing_fields_reason
    )


def parse(sheet_rows: DataFrame) -> DataFrame:
    """Clean and cast the non-header rows that have a company, role or location."""
    cleaned = sheet_rows.where(~is_header() & ~_has_no_identifying_fields()).select(
        "file_id", "line_no", *[clean_text(name).alias(name) for name in SHEET_COLUMNS]
    )
    return cleaned.withColumn("date_text", date_text("date_found")).select(
        "file_id",
        "line_no",
        "date_text",
        iso_date("date_text").alias("date_found"),
        "company",
        "role",
        "location",
        "oa_status",
        "interview_status",
        "raw_status",
        normalize_status("raw_status").alias("normalized_status"),
        "linkedin_contact",
        lower("linkedin_status").alias("linkedin_status"),
        "jd_url",
    )
