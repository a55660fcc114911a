"""Data quality reports for manually maintained files: invalid dates, unknown statuses, missing names, duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from hirefunnel.functions.cells import is_canonical, normalize_status
from hirefunnel.functions.dates import date_text, iso_date
from hirefunnel.functions.text import clean_text, is_blank, null_to_empty
from hirefunnel.operators.resolution import with_match_keys
from hirefunnel.sources.observations import Sources
from hirefunnel.sources.sheets import is_header
from hirefunnel.vocabulary import CHECKLIST


def profile_status_values(observations: DataFrame) -> DataFrame:
    """Return each distinct raw status with its normalized value and row count.

    Checklist rows are excluded because they have no status.
    """
    with_status = observations.where(col("source") != CHECKLIST)
    value_counts = with_status.groupBy(
        null_to_empty("raw_status").alias("raw_status")
    ).count()
    return value_counts.withColumn(
        "normalized_status", normalize_status("raw_status")
    ).select(
        "raw_status",
        "normalized_status",
        is_canonical("normalized_status").alias("canonical"),
        col("count").alias("row_count"),
    )


def profile_date_values(sheet_rows: DataFrame) -> DataFrame:
    """Return each distinct date string with its parsed value and row count.

    Parsing runs after the aggregation, so each distinct value is parsed only once.
    """
    dated = sheet_rows.where(~is_header() & ~is_blank("date_found"))
    value_counts = dated.groupBy(clean_text("date_found").alias("date_cell")).count()
    return value_counts.withColumn("date_text", date_text("date_cell")).select(
        "date_cell",
        "date_text",
        iso_date("date_text").alias("date_found"),
        col("count").alias("row_count"),
    )


def file_quality(sources: Sources) -> DataFrame:
    """Count lines, retained rows and each type of quality issue per file, including files that yield no rows."""
    file_keys = ["source", "file_id"]
    checks = {
        "nameless_count": isnull("company") | isnull("role"),
        "bad_date_count": isnotnull("date_text") & isnull("date_found"),
        "stray_status_count": ~is_canonical("normalized_status"),
    }
    per_key = (
        with_match_keys(sources.observations())
        .groupBy(*file_keys, "exact_key")
        .agg(
            count("*").alias("kept_count"),
            *[count_if(cond).alias(name) for name, cond in checks.items()]
        )
        .withColumn("repeat_count", col("kept_count") - 1)
    )
    lines = sources.lines().select(*file_keys, lit(1).alias("line_count"))
    counts = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("line_count", "kept_count", *checks, "repeat_count")
    ]
    return (
        lines.unionByName(per_key, allowMissingColumns=True)
        .groupBy(file_keys)
        .agg(*counts)
    )
