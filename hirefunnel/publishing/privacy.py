"""Detect and redact PII in public fields: email addresses, phone numbers, contact names and private notes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    lower,
    size,
    struct,
    trim,
    when,
)

from hirefunnel.functions.dates import age_days
from hirefunnel.functions.funnel import status_or_unknown
from hirefunnel.functions.privacy import has_email, has_phone, is_pasted_note
from hirefunnel.functions.text import empty_to_null
from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.storage.scratch import materialize

PUBLIC_TEXT_FIELDS = ("company", "role", "location", "jd_url")


def _collect_findings(
    df: DataFrame, checks: dict[tuple[str, str], Column]
) -> DataFrame:
    check_results = [
        struct(
            lit(field).alias("field_name"),
            lit(finding).alias("finding"),
            condition.alias("found"),
        )
        for (field, finding), condition in checks.items()
    ]
    return (
        df.select("job_id", inline(array(*check_results))).where("found").drop("found")
    )


def audit_public_fields(jobs: DataFrame, applications: DataFrame) -> DataFrame:
    """Return one row per job, field and type of private data found. The matched text is never returned."""
    public_fields = jobs.select(col("id").alias("job_id"), *PUBLIC_TEXT_FIELDS)
    pattern_checks = {
        **{(field, "email"): has_email(field) for field in PUBLIC_TEXT_FIELDS},
        **{(field, "phone"): has_phone(field) for field in PUBLIC_TEXT_FIELDS},
        ("location", "overlong"): is_pasted_note("location"),
    }

    # Join contacts as rows rather than collecting an array per job, so a job can have any number of them.
    contacts = applications.select(
        "job_id", lower(trim("linkedin_contact")).alias("contact")
    )
    with_contacts = skew_safe_join(
        contacts.where(col("contact") != ""), public_fields, "job_id", how="inner"
    )
    contact_checks = {
        (field, "contact"): lower(field).contains(col("contact"))
        for field in PUBLIC_TEXT_FIELDS
    }
    return _collect_findings(public_fields, pattern_checks).unionByName(
        _collect_findings(with_contacts, contact_checks).distinct()
    )


def redact_private_values(jobs: DataFrame, applications: DataFrame) -> DataFrame:
    """Replace values that fail the audit with '' and add the number redacted per job as ``withheld_count``.

    The audit is materialized eagerly, so it completes before any downstream output can be written.
    """
    flagged = (
        audit_public_fields(jobs, applications)
        .groupBy("job_id")
        .agg(collect_set("field_name"))
        .toDF("id", "withheld")
    )
    withheld = coalesce("withheld", array())
    redacted_cols = {
        name: when(array_contains(withheld, name), "").otherwise(col(name))
        for name in PUBLIC_TEXT_FIELDS
    }
    audited_jobs = jobs.join(materialize(flagged, "privacy-findings"), "id", "left")
    return audited_jobs.withColumns(
        {**redacted_cols, "withheld_count": size(withheld)}
    ).drop("withheld")


def build_sanitized_roles(
    jobs: DataFrame, applications: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the public fields of every job, with values that fail the audit set to null."""
    redacted_jobs = redact_private_values(jobs, applications)
    return redacted_jobs.withColumns(
        {field: empty_to_null(field) for field in PUBLIC_TEXT_FIELDS}
    ).select(
        col("id").alias("job_id"),
        "date_found",
        "company",
        "role",
        "location",
        status_or_unknown("normalized_status").alias("status"),
        "jd_url",
        age_days("date_found", as_of).alias("age_days"),
        "withheld_count",
    )
