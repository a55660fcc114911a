"""Manual edits to the store: manually entered applications and status changes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from hirefunnel.analytics.history import latest_change, filter_valid_changes
from hirefunnel.functions.text import clean_text
from hirefunnel.maintenance.rebuild import with_job_columns
from hirefunnel.maintenance.reconcile import next_id
from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.operators.ordering import with_row_numbers
from hirefunnel.schemas import APPLICATIONS, JOBS
from hirefunnel.storage.scratch import materialize, scratch_scope
from hirefunnel.storage.tables import Tables, conform_to_schema

ADDED_ENTRIES = "added_entries"
REFUSED_ENTRIES = "refused_entries"
WINNING_CHANGES = "winning_changes"
UNMATCHED_CHANGES = "unmatched_changes"


def validate_entries(entries: DataFrame, jobs: DataFrame, as_of: datetime) -> DataFrame:
    """Deduplicate and clean the entries, then add the derived job columns and a validation ``outcome``.

    The outcome is 'invalid' if company, role or source is missing, 'exists' if a stored job has the same key,
    'repeat' if an earlier valid entry has the same key, and 'added' otherwise.
    """
    text_columns = {
        name: clean_text(name) for name, dtype in entries.dtypes if dtype == "string"
    }
    cleaned_df = entries.distinct().withColumns(
        {**text_columns, "jd_url": lit(None).cast("string")}
    )
    keyed_df = materialize(with_job_columns(cleaned_df, as_of), "entries")
    is_valid = isnotnull("company") & isnotnull("role") & isnotnull("source")

    # Filter jobs to the entry keys first, so that a small batch does not shuffle the whole table.
    entry_keys = (
        keyed_df.where(is_valid)
        .groupBy("external_key")
        .agg(F.min("entry_id").alias("first_entry_id"))
    )
    existing_keys = (
        skew_safe_join(jobs, entry_keys, "external_key", how="left_semi")
        .select("external_key")
        .distinct()
    )
    key_lookup = entry_keys.join(
        existing_keys.withColumn("is_stored", lit(True)), "external_key", "left"
    )
    outcome = (
        when(~is_valid, "invalid")
        .when(col("is_stored"), "exists")
        .when(col("first_entry_id") < col("entry_id"), "repeat")
        .otherwise("added")
    )
    return skew_safe_join(keyed_df, key_lookup, "external_key").select(
        *keyed_df.columns, outcome.alias("outcome")
    )


def append_entries(store: Tables, entries: DataFrame, as_of: datetime) -> None:
    """Append a job and an application for each accepted entry, and record rejected entries with the reason.

    Both tables are appended to in a single update, without rewriting existing rows. The append is idempotent:
    resubmitted entries are rejected because their keys already exist.
    """
    first_job_id = next_id(store["jobs"])
    first_application_id = next_id(store["applications"])
    default_flags = dict.fromkeys(
        ("pdf_ready", "in_pipeline", "excel_present", "career_ops_present"), lit(0)
    )
    status_columns = dict.fromkeys(
        ("raw_status", "normalized_status", "source_status"), col("app_status")
    )
    application_id = col("job_id") + (first_application_id - first_job_id)

    with scratch_scope(), store.update() as update:
        validated_df = materialize(
            validate_entries(entries, store["jobs"], as_of), "assessed-entries"
        )
        is_added = col("outcome") == "added"
        added_df = with_row_numbers(
            validated_df.where(is_added), ["entry_id"], "job_id", start=first_job_id
        )
        added_df = added_df.withColumns(
            {**default_flags, **status_columns, "application_id": application_id}
        )
        update.append(
            "jobs", conform_to_schema(added_df.withColumn("id", col("job_id")), JOBS)
        )
        update.append(
            "applications",
            conform_to_schema(
                added_df.withColumn("id", col("application_id")), APPLICATIONS
            ),
        )
        update.replace_all(
            {
                ADDED_ENTRIES: added_df.select("entry_id", "outcome", "application_id"),
                REFUSED_ENTRIES: validated_df.where(~is_added).select(
                    *entries.columns, "external_key", "outcome"
                ),
            }
        )


def unmatched_changes(changes: DataFrame, applications: DataFrame) -> DataFrame:
    """Return the distinct valid changes that have no effect because their job has no application."""
    # Ids are small on disk, so Spark would load them all into one hash table. A sort-merge join can spill instead.
    applied_job_ids = applications.select("job_id").hint("merge")
    return skew_safe_join(
        filter_valid_changes(changes), applied_job_ids, "job_id", how="left_anti"
    ).distinct()


def apply_changes(store: Tables, changes: DataFrame) -> None:
    """Set each application's status from the latest change for its job, without normalizing the value.

    ``winning_changes`` stores the latest change per job, and ``unmatched_changes`` those with no application. The
    latest changes from earlier batches are included in the comparison, so a late-arriving older change has no effect.
    """
    applications = store["applications"]
    candidates = filter_valid_changes(changes)
    if WINNING_CHANGES in store:
        candidates = candidates.unionByName(
            store[WINNING_CHANGES], allowMissingColumns=True
        )
    latest_df = (
        candidates.groupBy("job_id").agg(latest_change()).select("job_id", "latest.*")
    )
    with store.update() as update:
        winning_changes = update.replace(WINNING_CHANGES, latest_df)
        status = coalesce("status", "app_status")
        updated_df = applications.join(
            winning_changes.hint("merge"), "job_id", "left"
        ).withColumn("app_status", status)
        update.replace_all(
            {
                "applications": updated_df.select(applications.columns),
                UNMATCHED_CHANGES: unmatched_changes(changes, applications),
            }
        )
