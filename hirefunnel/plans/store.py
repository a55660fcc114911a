"""Jobs that update the existing store or check its integrity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.analytics import integrity
from hirefunnel.maintenance import edits, repair
from hirefunnel.plans.locations import open_output_tables, open_working_copy
from hirefunnel.schemas import STORE_TABLES
from hirefunnel.settings import DEFAULT_AS_OF
from hirefunnel.storage.tables import Tables


def append_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append manually entered applications to the store and return each entry's new IDs or rejection reason."""
    inputs = Tables(spark, data_dir)
    store = open_working_copy(inputs, output_dir, *STORE_TABLES)
    edits.append_entries(store, inputs["new_applications"], as_of)

    jobs_df = store["jobs"].withColumnRenamed("id", "job_id")
    applications_df = store["applications"].withColumnRenamed("id", "application_id")
    added_df = (
        store[edits.ADDED_ENTRIES]
        .join(applications_df, "application_id")
        .join(jobs_df, "job_id")
    )
    rejected_df = store[edits.REFUSED_ENTRIES].select(
        "entry_id", "external_key", "outcome"
    )
    added_outcomes_df = added_df.select(
        *rejected_df.columns, "job_id", "application_id", "app_status"
    )
    return added_outcomes_df.unionByName(rejected_df, allowMissingColumns=True)


def apply_status_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each job's latest status change to its applications and return them with the applied change ID."""
    inputs = Tables(spark, data_dir)
    store = open_working_copy(inputs, output_dir, *STORE_TABLES, edits.WINNING_CHANGES)
    edits.apply_changes(store, inputs["status_changes"])
    updated_df = store["applications"].join(
        store[edits.WINNING_CHANGES].hint("merge"), "job_id", "left"
    )
    return updated_df.select(
        "id", "job_id", "date_applied", "app_status", "source_status", "change_id"
    )


def unmatched_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status changes that cannot be applied because their job has no application."""
    tables = Tables(spark, data_dir)
    unmatched_df = edits.unmatched_changes(
        tables["status_changes"], tables["applications"]
    )
    return unmatched_df.select("change_id", "job_id", "status", "changed_at")


def constraint_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows that violate each primary key, uniqueness, required-value and foreign key constraint.

    The offending IDs are written to the ``violations`` table. Violations do not fail the job.
    """
    tables = Tables(spark, data_dir)
    violations_df = integrity.violations({name: tables[name] for name in STORE_TABLES})
    with open_output_tables(spark, output_dir).update() as update:
        return integrity.violation_summary(update.replace("violations", violations_df))


def repair_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate jobs by key, reassign their applications and skills, quarantine orphans, and return each row's outcome."""
    store = open_working_copy(Tables(spark, data_dir), output_dir, *STORE_TABLES)
    before_repair = Tables(spark, str(store.root))
    repair.repair(store)
    return repair.get_repair_outcomes(before_repair, store)


def jobs_without_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored jobs that no application references. The result is empty after a rebuild."""
    tables = Tables(spark, data_dir)
    return integrity.jobs_without_application(tables["jobs"], tables["applications"])


def status_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications whose status differs from their job's status or its latest status change."""
    tables = Tables(spark, data_dir)
    return integrity.status_disagreements(
        tables["jobs"], tables["applications"], tables["status_changes"]
    )
