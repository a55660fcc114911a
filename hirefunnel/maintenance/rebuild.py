"""Full rebuild of the store from merged records."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirefunnel.functions.dates import timestamp_literal
from hirefunnel.functions.locations import remote_flag
from hirefunnel.operators.ordering import with_row_numbers
from hirefunnel.operators.resolution import with_match_keys
from hirefunnel.schemas import APPLICATIONS, JOBS, SKILLS
from hirefunnel.storage.scratch import materialize, packed_scratch
from hirefunnel.storage.tables import Tables, conform_to_schema, create_empty_table


def with_job_columns(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the derived ``external_key`` and ``remote`` columns, and the run timestamp as ``updated_at``.

    ``external_key`` is built from the merged company, role, location and URL, so it can differ from the
    entity's original key and is not guaranteed to be unique across jobs.
    """
    derived = {
        "external_key": col("exact_key"),
        "remote": remote_flag("location"),
        "updated_at": timestamp_literal(as_of),
    }
    return with_match_keys(df).withColumns(derived).select(*df.columns, *derived)


def records_to_jobs(records: DataFrame, as_of: datetime) -> DataFrame:
    """Convert merged records to job rows without assigning ids. Null company and role become empty strings."""
    return with_job_columns(records, as_of).fillna("", ["company", "role"])


@packed_scratch()
def rebuild(
    store: Tables,
    records: DataFrame,
    as_of: datetime,
    side_tables: Mapping[str, DataFrame] | None = None,
    after_jobs: Callable[[], None] | None = None,
) -> None:
    """Overwrite jobs, applications and skills in a single update. Ids start at 1 in ``first_seen`` order.

    Each record produces one job and one application with the same id. Skills is empty, as no source provides them.
    ``side_tables`` are overwritten in the same update. ``after_jobs`` is called after jobs is written and
    before the other tables are, so that recovery tests can inject a failure there.
    """
    # Materialize first, because the sort samples its input and would run the merge twice.
    # The long key columns are left out of the sort.
    merged_df = materialize(records.drop("entity_key"), "merged-records")
    jobs = records_to_jobs(with_row_numbers(merged_df, ["first_seen"], "id"), as_of)
    application_columns = {
        "job_id": col("id"),
        "date_applied": col("date_found"),
        "app_status": col("normalized_status"),
        "source_status": col("raw_status"),
    }
    tables = {
        "jobs": conform_to_schema(jobs, JOBS),
        "applications": conform_to_schema(
            jobs.withColumns(application_columns), APPLICATIONS
        ),
        "skills": create_empty_table(store.spark, SKILLS),
        **(side_tables or {}),
    }
    with store.update() as update:
        if after_jobs:
            update.replace("jobs", tables.pop("jobs"))
            after_jobs()
        update.replace_all(tables)
