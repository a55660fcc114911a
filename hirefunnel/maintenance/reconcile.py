"""Reconcile newly merged records with an existing jobs table on ``external_key``.

If either side has duplicate keys, the oldest row for each key is used.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, min_by, row_number, when

from hirefunnel.functions.funnel import status_or_unknown
from hirefunnel.maintenance.rebuild import records_to_jobs
from hirefunnel.operators.ordering import with_row_numbers
from hirefunnel.operators.resolution import IDENTIFYING_FIELDS, with_match_keys
from hirefunnel.operators.survivorship import merge_fields
from hirefunnel.schemas import JOBS
from hirefunnel.storage.scratch import materialize, packed_scratch, scratch_scope
from hirefunnel.storage.tables import Tables

MERGE_ACTIONS = "merge_actions"


def next_id(df: DataFrame) -> int:
    """Return the maximum id plus one, so that gaps in the sequence are never reused."""
    return (df.agg(F.max("id")).first()[0] or 0) + 1


def status_diff(jobs: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the keys that a rebuild from the observations would add, remove or change the status of."""
    old_df = jobs.groupBy("external_key").agg(
        status_or_unknown(min_by("normalized_status", "id")).alias("old_status")
    )
    new_df = (
        with_match_keys(
            merge_fields(observations, *IDENTIFYING_FIELDS, "normalized_status")
        )
        .groupBy(col("exact_key").alias("external_key"))
        .agg(
            status_or_unknown(min_by("normalized_status", "first_seen")).alias(
                "new_status"
            )
        )
    )
    change_kind = (
        when(isnull("old_status"), "added")
        .when(isnull("new_status"), "removed")
        .when(col("old_status") != col("new_status"), "status_changed")
    )
    diff_df = old_df.join(new_df, "external_key", "full").withColumn(
        "change_kind", change_kind
    )
    return diff_df.where(isnotnull("change_kind")).select(
        "external_key", "change_kind", "old_status", "new_status"
    )


@packed_scratch()
def upsert(store: Tables, records: DataFrame, as_of: datetime) -> None:
    """Upsert records into the jobs table on ``external_key``, leaving unmatched jobs unchanged.

    Existing ids are preserved, so foreign keys in applications stay valid. The ``merge_actions`` table lists
    the ids that this run 'updated' or 'inserted'.
    """
    jobs = store["jobs"]
    value_cols = [name for name in JOBS.names if name in records.columns]
    # Spark also applies the rank filter before the shuffle, so even a hot key shuffles only one row per task.
    row_num = row_number().over(
        Window.partitionBy("external_key").orderBy("first_seen")
    )
    source_df = (
        records_to_jobs(records, as_of)
        .select("external_key", "first_seen", *value_cols, row_num.alias("age"))
        .where("age = 1")
    )
    existing_ids = (
        jobs.groupBy("external_key").agg(F.min("id").alias("id")).hint("merge")
    )

    with scratch_scope(), store.update() as update:
        # The key is the widest column and is derived from the values, so drop it here and recompute it on write.
        joined_df = source_df.join(existing_ids, "external_key", "left").select(
            "id", "first_seen", *value_cols
        )
        staged_df = materialize(joined_df, "matched-jobs")
        updates = staged_df.where(isnotnull("id")).withColumn(
            "merge_action", lit("updated")
        )
        inserts = with_row_numbers(
            staged_df.where(isnull("id")).drop("id"),
            ["first_seen"],
            "id",
            start=next_id(jobs),
        )
        upserts = records_to_jobs(
            updates.unionByName(inserts.withColumn("merge_action", lit("inserted"))),
            as_of,
        )
        unchanged_df = jobs.join(updates.select("id").hint("merge"), "id", "left_anti")
        update.replace_all(
            {
                "jobs": unchanged_df.unionByName(upserts.select(JOBS.names)),
                MERGE_ACTIONS: upserts.select("id", "merge_action"),
            }
        )
