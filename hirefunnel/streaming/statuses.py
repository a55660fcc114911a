"""Streaming aggregations over status changes: current status, weekly activity and company funnel."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from hirefunnel.analytics.history import latest_change, filter_valid_changes
from hirefunnel.functions.dates import utc_day, week_start
from hirefunnel.functions.funnel import response_rate
from hirefunnel.functions.text import null_to_empty
from hirefunnel.storage.keyed import KeyedTable
from hirefunnel.storage.scratch import materialize
from hirefunnel.storage.tables import Transaction
from hirefunnel.streaming.runner import AVAILABLE_NOW, StreamingTables, TriggerConfig
from hirefunnel.vocabulary import ACTIVE_STATUSES, POSITIVE_STATUSES, SUBMITTED_STATUSES

CURRENT_STATUS = KeyedTable("current_status", ("job_id",))
WEEKLY_ACTIVITY = KeyedTable("weekly_activity", ("week_start", "status"))
COMPANY_FUNNEL = KeyedTable("company_funnel", ("company",), bucket_by="company")
_LIVE_JOBS = KeyedTable("live_jobs", ("job_id",), bucket_by="job_id")

_FUNNEL_STAGES = {
    "active_roles": ACTIVE_STATUSES,
    "submitted": SUBMITTED_STATUSES,
    "positive": POSITIVE_STATUSES,
}
_COUNT_COLUMNS = ("tracked_roles", *_FUNNEL_STAGES)


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes, deduplicated by ``change_id``.

    Streaming deduplication shuffles all duplicates of a row to one task. Deduplicating within each Arrow
    batch first prevents a repeatedly redelivered change from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["change_id"]
            yield batch.take(pc.index_in(ids.unique(), ids))

    valid_changes = filter_valid_changes(changes)
    return valid_changes.mapInArrow(
        deduplicate_batches, valid_changes.schema
    ).dropDuplicates(["change_id"])


def current_status(
    changes: DataFrame, location: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return the table of each job's latest status change and change count."""
    per_job = (
        _deduplicate_changes(changes)
        .groupBy("job_id")
        .agg(latest_change(), count("*").alias("change_count"))
    )
    current = per_job.select(
        "job_id",
        "latest.status",
        "latest.changed_at",
        "latest.change_id",
        "change_count",
    )
    return StreamingTables(changes.sparkSession, location).mirror(
        current, CURRENT_STATUS, trigger
    )


def weekly_activity(
    changes: DataFrame, location: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return the table of change counts per UTC week and status."""
    changed_week = week_start(utc_day("changed_at"))
    received_week = week_start(utc_day("received_at"))
    weekly_counts = (
        _deduplicate_changes(changes)
        .groupBy(changed_week.alias("week_start"), "status")
        .agg(
            count("*").alias("change_count"),
            count_if(received_week > changed_week).alias("late_count"),
        )
    )
    return StreamingTables(changes.sparkSession, location).mirror(
        weekly_counts, WEEKLY_ACTIVITY, trigger
    )


def company_funnel(
    changes: DataFrame,
    jobs: DataFrame,
    location: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update and return each company's funnel metrics.

    The first run initializes the state from a snapshot of the jobs. After that, a job whose status changes is
    subtracted from its old counts and added to the new ones, so a large company never needs a full recount.
    """
    streaming_tables = StreamingTables(jobs.sparkSession, location)
    if COMPANY_FUNNEL.name not in streaming_tables.tables:
        initial_jobs = jobs.select(
            "id", null_to_empty("company"), "normalized_status"
        ).toDF("job_id", "company", "status")
        with streaming_tables.update() as update:
            _LIVE_JOBS.upsert(update, initial_jobs)
            COMPANY_FUNNEL.upsert(
                update,
                _aggregate_funnel_deltas(
                    _compute_funnel_deltas(initial_jobs, "status", 1)
                ),
            )

    latest_statuses = (
        filter_valid_changes(changes)
        .groupBy("job_id")
        .agg(latest_change())
        .select("job_id", "latest.status")
    )
    streaming_tables.follow(latest_statuses, _update_job_statuses, trigger)
    return COMPANY_FUNNEL.read(streaming_tables.tables).drop("submitted", "positive")


def _update_job_statuses(update: Transaction, batch: DataFrame) -> None:
    tables = update.base
    new_statuses = materialize(batch, "edited-jobs", tables.spark)
    previous_jobs = _LIVE_JOBS.read(
        tables, new_statuses.select("job_id")
    ).withColumnRenamed("status", "old_status")
    changed_jobs = materialize(
        previous_jobs.join(new_statuses, "job_id").where(
            ~col("status").eqNullSafe(col("old_status"))
        ),
        "moved",
    )

    current_counts = COMPANY_FUNNEL.read(
        tables, changed_jobs.select("company").distinct()
    ).select("company", *_COUNT_COLUMNS)
    counts_and_deltas = current_counts.union(
        _compute_funnel_deltas(changed_jobs, "old_status", -1)
    ).union(_compute_funnel_deltas(changed_jobs, "status", 1))
    COMPANY_FUNNEL.upsert(update, _aggregate_funnel_deltas(counts_and_deltas))
    _LIVE_JOBS.upsert(update, changed_jobs.drop("old_status"))


def _compute_funnel_deltas(jobs: DataFrame, status_column: str, sign: int) -> DataFrame:
    def stage_delta(statuses: tuple[str, ...]) -> Column:
        return when(col(status_column).isin(*statuses), sign).otherwise(0)

    stage_deltas = [
        stage_delta(statuses).alias(name) for name, statuses in _FUNNEL_STAGES.items()
    ]
    return jobs.select("company", lit(sign).alias("tracked_roles"), *stage_deltas)


def _aggregate_funnel_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("company").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    return totals.select("*", response_rate())
