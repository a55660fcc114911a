"""Follow-up alerts for jobs that stay in the 'applied' status too long.

An arbitrarily late change can split or merge past status intervals, so a job's full history is needed. Keeping it as
per-job streaming state would skew a frequently changed job into a single task. It is stored in a table instead, and
each micro-batch recomputes the alerts of the affected jobs with the batch operators. A second table indexes 'applied'
events by day, so that a clock tick reads only the days whose follow-up period is expiring.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    sequence,
    timestamp_micros,
    unix_micros,
)

from hirefunnel.analytics.history import build_status_intervals
from hirefunnel.functions.dates import (
    MICROS_PER_DAY,
    to_utc,
    timestamp_literal,
    utc_day,
)
from hirefunnel.settings import FOLLOW_UP_DAYS
from hirefunnel.storage.keyed import KeyedTable
from hirefunnel.storage.scratch import materialize
from hirefunnel.storage.tables import Transaction, create_empty_table
from hirefunnel.streaming.runner import AVAILABLE_NOW, StreamingTables, TriggerConfig

ALERTS = KeyedTable("overdue_alerts", ("job_id", "applied_at"), bucket_by="job_id")
_SEEN_CHANGES = KeyedTable("seen_changes", ("job_id", "change_id"), bucket_by="job_id")
_APPLIED_DATE_INDEX = KeyedTable(
    "applied_days", ("day", "job_id", "changed_at"), bucket_by="day"
)


def compute_overdue_alerts(changes: DataFrame, now: datetime) -> DataFrame:
    """Return the 'applied' intervals that lasted the full follow-up period, measuring open intervals up to ``now``."""
    # Use microseconds, because adding days to a timestamp would follow the session time zone's daylight saving time.
    due_at = timestamp_micros(
        unix_micros("valid_from") + FOLLOW_UP_DAYS * MICROS_PER_DAY
    )
    overdue = build_status_intervals(changes).where(
        (col("status") == "applied")
        & (due_at <= coalesce("valid_to", timestamp_literal(now)))
    )
    return overdue.select(
        "job_id",
        col("valid_from").alias("applied_at"),
        due_at.alias("due_at"),
        col("valid_to").alias("cleared_at"),
    )


def overdue_alerts(
    changes: DataFrame,
    location: str,
    clock: Callable[[], datetime],
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Raise, clear and retract alerts as changes arrive and the clock advances, and return the alerts table."""
    sink = StreamingTables(changes.sparkSession, location)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_changes = materialize(
            batch_df.distinct(), "arrived-changes", sink.tables.spark
        )
        applied_changes = new_changes.where(
            (col("new_status") == "applied") & isnotnull("changed_at")
        )
        _SEEN_CHANGES.upsert(txn, new_changes)
        index_df = applied_changes.select(
            utc_day("changed_at").alias("day"), "job_id", "changed_at"
        )
        _APPLIED_DATE_INDEX.upsert(txn, index_df.distinct())
        _recompute_alerts(txn, new_changes, to_utc(clock()))

    def refresh_alerts() -> None:
        if sink.tables.properties.get("clock") != to_utc(clock()).isoformat():
            with sink.update() as txn:
                _recompute_alerts(
                    txn,
                    create_empty_table(sink.tables.spark, changes.schema),
                    to_utc(clock()),
                )

    sink.follow(changes, process_batch, trigger_config, on_tick=refresh_alerts)
    return ALERTS.read(sink.tables)


def _recompute_alerts(txn: Transaction, new_changes: DataFrame, now: datetime) -> None:
    """Recompute alerts for jobs that have new changes or whose follow-up period expired since the last update."""
    tables = txn.base
    affected_jobs = new_changes.select("job_id").distinct()
    history = new_changes
    if _SEEN_CHANGES.name in tables:
        clock_times = (datetime.fromisoformat(tables.properties["clock"]), now)
        since, until = (
            timestamp_literal(ts - timedelta(days=FOLLOW_UP_DAYS))
            for ts in sorted(clock_times)
        )
        days = tables.spark.range(1).select(
            explode(sequence(utc_day(since), utc_day(until))).alias("day")
        )
        expired_df = _APPLIED_DATE_INDEX.read(tables, days).where(
            col("changed_at").between(since, until)
        )
        affected_jobs = materialize(
            affected_jobs.union(expired_df.select("job_id")).distinct(),
            "concerned-jobs",
        )
        history = materialize(
            new_changes.unionByName(_SEEN_CHANGES.read(tables, affected_jobs)),
            "job-histories",
        )
    ALERTS.replace_matching(txn, affected_jobs, compute_overdue_alerts(history, now))
    txn.properties["clock"] = now.isoformat()
