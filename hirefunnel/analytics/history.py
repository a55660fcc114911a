"""Status history reports built from the change log of manual edits.

A job's changes are applied in event-time order, regardless of arrival order. A *status interval*
(``spell`` in column names) is a run of consecutive changes that set the same status.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    product,
    sequence,
    struct,
    when,
)

from hirefunnel.functions.dates import (
    elapsed_days,
    timestamp_literal,
    month_label,
    utc_day,
)
from hirefunnel.functions.funnel import percent
from hirefunnel.operators.absorption import absorption_probabilities
from hirefunnel.operators.ordering import (
    SkewAwareWindow,
    has_skewed_group,
    exact_median_by_key,
)
from hirefunnel.storage.scratch import materialize
from hirefunnel.vocabulary import SUBMITTED_STATUSES

CHANGE_ORDER = ("changed_at", "change_id")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Drop changes with a null status or timestamp and rename ``new_status`` to ``status``. Duplicates are kept."""
    valid_changes = changes.where(isnotnull("new_status") & isnotnull("changed_at"))
    return valid_changes.withColumnRenamed("new_status", "status")


def latest_change() -> Column:
    """Return an aggregate over valid changes: ``latest``, a struct of the latest change's timestamp, id and status."""
    return F.max(struct(*CHANGE_ORDER, "status")).alias("latest")


def _group_changes_by_job(valid_changes: DataFrame) -> SkewAwareWindow:
    """Build a window over the changes, partitioned by job and ordered by ``CHANGE_ORDER``.

    Duplicate changes do not affect results, but cannot be spread across slices, so they are dropped for skewed input.
    """
    changes = valid_changes.select("job_id", *CHANGE_ORDER, "status")
    is_skewed = has_skewed_group(changes, ["job_id"])
    return SkewAwareWindow.of(
        changes.distinct() if is_skewed else changes,
        ["job_id"],
        CHANGE_ORDER,
        split=is_skewed,
    )


def build_status_intervals(changes: DataFrame) -> DataFrame:
    """Return one row per status interval (SCD Type 2).

    Each interval starts at ``valid_from``. ``valid_to`` and ``next_status`` are null for a job's current interval.
    """
    interval_starts = (
        _group_changes_by_job(filter_valid_changes(changes))
        .with_previous("previous_status", "status")
        .where(~col("status").eqNullSafe(col("previous_status")))
        .with_total_before("earlier_spells", lit(1))
        .with_next("next", struct("changed_at", "status"))
    )
    return interval_starts.rows.select(
        "job_id",
        (col("earlier_spells") + 1).cast("int").alias("spell_no"),
        "status",
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        col("next.status").alias("next_status"),
    )


def transitions(intervals: DataFrame) -> DataFrame:
    """Count status transitions from :func:`build_status_intervals`, with their exact mean and median duration."""
    key_cols = ["from_status", "to_status"]
    closed_intervals = intervals.where(isnotnull("valid_to")).select(
        col("status").alias("from_status"),
        col("next_status").alias("to_status"),
        elapsed_days("valid_from", "valid_to").alias("days"),
    )
    durations = materialize(closed_intervals, "moves")
    counts = durations.groupBy(key_cols).agg(
        count("*").alias("move_count"), avg("days").alias("mean_days")
    )
    outgoing_total = F.sum("move_count").over(Window.partitionBy("from_status"))
    return counts.join(
        exact_median_by_key(durations, key_cols, "days"), key_cols
    ).select(
        *key_cols,
        "move_count",
        percent("move_count", outgoing_total).alias("share_pct"),
        "mean_days",
        col("median").alias("median_days"),
    )


def daily_backlog(intervals: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count jobs per status at the end of each UTC day, from :func:`build_status_intervals`.

    Intervals are not exploded into days. Each contributes +1 on its start date and -1 on its end date,
    so the running total is computed over at most one row per status and day.
    """

    def make_delta(timestamp_col: str, amount: int) -> Column:
        return struct(utc_day(timestamp_col).alias("day"), lit(amount).alias("amount"))

    net_change = (
        intervals.select(
            "status",
            inline(array(make_delta("valid_from", 1), make_delta("valid_to", -1))),
        )
        .where(col("day") <= lit(end_date))
        .groupBy("status", greatest("day", lit(start_date)).alias("day"))
        .agg(F.sum("amount").alias("amount"))
    )
    window = Window.partitionBy("status").orderBy("day")
    running_totals = net_change.withColumns(
        {
            "job_count": F.sum("amount").over(window),
            "until": coalesce(date_sub(lead("day").over(window), 1), lit(end_date)),
        }
    )
    active_ranges = running_totals.where(
        (col("job_count") > 0) & (col("day") <= col("until"))
    )
    return active_ranges.select(
        explode(sequence("day", "until")).alias("as_of_day"), "status", "job_count"
    )


def compute_response_times(changes: DataFrame) -> DataFrame:
    """Return ``applied_at`` and ``wait_days`` for each job that was ever in status 'applied'.

    ``wait_days`` is the time to the first response after applying, or null if there was none.
    """
    submitted = filter_valid_changes(changes).where(
        col("status").isin(*SUBMITTED_STATUSES)
    )
    is_applied = col("status") == "applied"
    changed_at = col("changed_at")
    events = (
        _group_changes_by_job(submitted)
        .with_total_before("times_applied", is_applied.cast("int"))
        .rows
    )
    first_events = events.groupBy("job_id").agg(
        F.min(when(is_applied, changed_at)).alias("applied_at"),
        F.min(when(~is_applied & (col("times_applied") > 0), changed_at)).alias(
            "answered_at"
        ),
    )
    applied = first_events.where(isnotnull("applied_at"))
    return applied.select(
        "job_id",
        "applied_at",
        elapsed_days("applied_at", "answered_at").alias("wait_days"),
    )


def cohort_response(
    changes: DataFrame, horizons: tuple[int, ...] = (7, 14, 30)
) -> DataFrame:
    """Count jobs with a response per monthly application cohort, overall and within each horizon (in days)."""
    cohorts = compute_response_times(changes).groupBy(
        month_label(utc_day("applied_at")).alias("cohort_month")
    )
    return cohorts.agg(
        count("*").alias("applied_count"),
        count("wait_days").alias("answered_count"),
        *[
            count_if(col("wait_days") <= days).alias(f"within_{days}")
            for days in horizons
        ],
    )


def kaplan_meier_response_curve(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier cumulative probability of a response by the end of each whole day since applying.

    Applications with no response by ``as_of`` are right-censored at that time.
    The unpartitioned windows run over daily counts, so their size is bounded by the longest wait in days.
    """
    observed_days = elapsed_days("applied_at", timestamp_literal(as_of))
    daily_counts = (
        compute_response_times(changes)
        .where(observed_days >= 0)
        .groupBy(floor(least("wait_days", observed_days)).cast("int").alias("day_no"))
        .agg(
            count("*").alias("ended"),
            count_if(col("wait_days") <= observed_days).alias("answered_count"),
        )
    )
    at_risk = daily_counts.withColumn(
        "waiting_count", F.sum("ended").over(Window.orderBy(desc("day_no")))
    )
    survival_prob = product(1 - col("answered_count") / col("waiting_count")).over(
        Window.orderBy("day_no")
    )
    return at_risk.select(
        "day_no",
        "waiting_count",
        "answered_count",
        (1 - survival_prob).alias("answer_chance"),
    )


def compute_offer_probabilities(intervals: DataFrame) -> DataFrame:
    """Compute each status's probability of reaching an offer before a rejection.

    ``intervals`` is the output of :func:`build_status_intervals`.
    """
    visits = intervals.select(
        col("status").alias("state"), col("next_status").alias("next_state")
    )
    return absorption_probabilities(visits, goal="offer", dead_end="rejected").toDF(
        "status", "spell_count", "offer_chance"
    )
