"""Jobs that reconstruct application status history from the status change log."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.analytics import history
from hirefunnel.functions.dates import to_utc
from hirefunnel.plans.locations import open_output_tables
from hirefunnel.settings import DEFAULT_AS_OF
from hirefunnel.storage.tables import Tables

DEFAULT_FIRST_DAY = date(2025, 1, 1)


def _read_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["status_changes"]


def status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the validity intervals of each job's statuses."""
    intervals_df = history.build_status_intervals(
        _read_status_changes(spark, data_dir)
    ).drop("next_status")
    with open_output_tables(spark, output_dir).update() as update:
        return update.replace("status_history", intervals_df)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of each status transition."""
    return history.transitions(
        history.build_status_intervals(_read_status_changes(spark, data_dir))
    )


def daily_status_backlog(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    first_day: date = DEFAULT_FIRST_DAY,
) -> DataFrame:
    """Count the jobs in each status at the end of each day, from ``first_day`` through the day before ``as_of``."""
    last_day = to_utc(as_of).date() - timedelta(days=1)
    return history.daily_backlog(
        history.build_status_intervals(_read_status_changes(spark, data_dir)),
        first_day,
        last_day,
    )


def cohort_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses per monthly application cohort, overall and within 7, 14 and 30 days."""
    return history.cohort_response(_read_status_changes(spark, data_dir))


def answer_time_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the cumulative response probability by day (Kaplan-Meier), right-censoring pending applications."""
    return history.kaplan_meier_response_curve(
        _read_status_changes(spark, data_dir), as_of
    )


def offer_chance_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching an offer from each status over all observed transitions, including cycles."""
    return history.compute_offer_probabilities(
        history.build_status_intervals(_read_status_changes(spark, data_dir))
    )
