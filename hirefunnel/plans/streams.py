"""Streaming jobs that process the inputs incrementally and return the table they maintain.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. By default, a job processes all available
data and returns; see :class:`hirefunnel.streaming.runner.TriggerConfig` for running continuously.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.functions.screening import DEFAULT_SCREENING_RULES, ScreeningRules
from hirefunnel.plans.locations import resolve_output_location
from hirefunnel.schemas import SOURCE_TABLES
from hirefunnel.settings import DEFAULT_AS_OF
from hirefunnel.sources.observations import LINE_KEY, Sources
from hirefunnel.storage.tables import Tables
from hirefunnel.streaming import alerts, sources, statuses
from hirefunnel.streaming.runner import AVAILABLE_NOW, TriggerConfig, read_stream


def _read_source_streams(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> Sources:
    return Sources(
        *(read_stream(spark, data_dir, name, pace) for name in SOURCE_TABLES)
    )


def stream_source_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append sheet, tracker and checklist rows to the observation table as their files arrive."""
    observations_df = sources.ingest(
        _read_source_streams(spark, data_dir, pace),
        resolve_output_location(spark, output_dir),
        pace,
    )
    output_columns = (
        "date_found",
        "company",
        "role",
        "location",
        "jd_url",
        "normalized_status",
        "score",
    )
    return observations_df.select(*LINE_KEY, *output_columns)


def stream_merged_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one golden record per opening as source files arrive. The result always matches a full batch merge."""
    records_df = sources.merged_records(
        _read_source_streams(spark, data_dir, pace),
        resolve_output_location(spark, output_dir),
        pace,
    )
    return records_df.drop("first_seen")


def stream_new_opportunities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    screen: ScreeningRules = DEFAULT_SCREENING_RULES,
) -> DataFrame:
    """Maintain a deduplicated feed of recommended checklist URLs that are not yet in the store."""
    lines_df = read_stream(spark, data_dir, "checklist_lines", pace)
    jobs_df = Tables(spark, data_dir)["jobs"]
    return sources.new_opportunities(
        lines_df, jobs_df, resolve_output_location(spark, output_dir), pace, screen
    )


def stream_current_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each job's current status. A late-arriving change never overwrites a newer one."""
    changes_df = read_stream(spark, data_dir, "status_changes", pace)
    return statuses.current_status(
        changes_df, resolve_output_location(spark, output_dir), pace
    )


def stream_weekly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain weekly counts of status changes, updating past weeks when late data arrives."""
    changes_df = read_stream(spark, data_dir, "status_changes", pace)
    return statuses.weekly_activity(
        changes_df, resolve_output_location(spark, output_dir), pace
    )


def stream_company_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain per-company funnel metrics by applying status changes to the stored jobs."""
    changes_df = read_stream(spark, data_dir, "status_changes", pace)
    jobs_df = Tables(spark, data_dir)["jobs"]
    return statuses.company_funnel(
        changes_df, jobs_df, resolve_output_location(spark, output_dir), pace
    )


def stream_overdue_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Record an alert each time a job stays in 'applied' for 14 days, and clear it when the status changes.

    An available-now run uses ``as_of`` as the current time. A continuous run uses the wall clock.
    """
    changes_df = read_stream(spark, data_dir, "status_changes", pace)

    def clock() -> datetime:
        return datetime.now(UTC) if pace.every_seconds else as_of

    return alerts.overdue_alerts(
        changes_df, resolve_output_location(spark, output_dir), clock, pace
    )
