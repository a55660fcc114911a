"""Jobs that report on the stored openings, whether or not they were applied for."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.analytics import openings as reports
from hirefunnel.functions.screening import DEFAULT_SCREENING_RULES, ScreeningRules
from hirefunnel.settings import DEFAULT_AS_OF
from hirefunnel.storage.tables import Tables


def _read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["jobs"]


def funnel_kpis(
    spark: SparkSession, data_dir: str, screen: ScreeningRules = DEFAULT_SCREENING_RULES
) -> DataFrame:
    """Return the seven dashboard KPIs as a single row."""
    store = Tables(spark, data_dir)
    return reports.funnel_kpis(screen.apply(store["jobs"]), store["applications"])


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count openings by status, excluding those whose status is unknown."""
    return (
        reports.status_counts(_read_jobs(spark, data_dir))
        .select("label", "job_count")
        .toDF("status", "job_count")
    )


def monthly_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count openings by the month they were found."""
    return (
        reports.monthly_job_counts(_read_jobs(spark, data_dir))
        .select("label", "job_count")
        .toDF("month", "job_count")
    )


def screen_pending_roles(
    spark: SparkSession, data_dir: str, screen: ScreeningRules = DEFAULT_SCREENING_RULES
) -> DataFrame:
    """Return each opening on the checklist with its screening result: recommended, or the reason it is not."""
    return reports.screen_pending_roles(_read_jobs(spark, data_dir), screen)


def recent_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently found openings, with public fields only."""
    return reports.recent_roles(_read_jobs(spark, data_dir))


def overdue_followups(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return openings applied for at least 14 days ago that have had no response."""
    return reports.overdue_followups(_read_jobs(spark, data_dir), as_of)


def needs_attention(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ten most overdue follow-ups."""
    return reports.needs_attention(_read_jobs(spark, data_dir), as_of)


def company_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    screen: ScreeningRules = DEFAULT_SCREENING_RULES,
) -> DataFrame:
    """Compute funnel metrics per company, normalizing case and whitespace in company names."""
    return reports.company_scorecard(screen.apply(_read_jobs(spark, data_dir)), as_of)


def score_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by one-point evaluation score band to show whether higher scores lead to better outcomes."""
    return reports.score_band_outcomes(_read_jobs(spark, data_dir))


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the openings that require each skill, and how many of them are pending or had a positive response."""
    store = Tables(spark, data_dir)
    return reports.skill_demand(store["skills"], store["jobs"])
