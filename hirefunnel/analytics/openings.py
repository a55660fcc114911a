"""Reports on stored jobs: the metrics and lists for the public dashboard.

``screened_jobs`` is always the output of :meth:`ScreeningRules.apply`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lower,
    struct,
    unix_date,
    when,
)

from hirefunnel.functions.dates import age_days, at_least_days_old, month_label
from hirefunnel.functions.funnel import (
    count_status,
    finite_or_null,
    is_actioned,
    response_counts,
    response_rate,
    rounded_mean,
    status_or_unknown,
)
from hirefunnel.functions.privacy import public_location
from hirefunnel.functions.screening import (
    DEFAULT_SCREENING_RULES,
    ScreeningRules,
    is_pending,
)
from hirefunnel.functions.text import clean_text, is_blank, null_to_empty
from hirefunnel.operators.ordering import top_n_with_rank
from hirefunnel.settings import FOLLOW_UP_DAYS
from hirefunnel.vocabulary import ACTIVE_STATUSES, POSITIVE_STATUSES, SKIPPED_STATUSES

QUEUE_ORDER = ("company", "role", "job_id")


def _stage_counts() -> list[Column]:
    return [
        count("*").alias("tracked_roles"),
        count_status("normalized_status", *ACTIVE_STATUSES).alias("active_roles"),
        *response_counts("normalized_status"),
    ]


def _is_overdue(as_of: datetime, days: int = FOLLOW_UP_DAYS) -> Column:
    return (col("normalized_status") == "applied") & at_least_days_old(
        "date_found", days, as_of
    )


def funnel_kpis(screened_jobs: DataFrame, applications: DataFrame) -> DataFrame:
    """Compute the funnel KPIs.

    Job metrics are aggregated in one pass. Only job ids are shuffled, for the semi join with sent outreach.
    """
    sent_ids = (
        applications.where(col("linkedin_status") == "sent")
        .select(col("job_id").alias("id"))
        .distinct()
    )
    outreach_job_count = (
        screened_jobs.join(sent_ids, "id", "left_semi").agg(count("*")).scalar()
    )
    counts = screened_jobs.agg(
        *_stage_counts(),
        count_if(is_pending()).alias("pending_pipeline"),
        count_if("recommended").alias("recommended_pipeline"),
        rounded_mean("score", 2).alias("avg_evaluated_score"),
    )
    return counts.select(
        "tracked_roles",
        "active_roles",
        response_rate(),
        outreach_job_count.alias("linkedin_sent"),
        "pending_pipeline",
        "recommended_pipeline",
        "avg_evaluated_score",
    )


def count_jobs_by_label(jobs: DataFrame, label: Column) -> DataFrame:
    """Return ``job_count`` and ``first_job_id`` for each non-null ``label``."""
    labelled = jobs.select("id", label.alias("label")).where(isnotnull("label"))
    return labelled.groupBy("label").agg(
        count("*").alias("job_count"), F.min("id").alias("first_job_id")
    )


def status_counts(jobs: DataFrame) -> DataFrame:
    """Count actioned jobs per status."""
    return count_jobs_by_label(
        jobs.where(is_actioned("normalized_status")), col("normalized_status")
    )


def monthly_job_counts(jobs: DataFrame) -> DataFrame:
    """Count jobs per month of ``date_found``. Months with no jobs are omitted."""
    return count_jobs_by_label(jobs, month_label("date_found"))


def screen_pending_roles(
    jobs: DataFrame, rules: ScreeningRules = DEFAULT_SCREENING_RULES
) -> DataFrame:
    """Return the screening verdict for each pending job, meaning each job on the checklist."""
    verdict = rules.verdict("role", "location").alias("verdict")
    return jobs.where(is_pending()).select(
        col("id").alias("job_id"), "company", "role", verdict
    )


def recommended_queue(screened_jobs: DataFrame) -> DataFrame:
    """Return recommended openings with public fields only. Sort by ``QUEUE_ORDER`` for display."""
    return screened_jobs.where("recommended").select(
        col("id").alias("job_id"),
        "company",
        "role",
        public_location("location").alias("location"),
        "jd_url",
    )


def recent_roles(jobs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest jobs by non-null ``date_found``, including future dates, with public fields only."""
    dated = jobs.where(isnotnull("date_found")).select(
        "id",
        "date_found",
        "company",
        "role",
        public_location("location").alias("location"),
        status_or_unknown("normalized_status").alias("status"),
    )
    return top_n_with_rank(dated, [-unix_date("date_found"), "id"], limit).drop("id")


def overdue_followups(
    jobs: DataFrame, as_of: datetime, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Return jobs still in status 'applied' after at least ``days`` days.

    Merged records use ``date_found`` as the application date, so age is measured from it.
    """
    return jobs.where(_is_overdue(as_of, days)).select(
        col("id").alias("job_id"),
        "company",
        "role",
        "date_found",
        age_days("date_found", as_of).alias("age_days"),
    )


def needs_attention(jobs: DataFrame, as_of: datetime, limit: int = 10) -> DataFrame:
    """Return the ``limit`` oldest jobs from :func:`overdue_followups`."""
    oldest = top_n_with_rank(
        overdue_followups(jobs, as_of), ["date_found", "job_id"], limit
    )
    return oldest.select("rank_no", "company", "role", "age_days")


def company_scorecard(screened_jobs: DataFrame, as_of: datetime) -> DataFrame:
    """Compute KPIs per cleaned, lowercased company name. Each count column sums to its overall total."""
    counts = screened_jobs.groupBy(
        lower(null_to_empty(clean_text("company"))).alias("company_key")
    ).agg(
        *_stage_counts(),
        count_if("recommended").alias("recommended_roles"),
        count_if(_is_overdue(as_of)).alias("overdue_roles"),
        avg(finite_or_null("score")).alias("avg_score"),
        F.max("date_found").alias("last_found"),
    )
    return counts.select(
        "company_key",
        "tracked_roles",
        "active_roles",
        response_rate(),
        "recommended_roles",
        "overdue_roles",
        "avg_score",
        "last_found",
    )


def score_band_outcomes(jobs: DataFrame) -> DataFrame:
    """Count outcomes per integer score band. Scores on 5-point and 10-point scales are not distinguished."""
    scored = jobs.where(isnotnull(finite_or_null("score")))
    counts = scored.groupBy(floor("score").alias("score_band")).agg(
        count("*").alias("job_count"),
        *response_counts("normalized_status"),
        count_status("normalized_status", *SKIPPED_STATUSES).alias("skipped"),
    )
    return counts.select("*", response_rate())


def skill_demand(skills: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the distinct job counts and most frequent category for each skill.

    These require different grouping keys, so grouping sets are used to compute both in one pass.
    """
    outcomes = jobs.select(
        col("id").alias("job_id"),
        is_pending().alias("pending"),
        col("normalized_status").isin(*POSITIVE_STATUSES).alias("positive"),
    )
    valid_skills = skills.where(~is_blank("skill")).withColumn(
        "skill_key", lower(clean_text("skill"))
    )
    job_keys = ["skill_key", "job_id", "pending", "positive"]
    category_keys = ["skill_key", "category"]
    counts = (
        valid_skills.join(outcomes, "job_id")
        .groupingSets([job_keys, category_keys], *job_keys, "category")
        .count()
    )
    category_sort_key = when(isnotnull("category"), struct(-col("count"), "category"))
    return counts.groupBy("skill_key").agg(
        F.min(category_sort_key)["category"].alias("category"),
        count("job_id").alias("job_count"),
        count_if("pending").alias("pending_count"),
        count_if("positive").alias("positive_count"),
    )
