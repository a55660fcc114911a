"""Reports on applications. ``frame`` is always the output of :func:`join_jobs`.

Stored strings are compared exactly, so case and whitespace matter and non-canonical statuses remain visible.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    grouping_id,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from hirefunnel.functions.dates import (
    age_days,
    at_least_days_old,
    to_utc,
    month_label,
    week_label,
    week_number,
    week_start,
)
from hirefunnel.functions.funnel import (
    count_status,
    is_actioned,
    percent,
    response_counts,
    response_rate,
    status_or_unknown,
)
from hirefunnel.functions.locations import region
from hirefunnel.functions.text import is_non_empty, null_to_empty, slugify
from hirefunnel.operators.ordering import (
    SkewAwareWindow,
    has_skewed_group,
    top_n_with_rank,
)
from hirefunnel.settings import FOLLOW_UP_DAYS
from hirefunnel.storage.scratch import materialize
from hirefunnel.vocabulary import SKIPPED_STATUSES, SUBMITTED_STATUSES


def join_jobs(applications: DataFrame, jobs: DataFrame) -> DataFrame:
    """Inner join applications to jobs on ``job_id``, dropping applications with no matching job.

    Both sides are plain scans, so adaptive query execution can split partitions with a skewed ``job_id``.
    """
    return applications.withColumnRenamed("id", "application_id").join(
        jobs.withColumnRenamed("id", "job_id"), "job_id"
    )


def _app_count() -> Column:
    return F.count("*").alias("app_count")


def _rejected_count() -> Column:
    return count_status("app_status", "rejected").alias("rejected")


def _interview_count() -> Column:
    return count_status("app_status", "interview").alias("interviews")


def _filter_actioned(frame: DataFrame) -> DataFrame:
    return frame.where(is_actioned("app_status"))


def _top_groups_by_count(
    frame: DataFrame, key: str, count: int, *extra_aggs: Column
) -> DataFrame:
    """Return the top ``count`` groups by application count, breaking ties by lowest ``job_id`` (first tracked)."""
    groups = frame.groupBy(key).agg(
        _app_count(), *extra_aggs, F.min("job_id").alias("first_job_id")
    )
    return top_n_with_rank(groups, [-col("app_count"), "first_job_id"], count).drop(
        "first_job_id"
    )


def analysis_frame(frame: DataFrame) -> DataFrame:
    """Select the columns used for analysis and add the application week, month and ``actioned`` flag."""
    return frame.select(
        "application_id",
        "job_id",
        "date_found",
        "company",
        "role",
        "location",
        "remote",
        "date_applied",
        "app_status",
        "linkedin_contact",
        "linkedin_status",
        week_label("date_applied").alias("week"),
        month_label("date_applied").alias("month"),
        is_actioned("app_status").alias("actioned"),
    )


def status_share(applications: DataFrame) -> DataFrame:
    """Return the application count and percentage per status. A missing status counts as 'unknown'."""
    counts = applications.groupBy(
        status_or_unknown("app_status").alias("app_status")
    ).agg(_app_count())
    with_total = counts.withColumn("total", counts.agg(F.sum("app_count")).scalar())
    return with_total.select(
        "app_status", "app_count", percent("app_count", "total").alias("pct")
    )


def status_share_actioned(frame: DataFrame) -> DataFrame:
    """Compute :func:`status_share` with unactioned applications excluded from both the rows and the total."""
    return status_share(_filter_actioned(frame))


def month_week_volume(applications: DataFrame, keep_missing: bool = False) -> DataFrame:
    """Count applications per month and week.

    A week that spans two months produces two rows. ``keep_missing`` adds a row for null ``date_applied``.
    """
    filtered = (
        applications if keep_missing else applications.where(isnotnull("date_applied"))
    )
    period_cols = [
        month_label("date_applied").alias("month"),
        week_number("date_applied").alias("week"),
    ]
    return filtered.groupBy(period_cols).agg(_app_count())


def weekly_cadence(frame: DataFrame) -> DataFrame:
    """Count applications per Monday-to-Sunday week and flag the peak week. Ties go to the earliest week."""
    dated = frame.where(isnotnull("date_applied"))
    weekly_counts = dated.groupBy(week_start("date_applied").alias("week_start")).agg(
        _app_count()
    )
    peak_week = weekly_counts.agg(
        min_by("week_start", struct(-col("app_count"), "week_start"))
    ).scalar()
    return weekly_counts.select(
        "week_start",
        week_label("week_start").alias("week"),
        "app_count",
        (col("week_start") == peak_week).alias("is_peak"),
    )


def source_rejection_rate(frame: DataFrame) -> DataFrame:
    """Compute the rejection rate per ``source``. Each combination of source labels is a separate group."""
    counts = frame.groupBy("source").agg(_app_count(), _rejected_count())
    return counts.withColumn("rejection_rate", percent("rejected", "app_count"))


def company_rejection_rate(frame: DataFrame, threshold_pct: float = 50) -> DataFrame:
    """Return companies whose rounded rejection rate exceeds ``threshold_pct``, with no minimum application count."""
    counts = frame.groupBy("company").agg(
        F.count("*").alias("total_apps"), _rejected_count()
    )
    with_rate = counts.withColumn(
        "rejection_rate_pct", percent("rejected", "total_apps")
    )
    return with_rate.where(col("rejection_rate_pct") > threshold_pct)


def work_type_breakdown(frame: DataFrame) -> DataFrame:
    """Count outcomes by the job's ``remote`` flag. A null flag counts as on-site."""
    work_type = when(col("remote") == 1, "Remote").otherwise("On-site / Hybrid")
    return frame.groupBy(work_type.alias("work_type")).agg(
        _app_count(), _rejected_count(), _interview_count()
    )


def region_distribution(frame: DataFrame) -> DataFrame:
    """Count actioned applications per reporting region."""
    return (
        _filter_actioned(frame)
        .groupBy(region("location").alias("region"))
        .agg(_app_count())
    )


def top_locations(
    frame: DataFrame, count: int = 10, keep_missing: bool = False
) -> DataFrame:
    """Return the top locations by application count. With ``keep_missing``, missing locations are ranked as ''."""
    candidates = (
        frame.fillna({"location": ""})
        if keep_missing
        else frame.where(col("location") != "")
    )
    return _top_groups_by_count(candidates, "location", count)


def top_companies(frame: DataFrame, count: int = 10) -> DataFrame:
    """Return the top companies by application count, regardless of status."""
    return _top_groups_by_count(frame, "company", count)


def top_company_outcomes(frame: DataFrame, count: int = 12) -> DataFrame:
    """Return the top companies by actioned application count, with their rejection and interview counts."""
    return _top_groups_by_count(
        _filter_actioned(frame), "company", count, _rejected_count(), _interview_count()
    )


def repeat_companies(frame: DataFrame) -> DataFrame:
    """Return companies with at least two applications, whether for the same job or different jobs."""
    return frame.groupBy("company").agg(_app_count()).where(col("app_count") > 1)


def first_application_per_company(frame: DataFrame) -> DataFrame:
    """Return the earliest application for each company.

    Uses ``min`` instead of a ranking window, so large companies are partially aggregated before the shuffle.
    """
    earliest = F.min(struct("date_applied", "job_id", "application_id", "role")).alias(
        "first"
    )
    per_company = frame.groupBy("company").agg(earliest)
    return per_company.select(
        "company",
        "first.role",
        "first.date_applied",
        "first.job_id",
        "first.application_id",
    )


def rejected_applications(frame: DataFrame) -> DataFrame:
    """Return applications whose ``app_status`` is 'rejected', regardless of the job's status."""
    rejected = frame.where(col("app_status") == "rejected")
    return rejected.select(
        "application_id", "company", "role", "date_applied", "app_status"
    )


def stale_applications(
    frame: DataFrame, as_of: datetime, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Return applications still in status 'applied' after more than ``days`` whole calendar days."""
    return _filter_stale_applications(
        frame, "applied", at_least_days_old("date_applied", days + 1, as_of), as_of
    )


def waiting_applications(
    frame: DataFrame,
    as_of: datetime,
    status: str = "waiting",
    days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Return applications still in ``status`` after more than ``days`` days.

    Elapsed time is measured from midnight UTC on ``date_applied`` and includes fractional days.
    """
    exclusive_as_of = to_utc(as_of) - timedelta(microseconds=1)
    return _filter_stale_applications(
        frame, status, at_least_days_old("date_applied", days, exclusive_as_of), as_of
    )


def _filter_stale_applications(
    frame: DataFrame, status: str, is_stale: Column, as_of: datetime
) -> DataFrame:
    return frame.where((col("app_status") == status) & is_stale).select(
        "application_id",
        "company",
        "role",
        "date_applied",
        age_days("date_applied", as_of).alias("days_waiting"),
    )


def repeat_applications(frame: DataFrame, within_days: int = 30) -> DataFrame:
    """Return applications made within ``within_days`` days of the previous one for the same company and title."""
    key_cols = ["company_slug", "role_slug"]
    slugged = frame.where(isnotnull("date_applied")).select(
        "application_id",
        "date_applied",
        slugify("company").alias("company_slug"),
        slugify("role").alias("role_slug"),
    )
    valid = materialize(slugged, "dated-applications").where(
        is_non_empty("company_slug") & is_non_empty("role_slug")
    )
    window = SkewAwareWindow.of(
        valid,
        key_cols,
        ["date_applied", "application_id"],
        split=has_skewed_group(valid, key_cols),
    )
    gaps = window.with_previous(
        "previous", struct("application_id", "date_applied")
    ).rows.select(
        "application_id",
        col("previous.application_id").alias("previous_application_id"),
        *key_cols,
        datediff("date_applied", "previous.date_applied").alias("gap_days"),
    )
    return gaps.where(col("gap_days") <= within_days)


def outreach_list(frame: DataFrame) -> DataFrame:
    """Return applications with a LinkedIn contact. The output contains PII (contact names) and must stay private."""
    contacted = frame.where(col("linkedin_contact") != "")
    return contacted.select(
        "application_id",
        "company",
        "role",
        "linkedin_contact",
        "linkedin_status",
        "app_status",
    )


def outreach_status_counts(
    applications: DataFrame, keep_missing: bool = False
) -> DataFrame:
    """Count applications per ``linkedin_status``, reporting null as ''.

    With ``keep_missing``, applications without a contact are included.
    """
    filtered = (
        applications
        if keep_missing
        else applications.where(col("linkedin_contact") != "")
    )
    return filtered.groupBy(
        null_to_empty("linkedin_status").alias("linkedin_status")
    ).agg(_app_count())


def outreach_effect(applications: DataFrame) -> DataFrame:
    """Compute the response rate per outreach group. ``lift`` is the unrounded rate divided by the no-outreach rate."""
    outreach = (
        when(~is_non_empty("linkedin_contact"), "none")
        .when(col("linkedin_status") == "replied", "replied")
        .otherwise("contacted")
    )
    submitted = applications.where(col("app_status").isin(*SUBMITTED_STATUSES))
    groups = submitted.groupBy(outreach.alias("outreach")).agg(
        *response_counts("app_status")
    )
    rate = col("positive") / col("submitted")
    baseline_rate = groups.agg(F.max(when(col("outreach") == "none", rate))).scalar()
    return groups.select(
        "*", response_rate(), try_divide(rate, baseline_rate).alias("lift")
    )


def funnel_summary(frame: DataFrame) -> DataFrame:
    """Return a single row of funnel counts and rates.

    ``any_response_pct`` counts rejections as responses, unlike the dashboard's response rate.
    """
    has_contact = is_non_empty("linkedin_contact")
    stages = ("applied", "interview", "evaluated", "rejected")
    counts = frame.agg(
        F.count("*").alias("total"),
        count_if(~is_actioned("app_status")).alias("unprocessed"),
        *[count_status("app_status", stage).alias(stage) for stage in stages],
        count_status("app_status", *SKIPPED_STATUSES).alias("skipped"),
        count_if(has_contact).alias("contacts"),
        count_if(has_contact & (col("linkedin_status") == "replied")).alias("replies"),
    )
    rates = {
        "any_response_pct": percent(
            col("rejected") + col("interview"), sum(map(col, stages))
        ),
        "rejection_pct": percent("rejected", "total"),
        "reply_pct": percent("replies", "contacts"),
    }
    return counts.withColumns(rates).drop("replies")


def funnel_rollup(frame: DataFrame) -> DataFrame:
    """Build a cube of funnel metrics by month, region and source.

    Pre-aggregates at the finest grain so the cube does not replicate every input row eight times.
    """
    dimensions = {
        "month": coalesce(month_label("date_applied"), lit("undated")),
        "region": region("location"),
        "source": col("source"),
    }
    base_counts = (
        frame.withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(_app_count(), *response_counts("app_status"))
    )
    metric_cols = ("app_count", "submitted", "positive")
    cube = base_counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"),
        *[F.sum(name).alias(name) for name in metric_cols],
    )
    labels = [
        when(col("rollup_level").bitwiseAND(bit) > 0, "ALL")
        .otherwise(col(name))
        .alias(name)
        for name, bit in zip(dimensions, (4, 2, 1))
    ]
    return cube.select("rollup_level", *labels, *metric_cols, response_rate())
