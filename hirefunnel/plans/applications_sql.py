"""DuckDB reference queries for the jobs in :mod:`hirefunnel.plans.applications`."""

from hirefunnel.plans.sql_fragments import (
    APPLICATIONS_WITH_JOBS,
    NOW,
    POSITIVE_STATUSES_SQL,
    WHITESPACE,
    SUBMITTED_STATUSES_SQL,
    TODAY,
    count_where,
    percent,
    response_rate,
    slugify,
)
from hirefunnel.vocabulary import REGIONS

_REJECTED_COUNT = count_where("app_status = 'rejected'")
_INTERVIEW_COUNT = count_where("app_status = 'interview'")
_WEEK_START = "date_trunc('week', date_applied)::DATE"
_WEEK_LABEL = f"{_WEEK_START}::VARCHAR || '/' || ({_WEEK_START} + 6)::VARCHAR"
_PERCENT_OF_TOTAL = percent("count(*)", "sum(count(*)) OVER ()")
_RANK = "row_number() OVER (ORDER BY count(*) DESC, min(j.id))::INT AS rank_no"

_TRIMMED_LOCATION = (
    f"regexp_replace(coalesce(location, ''), '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"
)
_REGION = f"""CASE
    WHEN {_TRIMMED_LOCATION} = '' THEN 'Unknown'
    WHEN contains(lower(location), 'remote') THEN 'Remote'
    {" ".join(f"WHEN {_TRIMMED_LOCATION} IN {list(places)} THEN '{name}'" for name, places in REGIONS.items())}
    ELSE {_TRIMMED_LOCATION} END"""

ANALYSIS_FRAME = f"""
SELECT a.id AS application_id, job_id, date_found, company, role, location, remote, date_applied, app_status,
    linkedin_contact, linkedin_status, {_WEEK_LABEL} AS week, strftime(date_applied, '%Y-%m') AS month,
    coalesce(app_status <> 'unknown', false) AS actioned
FROM {APPLICATIONS_WITH_JOBS}
"""

STATUS_SHARE = f"""
SELECT coalesce(app_status, 'unknown') AS app_status, count(*) AS app_count, {_PERCENT_OF_TOTAL} AS pct
FROM applications GROUP BY 1
"""

STATUS_SHARE_ACTIONED = f"""
SELECT app_status, count(*) AS app_count, {_PERCENT_OF_TOTAL} AS pct
FROM {APPLICATIONS_WITH_JOBS} WHERE app_status <> 'unknown' GROUP BY 1
"""

MONTH_WEEK_VOLUME = """
SELECT strftime(date_applied, '%Y-%m') AS month, strftime(date_applied, '%W') AS week, count(*) AS app_count
FROM applications WHERE date_applied IS NOT NULL GROUP BY ALL
"""

WEEKLY_CADENCE = f"""
SELECT *, row_number() OVER (ORDER BY app_count DESC, week_start) = 1 AS is_peak
FROM (
    SELECT {_WEEK_START} AS week_start, {_WEEK_LABEL} AS week, count(*) AS app_count
    FROM {APPLICATIONS_WITH_JOBS} WHERE date_applied IS NOT NULL GROUP BY ALL
)
"""

SOURCE_REJECTION_RATE = f"""
SELECT source, count(*) AS app_count, {_REJECTED_COUNT} AS rejected, {percent(_REJECTED_COUNT, "count(*)")} AS rejection_rate
FROM {APPLICATIONS_WITH_JOBS} GROUP BY source
"""

COMPANY_REJECTION_RATE = f"""
SELECT company, count(*) AS total_apps, {_REJECTED_COUNT} AS rejected, {percent(_REJECTED_COUNT, "count(*)")} AS rejection_rate_pct
FROM {APPLICATIONS_WITH_JOBS} GROUP BY company HAVING rejection_rate_pct > 50
"""

WORK_TYPE_BREAKDOWN = f"""
SELECT if(remote = 1, 'Remote', 'On-site / Hybrid') AS work_type, count(*) AS app_count,
    {_REJECTED_COUNT} AS rejected, {_INTERVIEW_COUNT} AS interviews
FROM {APPLICATIONS_WITH_JOBS} GROUP BY 1
"""

REGION_DISTRIBUTION = f"""
SELECT {_REGION} AS region, count(*) AS app_count FROM {APPLICATIONS_WITH_JOBS} WHERE app_status <> 'unknown' GROUP BY 1
"""

TOP_LOCATIONS = f"""
SELECT {_RANK}, location, count(*) AS app_count
FROM {APPLICATIONS_WITH_JOBS} WHERE location <> '' GROUP BY location QUALIFY rank_no <= 10
"""

TOP_COMPANIES = f"""
SELECT {_RANK}, company, count(*) AS app_count FROM {APPLICATIONS_WITH_JOBS} GROUP BY company QUALIFY rank_no <= 10
"""

TOP_COMPANY_OUTCOMES = f"""
SELECT {_RANK}, company, count(*) AS app_count, {_REJECTED_COUNT} AS rejected, {_INTERVIEW_COUNT} AS interviews
FROM {APPLICATIONS_WITH_JOBS} WHERE app_status <> 'unknown' GROUP BY company QUALIFY rank_no <= 12
"""

REPEAT_COMPANIES = f"""
SELECT company, count(*) AS app_count FROM {APPLICATIONS_WITH_JOBS} GROUP BY company HAVING app_count > 1
"""

FIRST_APPLICATION_PER_COMPANY = f"""
SELECT company, role, date_applied, job_id, a.id AS application_id FROM {APPLICATIONS_WITH_JOBS}
QUALIFY row_number() OVER (PARTITION BY company ORDER BY date_applied NULLS FIRST, job_id, a.id) = 1
"""

REJECTED_APPLICATIONS = f"""
SELECT a.id AS application_id, company, role, date_applied, app_status
FROM {APPLICATIONS_WITH_JOBS} WHERE app_status = 'rejected'
"""

STALE_APPLICATIONS = f"""
SELECT a.id AS application_id, company, role, date_applied, ({TODAY} - date_applied)::INT AS days_waiting
FROM {APPLICATIONS_WITH_JOBS} WHERE app_status = 'applied' AND days_waiting > 14
"""

_DAYS_SINCE_MIDNIGHT = f"(epoch({NOW}) - epoch(date_applied)) / 86400"

WAITING_APPLICATIONS = f"""
SELECT a.id AS application_id, company, role, date_applied, floor({_DAYS_SINCE_MIDNIGHT})::INT AS days_waiting
FROM {APPLICATIONS_WITH_JOBS} WHERE app_status = 'waiting' AND {_DAYS_SINCE_MIDNIGHT} > 14
"""

REPEAT_APPLICATIONS = f"""
SELECT id AS application_id, lag(id) OVER title AS previous_application_id, company_slug, role_slug,
    (date_applied - lag(date_applied) OVER title)::INT AS gap_days
FROM (
    SELECT a.id, date_applied, {slugify("company")} AS company_slug, {slugify("role")} AS role_slug
    FROM {APPLICATIONS_WITH_JOBS}
)
WHERE date_applied IS NOT NULL AND company_slug <> '' AND role_slug <> ''
WINDOW title AS (PARTITION BY company_slug, role_slug ORDER BY date_applied, id)
QUALIFY gap_days <= 30
"""

OUTREACH_LIST = f"""
SELECT a.id AS application_id, company, role, linkedin_contact, linkedin_status, app_status
FROM {APPLICATIONS_WITH_JOBS} WHERE linkedin_contact <> ''
"""

OUTREACH_STATUS_COUNTS = """
SELECT coalesce(linkedin_status, '') AS linkedin_status, count(*) AS app_count
FROM applications WHERE linkedin_contact <> '' GROUP BY 1
"""

OUTREACH_EFFECT = f"""
WITH rates AS (
    SELECT CASE
        WHEN coalesce(linkedin_contact, '') = '' THEN 'none'
        WHEN linkedin_status = 'replied' THEN 'replied'
        ELSE 'contacted' END AS outreach,
        count(*) AS submitted, {count_where(f"app_status IN {POSITIVE_STATUSES_SQL}")} AS positive,
        {response_rate("app_status")} AS response_rate_pct
    FROM applications WHERE app_status IN {SUBMITTED_STATUSES_SQL} GROUP BY 1
)
SELECT *, (positive / submitted) / (SELECT nullif(positive / submitted, 0) FROM rates WHERE outreach = 'none') AS lift
FROM rates
"""

FUNNEL_SUMMARY = f"""
SELECT * EXCLUDE (replies),
    {percent("rejected + interview", "applied + rejected + interview + evaluated")} AS any_response_pct,
    {percent("rejected", "total")} AS rejection_pct, {percent("replies", "contacts")} AS reply_pct
FROM (
    SELECT count(*) AS total, {count_where("coalesce(app_status, 'unknown') = 'unknown'")} AS unprocessed,
        {count_where("app_status = 'applied'")} AS applied, {_INTERVIEW_COUNT} AS interview,
        {count_where("app_status = 'evaluated'")} AS evaluated, {_REJECTED_COUNT} AS rejected,
        {count_where("app_status IN ('skip', 'discarded')")} AS skipped,
        {count_where("linkedin_contact <> ''")} AS contacts,
        {count_where("linkedin_contact <> '' AND linkedin_status = 'replied'")} AS replies
    FROM {APPLICATIONS_WITH_JOBS}
)
"""

FUNNEL_ROLLUP = f"""
SELECT grouping(m, r, s)::INT AS rollup_level, if(grouping(m) = 1, 'ALL', m) AS month,
    if(grouping(r) = 1, 'ALL', r) AS region, if(grouping(s) = 1, 'ALL', s) AS source, count(*) AS app_count,
    {count_where(f"app_status IN {SUBMITTED_STATUSES_SQL}")} AS submitted, {count_where(f"app_status IN {POSITIVE_STATUSES_SQL}")} AS positive,
    {response_rate("app_status")} AS response_rate_pct
FROM (
    SELECT coalesce(strftime(date_applied, '%Y-%m'), 'undated') AS m, {_REGION} AS r, source AS s, app_status
    FROM {APPLICATIONS_WITH_JOBS}
)
GROUP BY CUBE (m, r, s) HAVING count(*) > 0
"""


def _build_coverage_sql(section: str, query: str, weight_expr: str) -> str:
    return f"""
    SELECT '{section}' AS section, count(*) AS row_count, coalesce(sum({weight_expr}), 0)::BIGINT AS applications_covered
    FROM ({query})
    """


ANALYSIS_REPORT = "UNION ALL".join(
    [
        _build_coverage_sql(
            "status_share_actioned", STATUS_SHARE_ACTIONED, "app_count"
        ),
        _build_coverage_sql("weekly_cadence", WEEKLY_CADENCE, "app_count"),
        _build_coverage_sql("top_company_outcomes", TOP_COMPANY_OUTCOMES, "app_count"),
        _build_coverage_sql("region_distribution", REGION_DISTRIBUTION, "app_count"),
        _build_coverage_sql("outreach_list", OUTREACH_LIST, "1"),
        _build_coverage_sql("rejected_applications", REJECTED_APPLICATIONS, "1"),
        _build_coverage_sql("stale_applications", STALE_APPLICATIONS, "1"),
        _build_coverage_sql("funnel_summary", FUNNEL_SUMMARY, "total"),
    ]
)

INSIGHTS_REPORT = "UNION ALL".join(
    [
        _build_coverage_sql("status_share", STATUS_SHARE, "app_count"),
        _build_coverage_sql("month_week_volume", MONTH_WEEK_VOLUME, "app_count"),
        _build_coverage_sql(
            "source_rejection_rate", SOURCE_REJECTION_RATE, "app_count"
        ),
        _build_coverage_sql(
            "outreach_status_counts", OUTREACH_STATUS_COUNTS, "app_count"
        ),
        _build_coverage_sql("work_type_breakdown", WORK_TYPE_BREAKDOWN, "app_count"),
        _build_coverage_sql("top_locations", TOP_LOCATIONS, "app_count"),
        _build_coverage_sql("waiting_applications", WAITING_APPLICATIONS, "1"),
    ]
)
