"""DuckDB reference queries for the jobs in :mod:`hirefunnel.plans.openings`."""

from hirefunnel.plans.sql_fragments import (
    ACTIVE_STATUSES_SQL,
    POSITIVE_STATUSES_SQL,
    SUBMITTED_STATUSES_SQL,
    TODAY,
    clean_text,
    count_where,
    response_rate,
    verdict,
)

IS_RECOMMENDED = f"in_pipeline = 1 AND {verdict()} = 'recommended'"
PUBLIC_LOCATION = "if(length(location) BETWEEN 1 AND 80, location, NULL)"
FUNNEL_METRICS = f"""count(*) AS tracked_roles, {count_where(f"normalized_status IN {ACTIVE_STATUSES_SQL}")} AS active_roles,
    {response_rate("normalized_status")} AS response_rate_pct"""

_IS_OVERDUE = f"normalized_status = 'applied' AND {TODAY} - date_found >= 14"

_AVERAGE_SCORE = """
SELECT (sign(total) * ((2 * abs(total) + scored * 10000000) // (2 * scored * 10000000))) / 100
FROM (
    SELECT (sum(score::VARCHAR::DECIMAL(28, 9)) * 1000000000)::HUGEINT AS total, count(*) AS scored
    FROM jobs WHERE isfinite(score)
)
"""

FUNNEL_KPIS = f"""
SELECT {FUNNEL_METRICS},
    {count_where("id IN (SELECT job_id FROM applications WHERE linkedin_status = 'sent')")} AS linkedin_sent,
    {count_where("in_pipeline = 1")} AS pending_pipeline, {count_where(IS_RECOMMENDED)} AS recommended_pipeline,
    ({_AVERAGE_SCORE}) AS avg_evaluated_score
FROM jobs
"""

STATUS_COUNTS = """
SELECT normalized_status AS status, count(*) AS job_count FROM jobs WHERE normalized_status <> 'unknown' GROUP BY 1
"""

MONTHLY_CADENCE = """
SELECT strftime(date_found, '%Y-%m') AS month, count(*) AS job_count FROM jobs WHERE date_found IS NOT NULL GROUP BY 1
"""

SCREEN_PENDING_ROLES = f"SELECT id AS job_id, company, role, {verdict()} AS verdict FROM jobs WHERE in_pipeline = 1"

RECENT_ROLES = f"""
SELECT row_number() OVER (ORDER BY date_found DESC, id)::INT AS rank_no, date_found, company, role,
    {PUBLIC_LOCATION} AS location, coalesce(normalized_status, 'unknown') AS status
FROM jobs WHERE date_found IS NOT NULL QUALIFY rank_no <= 10
"""

OVERDUE_FOLLOWUPS = f"""
SELECT id AS job_id, company, role, date_found, ({TODAY} - date_found)::INT AS age_days FROM jobs WHERE {_IS_OVERDUE}
"""

NEEDS_ATTENTION = f"""
SELECT row_number() OVER (ORDER BY age_days DESC, job_id)::INT AS rank_no, company, role, age_days
FROM ({OVERDUE_FOLLOWUPS}) QUALIFY rank_no <= 10
"""

COMPANY_SCORECARD = f"""
SELECT lower(coalesce({clean_text("company")}, '')) AS company_key, {FUNNEL_METRICS},
    {count_where(IS_RECOMMENDED)} AS recommended_roles, {count_where(_IS_OVERDUE)} AS overdue_roles,
    avg(score) FILTER (WHERE isfinite(score)) AS avg_score, max(date_found) AS last_found
FROM jobs GROUP BY 1
"""

SCORE_BAND_OUTCOMES = f"""
SELECT floor(score)::BIGINT AS score_band, count(*) AS job_count,
    {count_where(f"normalized_status IN {SUBMITTED_STATUSES_SQL}")} AS submitted,
    {count_where(f"normalized_status IN {POSITIVE_STATUSES_SQL}")} AS positive,
    {count_where("normalized_status IN ('skip', 'discarded')")} AS skipped,
    {response_rate("normalized_status")} AS response_rate_pct
FROM jobs WHERE isfinite(score) GROUP BY 1
"""

SKILL_DEMAND = f"""
WITH asked AS (
    SELECT lower({clean_text("skill")}) AS skill_key, category, job_id, in_pipeline, normalized_status
    FROM skills JOIN jobs ON jobs.id = job_id WHERE skill_key IS NOT NULL
),
usual AS (
    SELECT skill_key, category FROM asked WHERE category IS NOT NULL GROUP BY skill_key, category
    QUALIFY row_number() OVER (PARTITION BY skill_key ORDER BY count(*) DESC, category) = 1
)
SELECT skill_key, usual.category, count(DISTINCT job_id) AS job_count,
    count(DISTINCT job_id) FILTER (WHERE in_pipeline = 1) AS pending_count,
    count(DISTINCT job_id) FILTER (WHERE normalized_status IN {POSITIVE_STATUSES_SQL}) AS positive_count
FROM asked LEFT JOIN usual USING (skill_key) GROUP BY skill_key, usual.category
"""
