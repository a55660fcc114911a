"""DuckDB reference queries for the jobs in :mod:`hirefunnel.plans.exports`."""

from hirefunnel.plans.applications_sql import REGION_DISTRIBUTION
from hirefunnel.plans.openings_sql import (
    FUNNEL_KPIS,
    IS_RECOMMENDED,
    NEEDS_ATTENTION,
    PUBLIC_LOCATION,
    RECENT_ROLES,
    STATUS_COUNTS,
)
from hirefunnel.plans.sql_fragments import TODAY

EXPORT_QUEUE_CSV = f"""
SELECT row_number() OVER (ORDER BY jobs.company NULLS FIRST, jobs.role, id) AS queue_no,
    nullif(company, '') AS company, nullif(role, '') AS role, {PUBLIC_LOCATION} AS location,
    nullif(jd_url, '') AS jd_url
FROM jobs WHERE {IS_RECOMMENDED}
"""


def _build_chart_series_sql(
    chart: str, label_expr: str, order_by: str, predicate: str = "bar_no > 0"
) -> str:
    return f"""
    SELECT '{chart}' AS chart, row_number() OVER (ORDER BY {order_by})::INT AS bar_no, label, count(*) AS job_count
    FROM (SELECT id, {label_expr} AS label FROM jobs) WHERE label IS NOT NULL GROUP BY label QUALIFY {predicate}
    """


_COMPANY_SERIES = _build_chart_series_sql(
    "company", "coalesce(company, '')", "count(*) DESC, min(id)", "bar_no <= 10"
)

EXPORT_CHART_SERIES = "UNION ALL".join(
    [
        _build_chart_series_sql(
            "status", "nullif(normalized_status, 'unknown')", "min(id)"
        ),
        _build_chart_series_sql("month", "strftime(date_found, '%Y-%m')", "label"),
        _COMPANY_SERIES,
        _build_chart_series_sql(
            "location", PUBLIC_LOCATION, "count(*) DESC, min(id)", "bar_no <= 10"
        ),
    ]
)

_LATEST_PROFILE = "FROM search_profiles ORDER BY profile_id DESC LIMIT 1"

EXPORT_DASHBOARD_JSON = f"""
SELECT '2026-09-01T02:00:00+00:00' AS refreshed_at,
    coalesce((SELECT headline {_LATEST_PROFILE}), '') AS headline,
    coalesce((SELECT primary_roles {_LATEST_PROFILE}), []) AS primary_roles,
    coalesce((SELECT secondary_roles {_LATEST_PROFILE}), []) AS secondary_roles,
    kpis.*,
    (
        SELECT coalesce(list(struct_pack(status, "count" := job_count) ORDER BY status), []) FROM ({STATUS_COUNTS})
    ) AS status_counts,
    (
        SELECT coalesce(list(struct_pack(company := label, "count" := job_count) ORDER BY bar_no), [])
        FROM ({_COMPANY_SERIES})
    ) AS top_companies,
    (
        SELECT coalesce(list(struct_pack(
            date_found := date_found::VARCHAR, company := coalesce(company, ''), "role" := coalesce(role, ''),
            "location" := coalesce(location, ''), status
        ) ORDER BY rank_no), [])
        FROM ({RECENT_ROLES})
    ) AS recent_roles
FROM ({FUNNEL_KPIS}) kpis
"""

EXPORT_DAILY_SUMMARY = f"""
WITH document AS MATERIALIZED ({EXPORT_DASHBOARD_JSON}),
sections(section, lines) AS (
    SELECT 'Positioning', [
        'Headline: ' || coalesce(nullif(headline, ''), 'Not set'),
        'Primary targets: ' || coalesce(nullif(array_to_string(primary_roles, ', '), ''), 'Not set'),
        'Secondary targets: ' || coalesce(nullif(array_to_string(secondary_roles, ', '), ''), 'Not set')
    ] FROM document
    UNION ALL
    SELECT 'Snapshot', [
        'Tracked roles: ' || tracked_roles,
        'Active roles: ' || active_roles,
        'Response rate: ' || response_rate_pct || '%',
        'LinkedIn outreach sent: ' || linkedin_sent,
        'Pending pipeline items: ' || pending_pipeline,
        'Recommended pipeline items: ' || recommended_pipeline,
        'Average evaluated score: ' || coalesce(avg_evaluated_score::VARCHAR, 'N/A')
    ] FROM document
    UNION ALL
    SELECT 'Status Breakdown', [s.status || ': ' || s."count" FOR s IN status_counts] FROM document
    UNION ALL
    SELECT 'Recent Activity',
        [r.date_found || ': ' || concat_ws(' | ', r.company, r."role", r.status) FOR r IN recent_roles]
    FROM document
    UNION ALL
    SELECT 'Recommended Opportunity Queue', coalesce(
        list(concat_ws(' | ', coalesce(company, ''), coalesce(role, ''), jd_url) ORDER BY queue_no),
        ['No recommended pipeline items right now.']
    ) FROM ({EXPORT_QUEUE_CSV}) WHERE queue_no <= 15
    UNION ALL
    SELECT 'Needs Attention', coalesce(
        list(concat(company, ' | ', role, ' | ', age_days, ' days with no response') ORDER BY rank_no),
        ['No overdue follow-ups in the public snapshot.']
    ) FROM ({NEEDS_ATTENTION})
)
SELECT section, generate_subscripts(lines, 1)::INT AS "position", unnest(lines) AS line FROM sections
"""

PRIVACY_AUDIT = r"""
WITH shown AS (
    UNPIVOT (SELECT id AS job_id, company, role, location, jd_url FROM jobs)
    ON company, role, location, jd_url INTO NAME field_name VALUE content
)
SELECT job_id, field_name, 'email' AS finding FROM shown
WHERE regexp_matches(content, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
UNION ALL
SELECT job_id, field_name, 'phone' FROM shown WHERE regexp_matches(content, '[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}')
UNION ALL
SELECT job_id, field_name, 'contact' FROM shown WHERE EXISTS (
    FROM applications a
    WHERE a.job_id = shown.job_id AND trim(linkedin_contact, ' ') <> ''
        AND contains(lower(content), lower(trim(linkedin_contact, ' ')))
)
UNION ALL
SELECT job_id, field_name, 'overlong' FROM shown WHERE field_name = 'location' AND length(content) > 80
"""


def _null_if_redacted(field: str) -> str:
    return (
        f"if(list_contains(withheld, '{field}'), NULL, nullif({field}, '')) AS {field}"
    )


PUBLISH_SANITIZED_ROLES = f"""
SELECT id AS job_id, date_found, {_null_if_redacted("company")}, {_null_if_redacted("role")},
    {_null_if_redacted("location")}, coalesce(normalized_status, 'unknown') AS status, {_null_if_redacted("jd_url")},
    ({TODAY} - date_found)::INT AS age_days, coalesce(len(withheld), 0)::INT AS withheld_count
FROM jobs LEFT JOIN (
    SELECT job_id AS id, list(DISTINCT field_name) AS withheld FROM ({PRIVACY_AUDIT}) GROUP BY 1
) USING (id)
"""


def _blank_if_flagged(field: str) -> str:
    return f"if(id IN (SELECT job_id FROM findings WHERE field_name = '{field}'), '', {field}) AS {field}"


def _concat_with_pipes(*columns: str) -> str:
    return " || ' | ' || ".join(
        f"coalesce({column}::VARCHAR, '')" for column in columns
    )


def _build_sorted_section_sql(section: str, query: str, *columns: str) -> str:
    lines_query = f"SELECT {_concat_with_pipes(*columns)} AS line FROM ({query})"
    return f"SELECT '{section}', row_number() OVER (ORDER BY line), line FROM ({lines_query})"


_SITE_ITEMS = f"""
SELECT 'queue' AS section, queue_no AS "position", {_concat_with_pipes("company", "role", "location", "jd_url")} AS line
FROM ({EXPORT_QUEUE_CSV})
UNION ALL
SELECT 'summary', row_number() OVER (ORDER BY list_position([
    'Positioning', 'Snapshot', 'Status Breakdown', 'Recent Activity', 'Recommended Opportunity Queue', 'Needs Attention'
], section), "position"), line
FROM ({EXPORT_DAILY_SUMMARY})
UNION ALL SELECT 'top_companies', bar_no, {_concat_with_pipes("label", "job_count")} FROM ({_COMPANY_SERIES})
UNION ALL
SELECT 'recent_roles', rank_no, {_concat_with_pipes("date_found", "company", "role", "location", "status")} FROM ({RECENT_ROLES})
UNION ALL {_build_sorted_section_sql("charts", EXPORT_CHART_SERIES, "chart", "bar_no", "label", "job_count")}
UNION ALL {_build_sorted_section_sql("regions", REGION_DISTRIBUTION, "region", "app_count")}
"""

# Run the individual report queries over redacted jobs. Screening is evaluated on the stored values, before redaction.
PUBLISH_PUBLIC_SITE = f"""
WITH findings AS MATERIALIZED ({PRIVACY_AUDIT}),
withheld AS MATERIALIZED (
    SELECT * REPLACE ({", ".join(map(_blank_if_flagged, ("company", "role", "location", "jd_url")))})
    FROM (SELECT *, {IS_RECOMMENDED} AS recommended FROM jobs)
)
FROM (WITH jobs AS (FROM withheld) {_SITE_ITEMS.replace(IS_RECOMMENDED, "recommended")})
"""
