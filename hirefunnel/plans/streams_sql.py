"""DuckDB SQL for the expected final output tables of the jobs in :mod:`hirefunnel.plans.streams`."""

from hirefunnel.plans.history_sql import LATEST_CHANGES, STATUS_HISTORY, VALID_CHANGES
from hirefunnel.plans.ingest_sql import INGEST_CHECKLIST, UNION_SOURCES
from hirefunnel.plans.merging_sql import MERGE_SOURCES
from hirefunnel.plans.openings_sql import FUNNEL_METRICS
from hirefunnel.plans.sql_fragments import NOW, count_where, to_utc_date, verdict

STREAM_SOURCE_INGEST = f"""
SELECT source, file_id, line_no, date_found, company, role, location, jd_url, normalized_status, score
FROM ({UNION_SOURCES})
"""

STREAM_MERGED_RECORDS = MERGE_SOURCES

STREAM_NEW_OPPORTUNITIES = f"""
SELECT jd_url, company, role, uploaded_at AS first_seen, count(*) OVER (PARTITION BY jd_url) AS sighting_count
FROM ({INGEST_CHECKLIST}) item JOIN checklist_lines USING (file_id, line_no)
WHERE starts_with(jd_url, 'http') AND {verdict(location="NULL")} = 'recommended'
    AND NOT EXISTS (FROM jobs WHERE jobs.jd_url = item.jd_url)
QUALIFY row_number() OVER (PARTITION BY jd_url ORDER BY uploaded_at, file_id, line_no) = 1
"""

STREAM_CURRENT_STATUS = LATEST_CHANGES

STREAM_WEEKLY_ACTIVITY = f"""
SELECT week_start, status, count(*) AS change_count,
    {count_where(f"{to_utc_date('received_at')} >= week_start + 7")} AS late_count
FROM (SELECT *, date_trunc('week', {to_utc_date("changed_at")})::DATE AS week_start FROM ({VALID_CHANGES}))
GROUP BY week_start, status
"""

STREAM_COMPANY_FUNNEL = f"""
SELECT company, {FUNNEL_METRICS}
FROM (
    SELECT company, coalesce(status, normalized_status) AS normalized_status
    FROM jobs LEFT JOIN ({LATEST_CHANGES}) ON job_id = id
)
GROUP BY company
"""

STREAM_OVERDUE_ALERTS = f"""
SELECT job_id, valid_from AS applied_at, valid_from + INTERVAL 336 HOUR AS due_at, valid_to AS cleared_at
FROM ({STATUS_HISTORY}) WHERE status = 'applied' AND due_at <= coalesce(valid_to, {NOW})
"""
