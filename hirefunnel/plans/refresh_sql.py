"""DuckDB reference queries for the jobs in :mod:`hirefunnel.plans.refresh`."""

from hirefunnel.plans.ingest_sql import SOURCE_LINES, UNION_SOURCES
from hirefunnel.plans.merging_sql import merged
from hirefunnel.plans.sql_fragments import CUTOFF, NOW, REMOTE, exact_key

_EARLY_OBSERVATIONS = f"""
SELECT o.* FROM ({UNION_SOURCES}) o JOIN ({SOURCE_LINES}) USING (source, file_id, line_no) WHERE uploaded_at < {CUTOFF}
"""

REBUILD_STORE = f"""
SELECT id, {exact_key()} AS external_key, date_found, coalesce(company, '') AS company,
    coalesce(role, '') AS role, location, {REMOTE} AS remote, jd_url, source,
    source_detail, score, report_path, pdf_ready, in_pipeline, raw_status, normalized_status, {NOW} AS updated_at,
    id AS application_id, date_found AS date_applied, normalized_status AS app_status, raw_status AS source_status,
    linkedin_contact, linkedin_status, oa_status, interview_status, notes, excel_present, career_ops_present
FROM (SELECT *, row_number() OVER (ORDER BY first_turn) AS id FROM ({merged()}))
"""

REFRESH_RESTART = f"""
SELECT run_no, normalized_status AS status, count(*) AS job_count, count(*) AS application_count
FROM (
    SELECT unnest([1, 2]) AS run_no, normalized_status FROM ({merged(_EARLY_OBSERVATIONS)})
    UNION ALL SELECT 3, normalized_status FROM ({merged()})
)
GROUP BY run_no, normalized_status
"""

_OUTPUT_COLUMNS = "company, role, location, date_found, jd_url, normalized_status, score, source_detail"

REFRESH_INCREMENTAL = f"""
SELECT entity_key, {_OUTPUT_COLUMNS}, CASE
    WHEN NOT coalesce(existed, false) THEN 'added'
    WHEN earlier IS DISTINCT FROM struct_pack({_OUTPUT_COLUMNS}) THEN 'changed'
    ELSE 'unchanged' END AS change_kind
FROM ({merged()})
LEFT JOIN (
    SELECT entity_key, true AS existed, struct_pack({_OUTPUT_COLUMNS}) AS earlier FROM ({merged(_EARLY_OBSERVATIONS)})
) USING (entity_key)
"""

_OLDEST_PER_KEY = (
    "QUALIFY row_number() OVER (PARTITION BY external_key ORDER BY id) = 1"
)
_JOB_COLUMNS = "external_key, company, role, normalized_status, score, updated_at"

UPSERT_JOBS = f"""
WITH fresh AS MATERIALIZED (SELECT * FROM ({REBUILD_STORE}) {_OLDEST_PER_KEY}),
updated AS (
    SELECT stored_id AS id, {_JOB_COLUMNS}
    FROM fresh JOIN (SELECT external_key, min(id) AS stored_id FROM jobs GROUP BY external_key) USING (external_key)
)
SELECT *, 'updated' AS merge_action FROM updated
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM jobs) + row_number() OVER (ORDER BY id), {_JOB_COLUMNS}, 'inserted'
FROM fresh ANTI JOIN jobs USING (external_key)
UNION ALL
SELECT id, {_JOB_COLUMNS}, 'kept' FROM jobs ANTI JOIN updated USING (id)
"""

SNAPSHOT_DIFF = f"""
SELECT external_key, CASE
    WHEN old_status IS NULL THEN 'added'
    WHEN new_status IS NULL THEN 'removed'
    ELSE 'status_changed' END AS change_kind,
    old_status, new_status
FROM (SELECT external_key, coalesce(normalized_status, 'unknown') AS old_status FROM jobs {_OLDEST_PER_KEY})
FULL JOIN (
    SELECT external_key, normalized_status AS new_status FROM ({REBUILD_STORE}) {_OLDEST_PER_KEY}
) USING (external_key)
WHERE old_status IS DISTINCT FROM new_status
"""
