"""DuckDB reference queries for the jobs in :mod:`hirefunnel.plans.store`."""

from hirefunnel.plans.history_sql import LATEST_CHANGES, VALID_CHANGES
from hirefunnel.plans.sql_fragments import clean_text, exact_key, normalized_status

APPEND_APPLICATIONS = f"""
WITH entries AS (
    SELECT *, {exact_key(link="NULL")} AS external_key,
        company IS NOT NULL AND role IS NOT NULL AND source IS NOT NULL AS is_valid
    FROM (
        SELECT DISTINCT entry_id,
            {", ".join(f"{clean_text(column)} AS {column}" for column in ("company", "role", "location", "source", "app_status"))}
        FROM new_applications
    )
),
assessed AS (
    SELECT *, CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN external_key IN (SELECT external_key FROM jobs) THEN 'exists'
        WHEN entry_id > min(entry_id) OVER (PARTITION BY external_key, is_valid) THEN 'repeat'
        ELSE 'added' END AS outcome
    FROM entries
)
SELECT entry_id, external_key, outcome,
    (SELECT coalesce(max(id), 0) FROM jobs) + added_no AS job_id,
    (SELECT coalesce(max(id), 0) FROM applications) + added_no AS application_id,
    if(outcome = 'added', app_status, NULL) AS app_status
FROM (
    SELECT *, if(outcome = 'added', row_number() OVER (PARTITION BY outcome ORDER BY entry_id), NULL) AS added_no
    FROM assessed
)
"""

APPLY_STATUS_CHANGES = f"""
SELECT id, job_id, date_applied, coalesce(status, app_status) AS app_status, source_status, change_id
FROM applications LEFT JOIN ({LATEST_CHANGES}) USING (job_id)
"""

UNMATCHED_STATUS_CHANGES = f"""
SELECT change_id, job_id, status, changed_at FROM ({VALID_CHANGES}) ANTI JOIN applications USING (job_id)
"""


def _build_constraint_check_sql(table: str, column: str, rule: str) -> str:
    is_duplicate = f"{column} IN (SELECT {column} FROM {table} GROUP BY {column} HAVING count(*) > 1)"
    violation_conditions = {
        "primary_key": f"{column} IS NULL OR {is_duplicate}",
        "unique": is_duplicate,
        "required": f"coalesce({column}::VARCHAR, '') = ''",
        "foreign_key": f"{column} IS NOT NULL AND NOT EXISTS (FROM jobs WHERE jobs.id = {table}.{column})",
    }
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,
        count(*) AS bad_rows, min(id) AS first_bad_id
    FROM {table} WHERE {violation_conditions[rule]}
    """


CONSTRAINT_VIOLATIONS = "UNION ALL".join(
    [
        *[
            _build_constraint_check_sql(table, "id", "primary_key")
            for table in ("jobs", "applications", "skills")
        ],
        _build_constraint_check_sql("jobs", "external_key", "unique"),
        *[
            _build_constraint_check_sql("jobs", column, "required")
            for column in ("external_key", "company", "role", "source", "updated_at")
        ],
        *[
            _build_constraint_check_sql(table, "job_id", "foreign_key")
            for table in ("applications", "skills")
        ],
        *[
            _build_constraint_check_sql(table, "job_id", "required")
            for table in ("applications", "skills")
        ],
        _build_constraint_check_sql("skills", "skill", "required"),
    ]
)

REPAIR_STORE = """
WITH targets AS (SELECT id AS job_id, min(id) OVER (PARTITION BY external_key) AS kept_id FROM jobs)
SELECT 'jobs' AS table_name, job_id AS id, if(job_id = kept_id, 'kept', 'merged') AS outcome, kept_id AS job_id
FROM targets
UNION ALL
SELECT name, id, CASE WHEN kept_id IS NULL THEN 'orphan' WHEN kept_id = job_id THEN 'kept' ELSE 'moved' END, kept_id
FROM (SELECT 'applications' AS name, id, job_id FROM applications UNION ALL SELECT 'skills', id, job_id FROM skills)
LEFT JOIN targets USING (job_id)
"""

JOBS_WITHOUT_APPLICATION = """
SELECT id, company, role FROM jobs WHERE NOT EXISTS (FROM applications WHERE job_id = jobs.id)
"""

STATUS_DISAGREEMENTS = f"""
FROM (
    SELECT a.id AS application_id, a.job_id, {normalized_status(clean_text("a.app_status"))} AS app_status,
        {normalized_status(clean_text("j.normalized_status"))} AS job_status,
        if(e.job_id IS NULL, NULL, {normalized_status(clean_text("e.status"))}) AS edited_status
    FROM applications a JOIN jobs j ON j.id = a.job_id LEFT JOIN ({LATEST_CHANGES}) e ON e.job_id = a.job_id
)
WHERE app_status <> job_status OR app_status <> edited_status
"""
