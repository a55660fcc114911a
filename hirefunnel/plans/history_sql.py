"""DuckDB reference queries for the jobs in :mod:`hirefunnel.plans.history`."""

from hirefunnel.plans.sql_fragments import (
    NOW,
    TODAY,
    count_where,
    days_between,
    percent,
    to_utc_date,
)

VALID_CHANGES = """
SELECT DISTINCT change_id, job_id, new_status AS status, changed_at, received_at
FROM status_changes WHERE new_status IS NOT NULL AND changed_at IS NOT NULL
"""

LATEST_CHANGES = f"""
SELECT job_id, status, changed_at, change_id, count(*) OVER (PARTITION BY job_id) AS change_count
FROM ({VALID_CHANGES})
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

STATUS_HISTORY = f"""
SELECT job_id, row_number() OVER job::INT AS spell_no, status, changed_at AS valid_from,
    lead(changed_at) OVER job AS valid_to
FROM (
    FROM ({VALID_CHANGES})
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY job_id ORDER BY changed_at, change_id)
)
WINDOW job AS (PARTITION BY job_id ORDER BY changed_at, change_id)
"""

STATUS_TRANSITIONS = f"""
WITH spells AS ({STATUS_HISTORY})
SELECT from_status, to_status, count(*) AS move_count,
    {percent("count(*)", "sum(count(*)) OVER (PARTITION BY from_status)")} AS share_pct,
    avg(days) AS mean_days, median(days) AS median_days
FROM (
    SELECT s.status AS from_status, n.status AS to_status, {days_between("s.valid_from", "s.valid_to")} AS days
    FROM spells s JOIN spells n ON n.job_id = s.job_id AND n.spell_no = s.spell_no + 1
)
GROUP BY from_status, to_status
"""

DAILY_STATUS_BACKLOG = f"""
SELECT as_of_day::DATE AS as_of_day, status, count(*) AS job_count
FROM (
    SELECT status, unnest(range(
        greatest({to_utc_date("valid_from")}, DATE '2025-01-01'), least({to_utc_date("valid_to")}, {TODAY}), INTERVAL 1 DAY
    )) AS as_of_day
    FROM ({STATUS_HISTORY})
)
GROUP BY ALL
"""

RESPONSE_TIMES = f"""
WITH spells AS ({STATUS_HISTORY})
SELECT s.job_id, s.valid_from AS applied_at, {days_between("s.valid_from", "min(answer.valid_from)")} AS wait_days
FROM (
    FROM spells WHERE status = 'applied' QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY spell_no) = 1
) s
LEFT JOIN spells answer ON answer.job_id = s.job_id AND answer.spell_no > s.spell_no
    AND answer.status IN ('responded', 'interview', 'offer', 'rejected')
GROUP BY s.job_id, s.valid_from
"""

COHORT_RESPONSE = f"""
SELECT strftime({to_utc_date("applied_at")}, '%Y-%m') AS cohort_month, count(*) AS applied_count,
    count(wait_days) AS answered_count, {count_where("wait_days <= 7")} AS within_7,
    {count_where("wait_days <= 14")} AS within_14, {count_where("wait_days <= 30")} AS within_30
FROM ({RESPONSE_TIMES}) GROUP BY 1
"""

ANSWER_TIME_CURVE = f"""
WITH waits AS (
    SELECT coalesce(wait_days <= open_days, false) AS answered, floor(if(answered, wait_days, open_days))::INT AS day_no
    FROM (SELECT wait_days, {days_between("applied_at", NOW)} AS open_days FROM ({RESPONSE_TIMES}))
    WHERE open_days >= 0
)
SELECT *, 1 - product(1 - answered_count / waiting_count) OVER (ORDER BY day_no) AS answer_chance
FROM (
    SELECT day_no, (SELECT count(*) FROM waits later WHERE later.day_no >= waits.day_no) AS waiting_count,
        {count_where("answered")} AS answered_count
    FROM waits GROUP BY day_no
)
"""
