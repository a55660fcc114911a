"""DuckDB reference queries for the jobs in :mod:`hirefunnel.plans.ingest`."""

from hirefunnel.plans.sql_fragments import (
    WHITESPACE,
    clean_text,
    contains_any,
    count_where,
    exact_key,
    normalized_status,
)
from hirefunnel.schemas import SHEET_COLUMNS
from hirefunnel.vocabulary import (
    CANONICAL_STATUSES,
    NON_LOCATION_PREFIXES,
    LOCATION_KEYWORDS,
)

_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_WITHOUT_MIDNIGHT = (
    "if(contains(date_cell, '00:00:00'), split_part(date_cell, ' ', 1), date_cell)"
)
_DATE_TEXT = f"if(regexp_matches({_WITHOUT_MIDNIGHT}, '^{_ISO_DATE_PATTERN}'), left(date_cell, 10), {_WITHOUT_MIDNIGHT})"
_DATE_FOUND = f"""CASE WHEN regexp_full_match({_DATE_TEXT}, '{_ISO_DATE_PATTERN}') AND left(date_cell, 4) <> '0000'
    THEN try_cast({_DATE_TEXT} AS DATE) END"""

_STATUS = normalized_status("raw_status")

_SHEET_CELLS = f"""
SELECT file_id, line_no, {clean_text("date_found")} AS date_cell,
    {", ".join(f"{clean_text(column)} AS {column}" for column in SHEET_COLUMNS[1:])}
FROM sheet_rows
"""

INGEST_SHEET_ROWS = f"""
SELECT file_id, line_no, {_DATE_TEXT} AS date_text, {_DATE_FOUND} AS date_found, company, role, location,
    oa_status, interview_status, raw_status, {_STATUS} AS normalized_status, linkedin_contact,
    lower(linkedin_status) AS linkedin_status, jd_url
FROM ({_SHEET_CELLS})
WHERE line_no > 1 AND coalesce(company, role, location) IS NOT NULL
"""

SPLIT_TRACKER_LINES = f"""
SELECT file_id, line_no, cells[2] AS date_cell, cells[3] AS company, cells[4] AS role, cells[5] AS score_cell,
    cells[6] AS raw_status, cells[7] AS pdf_cell, cells[8] AS report_cell,
    {clean_text("array_to_string([coalesce(cell, '') FOR cell IN cells[9:]], ' | ')")} AS notes
FROM (
    SELECT *, [{clean_text("piece")} FOR piece IN string_split(line_text, '|')[2:-2]] AS cells
    FROM tracker_lines WHERE starts_with(line_text, '|')
)
WHERE len(cells) >= 8 AND regexp_full_match(cells[1], '[+-]?[0-9]+')
"""

_LOCATION = f"""[
    note FOR note IN [trim(piece, ' ') FOR piece IN string_split(notes, '|')]
    IF {contains_any("note", LOCATION_KEYWORDS)}
    AND NOT ({" OR ".join(f"starts_with(lower(note), '{prefix}')" for prefix in NON_LOCATION_PREFIXES)})
][1]"""

INGEST_TRACKER = rf"""
SELECT file_id, line_no, {_DATE_TEXT} AS date_text, {_DATE_FOUND} AS date_found, company, role,
    {_LOCATION} AS location, try_cast(regexp_extract(score_cell, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS score,
    raw_status, {_STATUS} AS normalized_status, contains(coalesce(pdf_cell, ''), '✅')::INT AS pdf_ready,
    {clean_text(r"regexp_extract(report_cell, '\]\(([^)]+)\)', 1)")} AS report_path, notes
FROM ({SPLIT_TRACKER_LINES})
"""

LOCATION_FROM_NOTES = f"SELECT file_id, line_no, location FROM ({INGEST_TRACKER}) WHERE location IS NOT NULL"

_LEFT_TRIMMED_LINE = f"regexp_replace(line_text, '^{WHITESPACE}+', '')"

INGEST_CHECKLIST = f"""
SELECT file_id, line_no, {clean_text("fields[1]")} AS jd_url, {clean_text("fields[2]")} AS company, {clean_text("fields[3]")} AS role
FROM (
    SELECT *, string_split(substr({_LEFT_TRIMMED_LINE}, 7), '|') AS fields
    FROM checklist_lines WHERE starts_with({_LEFT_TRIMMED_LINE}, '- [ ] ')
)
WHERE len(fields) >= 3
"""

UNION_SOURCES = f"""
SELECT source, file_id, line_no, source_rank, date_text, date_found, company, role, location, jd_url, raw_status,
    coalesce(normalized_status, 'unknown') AS normalized_status, score, coalesce(pdf_ready, 0) AS pdf_ready,
    report_path, notes, linkedin_contact, linkedin_status, oa_status, interview_status
FROM (
    SELECT 'excel' AS source, 1 AS source_rank, * FROM ({INGEST_SHEET_ROWS})
    UNION ALL BY NAME SELECT 'tracker' AS source, 2 AS source_rank, * FROM ({INGEST_TRACKER})
    UNION ALL BY NAME SELECT 'pipeline' AS source, 3 AS source_rank, * FROM ({INGEST_CHECKLIST})
)
"""

NORMALIZE_STATUSES = f"""
SELECT coalesce(raw_status, '') AS raw_status, normalized_status,
    normalized_status IN {CANONICAL_STATUSES} AS canonical, count(*) AS row_count
FROM ({UNION_SOURCES}) WHERE source <> 'pipeline'
GROUP BY ALL
"""

PARSE_FOUND_DATES = f"""
SELECT date_cell, {_DATE_TEXT} AS date_text, {_DATE_FOUND} AS date_found, count(*) AS row_count
FROM ({_SHEET_CELLS}) WHERE line_no > 1 AND date_cell IS NOT NULL
GROUP BY date_cell
"""

QUARANTINE_SOURCE_LINES = f"""
SELECT 'excel' AS source, file_id, line_no, CASE
    WHEN line_no <= 1 THEN 'header'
    WHEN coalesce(date_cell, {", ".join(SHEET_COLUMNS[1:])}) IS NULL THEN 'blank'
    ELSE 'no_identity' END AS reason
FROM ({_SHEET_CELLS}) ANTI JOIN ({INGEST_SHEET_ROWS}) USING (file_id, line_no)
UNION ALL
SELECT 'tracker', file_id, line_no, CASE
    WHEN {clean_text("line_text")} IS NULL THEN 'blank'
    WHEN NOT starts_with(line_text, '|') THEN 'not_item'
    WHEN len(string_split(line_text, '|')) < 10 THEN 'too_few_fields'
    ELSE 'bad_number' END
FROM tracker_lines ANTI JOIN ({SPLIT_TRACKER_LINES}) USING (file_id, line_no)
UNION ALL
SELECT 'pipeline', file_id, line_no, CASE
    WHEN {clean_text("line_text")} IS NULL THEN 'blank'
    WHEN NOT starts_with({_LEFT_TRIMMED_LINE}, '- [ ] ') THEN 'not_item'
    ELSE 'too_few_fields' END
FROM checklist_lines ANTI JOIN ({INGEST_CHECKLIST}) USING (file_id, line_no)
"""

SOURCE_LINES = """
SELECT 'excel' AS source, file_id, line_no, uploaded_at FROM sheet_rows
UNION ALL SELECT 'tracker', file_id, line_no, uploaded_at FROM tracker_lines
UNION ALL SELECT 'pipeline', file_id, line_no, uploaded_at FROM checklist_lines
"""

SOURCE_FILE_QUALITY = f"""
SELECT source, file_id, count(*) AS line_count, count(exact_key) AS kept_count,
    {count_where("exact_key IS NOT NULL AND (company IS NULL OR role IS NULL)")} AS nameless_count,
    {count_where("date_text IS NOT NULL AND date_found IS NULL")} AS bad_date_count,
    {count_where(f"normalized_status NOT IN {CANONICAL_STATUSES}")} AS stray_status_count,
    count(exact_key) - count(DISTINCT exact_key) AS repeat_count
FROM ({SOURCE_LINES})
LEFT JOIN (SELECT *, {exact_key()} AS exact_key FROM ({UNION_SOURCES})) USING (source, file_id, line_no)
GROUP BY source, file_id
"""
