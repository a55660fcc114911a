"""DuckDB reference queries for the jobs in :mod:`hirefunnel.plans.merging`."""

from hirefunnel.plans.ingest_sql import UNION_SOURCES
from hirefunnel.plans.sql_fragments import REMOTE, count_where, exact_key, slugify

_MATCH_KEYS = f"{exact_key()} AS exact_key, {slugify('company')} || '::' || {slugify('role')} AS match_prefix"


def build_resolution_sql(observations_sql: str = UNION_SOURCES) -> str:
    """Build a query that resolves observations sequentially per company, adding ``turn``, ``entity_key`` and ``decision``."""
    return f"""
    WITH RECURSIVE queue AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY block ORDER BY turn) AS step
        FROM (
            SELECT *, split_part(exact_key, '::', 1) AS block,
                row_number() OVER (ORDER BY source_rank, file_id, line_no) AS turn
            FROM (SELECT *, {_MATCH_KEYS} FROM ({observations_sql}))
        )
    ),
    replay(block, step, known, entity_key, decision) AS (
        SELECT DISTINCT block, 0::BIGINT, []::VARCHAR[], NULL::VARCHAR, NULL::VARCHAR FROM queue
        UNION ALL
        SELECT block, step, if(verdict IN ('exact', 'prefix'), known, list_append(known, exact_key)),
            if(verdict = 'prefix', candidates[1], exact_key), verdict
        FROM (
            SELECT *, CASE
                WHEN list_contains(known, exact_key) THEN 'exact'
                WHEN len(candidates) = 1 THEN 'prefix'
                WHEN len(candidates) = 0 THEN 'new'
                ELSE 'ambiguous' END AS verdict
            FROM (
                SELECT q.block, q.step, q.exact_key, r.known,
                    [k FOR k IN r.known IF starts_with(k, q.match_prefix)] AS candidates
                FROM replay r JOIN queue q ON q.block = r.block AND q.step = r.step + 1
            )
        )
    )
    SELECT queue.*, entity_key, decision FROM queue JOIN replay USING (block, step)
    """


def _first_non_null(column: str, condition: str = "true") -> str:
    return (
        f"arg_min({column}, turn) FILTER (WHERE {column} IS NOT NULL AND {condition})"
    )


def _last_non_null(column: str, condition: str = "true") -> str:
    return (
        f"arg_max({column}, turn) FILTER (WHERE {column} IS NOT NULL AND {condition})"
    )


def merged(observations_sql: str = UNION_SOURCES) -> str:
    """Build a query for the golden records, including the ``first_turn`` ordering column."""
    return f"""
    SELECT entity_key, arg_min_null(company, turn) AS company, arg_min_null(role, turn) AS role,
        {_first_non_null("location")} AS location, {_first_non_null("date_text")} AS date_text,
        arg_min_null(date_found, turn) FILTER (WHERE date_text IS NOT NULL) AS date_found,
        {_first_non_null("jd_url")} AS jd_url,
        coalesce({_last_non_null("raw_status", "source = 'tracker'")}, {_first_non_null("raw_status", "source = 'excel'")}) AS raw_status,
        coalesce({_last_non_null("normalized_status", "normalized_status <> 'unknown'")}, 'unknown') AS normalized_status,
        {_last_non_null("score")} AS score, {_last_non_null("report_path")} AS report_path, max(pdf_ready) AS pdf_ready,
        bool_or(source = 'pipeline')::INT AS in_pipeline, bool_or(source = 'excel')::INT AS excel_present,
        bool_or(source = 'tracker')::INT AS career_ops_present,
        array_to_string(list_sort(list(DISTINCT if(source = 'excel', 'career.xlsx', 'career-ops'))), ', ') AS source,
        array_to_string(list_sort(list(DISTINCT source)), ', ') AS source_detail,
        {_first_non_null("linkedin_contact")} AS linkedin_contact, {_first_non_null("linkedin_status")} AS linkedin_status,
        {_first_non_null("oa_status")} AS oa_status, {_first_non_null("interview_status")} AS interview_status,
        string_agg(notes, ' | ' ORDER BY turn) FILTER (WHERE note_no = 1) AS notes, min(turn) AS first_turn
    FROM (
        SELECT *, row_number() OVER (PARTITION BY entity_key, notes ORDER BY turn) AS note_no
        FROM ({build_resolution_sql(observations_sql)})
    )
    GROUP BY entity_key
    """


BUILD_MATCH_KEYS = f"SELECT source, file_id, line_no, {_MATCH_KEYS}, {REMOTE} AS remote FROM ({UNION_SOURCES})"

RESOLVE_ENTITIES = f"SELECT source, file_id, line_no, entity_key, decision FROM ({build_resolution_sql()})"

MERGE_SOURCES = f"SELECT * EXCLUDE (first_turn) FROM ({merged()})"

FIELD_LINEAGE = f"""
WITH r AS MATERIALIZED ({build_resolution_sql()}),
offers AS (
    SELECT *, 'location' AS field_name, turn AS preference FROM r WHERE location IS NOT NULL
    UNION ALL SELECT *, 'date_text', turn FROM r WHERE date_text IS NOT NULL
    UNION ALL SELECT *, 'jd_url', turn FROM r WHERE jd_url IS NOT NULL
    UNION ALL SELECT *, 'score', -turn FROM r WHERE score IS NOT NULL
    UNION ALL SELECT *, 'raw_status', if(source = 'tracker', -turn, turn) FROM r WHERE raw_status IS NOT NULL
    UNION ALL SELECT *, 'normalized_status', -turn FROM r WHERE normalized_status <> 'unknown'
)
SELECT entity_key, field_name, source, file_id, line_no FROM offers
QUALIFY row_number() OVER (PARTITION BY entity_key, field_name ORDER BY preference) = 1
"""

MERGE_CONFLICTS = f"""
WITH r AS MATERIALIZED ({build_resolution_sql()}),
held AS (
    SELECT entity_key, 'role' AS field_name, nullif({slugify("role")}, '') AS held_value FROM r
    UNION ALL SELECT entity_key, 'location', nullif({slugify("location")}, '') FROM r
    UNION ALL SELECT entity_key, 'date_found', date_found::VARCHAR FROM r
    UNION ALL SELECT entity_key, 'normalized_status', nullif(normalized_status, 'unknown') FROM r
)
SELECT entity_key, field_name, count(DISTINCT held_value) AS value_count, count(held_value) AS observation_count
FROM held GROUP BY entity_key, field_name HAVING value_count > 1
"""

KEY_DRIFT_COLLISIONS = f"""
SELECT entity_key, external_key, external_key <> entity_key AS drifted,
    count(*) OVER (PARTITION BY external_key) AS sharing_count
FROM (SELECT entity_key, {exact_key()} AS external_key FROM ({merged()}))
QUALIFY drifted OR sharing_count > 1
"""

SOURCE_OVERLAP = f"""
WITH r AS MATERIALIZED ({build_resolution_sql()}),
details AS (
    SELECT entity_key, array_to_string(list_sort(list(DISTINCT source)), ', ') AS source_detail
    FROM r GROUP BY entity_key
)
SELECT source_detail, count(DISTINCT entity_key) AS entity_count, count(*) AS observation_count,
    {count_where("decision = 'exact'")} AS exact_joins, {count_where("decision = 'prefix'")} AS prefix_joins
FROM r JOIN details USING (entity_key) GROUP BY source_detail
"""
