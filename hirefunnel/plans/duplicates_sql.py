"""Brute-force DuckDB reference queries for the jobs in :mod:`hirefunnel.plans.duplicates`."""

from hirefunnel.plans.ingest_sql import UNION_SOURCES
from hirefunnel.plans.sql_fragments import slugify

_SLUGGED_JOBS = f"SELECT id, jd_url, {slugify('company')} AS company_slug, {slugify('role')} AS role_slug FROM jobs"

DUPLICATE_JOB_CLUSTERS = f"""
WITH RECURSIVE slugged AS ({_SLUGGED_JOBS}),
links AS MATERIALIZED (
    SELECT a.id AS here, b.id AS there FROM slugged a JOIN slugged b USING (jd_url) WHERE starts_with(jd_url, 'http')
    UNION
    SELECT a.id, b.id FROM slugged a JOIN slugged b USING (company_slug, role_slug)
    WHERE company_slug <> '' AND role_slug <> ''
),
reach(job_id, reached) AS (
    SELECT id, id FROM jobs UNION SELECT job_id, there FROM reach JOIN links ON here = reached
)
SELECT job_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY job_id
"""

COMPANY_ALIAS_GROUPS = f"""
WITH RECURSIVE named AS MATERIALIZED (
    SELECT {slugify("company")} AS slug, jd_url FROM ({UNION_SOURCES}) WHERE slug <> ''
),
counts AS (SELECT slug, count(*) AS seen FROM named GROUP BY slug),
links AS MATERIALIZED (
    SELECT DISTINCT a.slug AS here, b.slug AS there FROM named a JOIN named b USING (jd_url)
    WHERE starts_with(jd_url, 'http')
),
reach(company_slug, reached) AS (
    SELECT slug, slug FROM counts UNION SELECT company_slug, there FROM reach JOIN links ON here = reached
)
SELECT company_slug, first(reached ORDER BY seen DESC, reached) AS canonical_slug, count(*) AS group_size,
    max(seen) FILTER (WHERE reached = company_slug) AS observation_count
FROM reach JOIN counts ON slug = reached GROUP BY company_slug
"""

SIMILAR_ROLE_TITLES = f"""
WITH titles AS (
    SELECT *, list_distinct(string_split(role_slug, '-')) AS words
    FROM (SELECT DISTINCT company_slug, role_slug FROM ({_SLUGGED_JOBS}) WHERE company_slug <> '' AND role_slug <> '')
)
SELECT company_slug, a.role_slug AS role_a, b.role_slug AS role_b,
    len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
FROM titles a JOIN titles b USING (company_slug)
WHERE a.role_slug < b.role_slug AND similarity >= 0.8
"""
