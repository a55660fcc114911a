"""Building blocks for the ``*_sql`` modules.

Those modules state in DuckDB SQL what each job returns with its default arguments, as plainly as
possible and without regard to scale. No job runs them; the tests compare the jobs with them.
"""

from collections.abc import Iterable

from hirefunnel import vocabulary

WHITESPACE = r"[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]"
TODAY = "DATE '2026-09-01'"
NOW = "TIMESTAMPTZ '2026-09-01 02:00:00+00'"
CUTOFF = "TIMESTAMPTZ '2026-08-01 00:00:00+00'"

ACTIVE_STATUSES_SQL = "('applied', 'responded', 'interview', 'evaluated')"
POSITIVE_STATUSES_SQL = "('responded', 'interview', 'offer')"
SUBMITTED_STATUSES_SQL = "('applied', 'responded', 'interview', 'offer', 'rejected')"

APPLICATIONS_WITH_JOBS = "applications a JOIN jobs j ON a.job_id = j.id"


def clean_text(text: str) -> str:
    return f"nullif(trim(regexp_replace({text}, '{WHITESPACE}+', ' ', 'g'), ' '), '')"


def slugify(text: str) -> str:
    return f"trim(regexp_replace(lower(coalesce({text}, '')), '[^a-z0-9]+', '-', 'g'), '-')"


def exact_key(link: str = "jd_url") -> str:
    company, role, location, link = (
        f"nullif({slugify(text)}, '')" for text in ("company", "role", "location", link)
    )
    return f"concat_ws('::', {company}, {role}, coalesce({location}, {link}))"


def normalized_status(cell: str) -> str:
    aliases = " ".join(
        f"WHEN '{alias}' THEN '{status}'"
        for alias, status in vocabulary.STATUS_ALIASES.items()
    )
    return f"CASE lower(coalesce({cell}, '')) {aliases} ELSE lower({cell}) END"


def contains_any(text: str, words: Iterable[str]) -> str:
    return (
        "("
        + " OR ".join(
            f"contains(lower(coalesce({text}, '')), '{word}')" for word in words
        )
        + ")"
    )


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def percent(part: str, whole: str) -> str:
    return (
        f"coalesce(floor(({part}) * 1000 / nullif({whole}, 0) + 0.5) / 10, 0)::DOUBLE"
    )


def response_rate(status: str) -> str:
    return percent(
        count_where(f"{status} IN {POSITIVE_STATUSES_SQL}"),
        count_where(f"{status} IN {SUBMITTED_STATUSES_SQL}"),
    )


def to_utc_date(moment: str) -> str:
    return f"make_timestamp(epoch_us({moment}))::DATE"


def days_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 86400e6"


def verdict(location: str = "location") -> str:
    return f"""CASE
        WHEN NOT {contains_any("role", vocabulary.TARGET_TITLES)} THEN 'off_target'
        WHEN {contains_any("role", vocabulary.SENIOR_KEYWORDS)}
            AND NOT {contains_any("role", vocabulary.JUNIOR_KEYWORDS)} THEN 'too_senior'
        WHEN {contains_any(location, vocabulary.NON_US_KEYWORDS)} THEN 'non_us'
        ELSE 'recommended' END"""


REMOTE = f"{contains_any('location', ['remote'])}::INT"
