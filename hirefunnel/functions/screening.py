"""Screening rules that determine which job openings to recommend."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from hirefunnel.functions.text import contains_any
from hirefunnel.vocabulary import (
    JUNIOR_KEYWORDS,
    NON_US_KEYWORDS,
    SENIOR_KEYWORDS,
    TARGET_TITLES,
)

RECOMMENDED = "recommended"


@dataclass(frozen=True)
class ScreeningRules:
    """Lowercase keyword lists for screening. Matching is by substring, so 'uk' also matches Milwaukee."""

    target_titles: tuple[str, ...] = TARGET_TITLES
    senior_words: tuple[str, ...] = SENIOR_KEYWORDS
    junior_words: tuple[str, ...] = JUNIOR_KEYWORDS
    non_us_words: tuple[str, ...] = NON_US_KEYWORDS

    def verdict(self, role: Column | str, location: Column | str) -> Column:
        """Return the first matching exclusion reason, or 'recommended'. A missing location does not exclude a job."""
        too_senior = contains_any(role, self.senior_words) & ~contains_any(
            role, self.junior_words
        )
        return (
            when(~contains_any(role, self.target_titles), "off_target")
            .when(too_senior, "too_senior")
            .when(contains_any(location, self.non_us_words), "non_us")
            .otherwise(RECOMMENDED)
        )

    def apply(self, jobs_df: DataFrame) -> DataFrame:
        """Add a non-null ``recommended`` column that is true for checklist jobs that pass screening."""
        return jobs_df.withColumn(
            "recommended",
            is_pending() & (self.verdict("role", "location") == RECOMMENDED),
        )


DEFAULT_SCREENING_RULES = ScreeningRules()


def is_pending() -> Column:
    """Check whether a ``jobs`` row is on the checklist, regardless of status. Never returns null."""
    return col("in_pipeline").eqNullSafe(1)
