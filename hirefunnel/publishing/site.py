"""Output paths, writers and readers for the public reports."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode

from hirefunnel.analytics import applications, openings
from hirefunnel.concurrency import run_concurrently
from hirefunnel.functions.screening import ScreeningRules
from hirefunnel.operators.ordering import with_row_numbers
from hirefunnel.publishing import charts, dashboard, privacy, summary
from hirefunnel.schemas import SEARCH_PROFILES
from hirefunnel.storage.exports import read_sorted_csv
from hirefunnel.storage.public import StagedPublication, PublicFolder
from hirefunnel.storage.tables import Tables, create_empty_table

QUEUE_PATH = "top_pipeline.csv"
DASHBOARD_PATH = "public_dashboard.json"
SUMMARY_PATH = "daily_summary.md"
CHARTS_PATH = "charts"
REGIONS_PATH = "regions"
DAILY_REPORTS = (QUEUE_PATH, DASHBOARD_PATH, SUMMARY_PATH, CHARTS_PATH)

_QUEUE_COLUMNS = ("company", "role", "location", "jd_url")


@dataclass(frozen=True)
class Publisher:
    """Builds and writes the reports for one snapshot of the store. ``jobs`` must already be screened."""

    jobs: DataFrame
    applications: DataFrame
    profiles: DataFrame
    as_of: datetime

    @classmethod
    def of(
        cls,
        store: Tables,
        inputs: Tables,
        as_of: datetime,
        rules: ScreeningRules,
        withhold_private: bool,
    ) -> Publisher:
        """Create a publisher for ``store``, using the search profile from ``inputs`` if present."""
        has_profile = "search_profiles" in inputs
        profiles = (
            inputs["search_profiles"]
            if has_profile
            else create_empty_table(store.spark, SEARCH_PROFILES)
        )
        return cls(
            get_public_jobs(store, rules, withhold_private),
            store["applications"],
            profiles,
            as_of,
        )

    def where(self, condition: Column) -> Publisher:
        return replace(self, jobs=self.jobs.where(condition))

    def document(self, series: DataFrame | None = None) -> DataFrame:
        """Build the dashboard as a single nested row. Pass precomputed chart ``series`` to avoid recomputing them."""
        series = charts.build_chart_series(self.jobs) if series is None else series
        return dashboard.build_dashboard(
            self.jobs, self.applications, self.profiles, series, self.as_of
        )

    def write_dashboard(
        self, staging: StagedPublication, series: DataFrame | None = None
    ) -> DataFrame:
        """Stage the dashboard JSON and return the document read back from the staged file."""
        staged_path = staging.document(
            DASHBOARD_PATH, dashboard.serialize_to_json(self.document(series))
        )
        return dashboard.read_json(self.jobs.sparkSession, staged_path)

    def write_summary(self, staging: StagedPublication, document: DataFrame) -> None:
        staging.document(
            SUMMARY_PATH,
            summary.render_markdown(summary.summary(document, self.jobs, self.as_of)),
        )

    def write_regions(self, staging: StagedPublication) -> None:
        staging.table(
            REGIONS_PATH,
            applications.region_distribution(
                applications.join_jobs(self.applications, self.jobs)
            ),
        )

    def write_daily_reports(self, staging: StagedPublication) -> None:
        """Write the charts, dashboard and summary in dependency order, concurrently with the queue."""

        def write_metric_reports() -> None:
            self.write_summary(
                staging, self.write_dashboard(staging, write_charts(staging, self.jobs))
            )

        run_concurrently(
            self.jobs.sparkSession,
            [lambda: write_queue(staging, self.jobs), write_metric_reports],
        )


def get_public_jobs(
    store: Tables, rules: ScreeningRules, withhold_private: bool
) -> DataFrame:
    """Return screened, optionally redacted jobs. Screening runs first, so redaction does not affect recommendations."""
    screened = rules.apply(store["jobs"])
    return (
        privacy.redact_private_values(screened, store["applications"])
        if withhold_private
        else screened
    )


def write_charts(staging: StagedPublication, jobs: DataFrame) -> DataFrame:
    """Stage the chart series and return the staged table."""
    return staging.table(CHARTS_PATH, charts.build_chart_series(jobs))


def write_queue(staging: StagedPublication, screened_jobs: DataFrame) -> None:
    """Write every recommended opening as CSV, sorted by company and role."""
    staging.sorted_csv(
        QUEUE_PATH,
        openings.recommended_queue(screened_jobs),
        _QUEUE_COLUMNS,
        openings.QUEUE_ORDER,
    )


def read_queue(public_folder: PublicFolder) -> DataFrame:
    """Read the published queue, adding each record's position in the written order as ``queue_no``."""
    return read_sorted_csv(
        public_folder.spark, public_folder.path(QUEUE_PATH), _QUEUE_COLUMNS, "queue_no"
    )


def read_summary(public_folder: PublicFolder) -> DataFrame:
    return summary.read_bullets(public_folder.spark, public_folder.path(SUMMARY_PATH))


def read_dashboard(public_folder: PublicFolder) -> DataFrame:
    return dashboard.read_json(public_folder.spark, public_folder.path(DASHBOARD_PATH))


def read_report_items(public_folder: PublicFolder) -> DataFrame:
    """Read the items of all five reports as ``section``, ``position`` and a pipe-delimited ``line`` of values."""

    def format_lines(df: DataFrame) -> DataFrame:
        return df.select(
            df[0].cast("long").alias("position"),
            summary.join_with_pipes(*df.columns[1:]).alias("line"),
        )

    def read_dashboard_entries(name: str) -> DataFrame:
        return format_lines(
            read_dashboard(public_folder)
            .select(posexplode(name))
            .select(col("pos") + 1, "col.*")
        )

    def format_sorted_lines(df: DataFrame) -> DataFrame:
        return with_row_numbers(
            df.select(summary.join_with_pipes(*df.columns).alias("line")),
            ["line"],
            "position",
        )

    sections = {
        "queue": format_lines(read_queue(public_folder)),
        "summary": format_lines(
            read_summary(public_folder).select("bullet_no", "line")
        ),
        **{
            name: read_dashboard_entries(name)
            for name in ("top_companies", "recent_roles")
        },
        **{
            name: format_sorted_lines(public_folder.table(name))
            for name in (CHARTS_PATH, REGIONS_PATH)
        },
    }
    return reduce(
        DataFrame.union,
        [df.select(lit(name).alias("section"), "*") for name, df in sections.items()],
    )
