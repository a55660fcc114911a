"""Application reporting jobs. Unless noted otherwise, applications with no matching ``jobs`` row are excluded."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from hirefunnel.analytics import applications as reports
from hirefunnel.plans.locations import resolve_output_location, open_output_tables
from hirefunnel.publishing.privacy import redact_private_values
from hirefunnel.schemas import STORE_TABLES
from hirefunnel.settings import DEFAULT_AS_OF
from hirefunnel.storage.public import PublicFolder
from hirefunnel.storage.scratch import materialize, scratch_scope
from hirefunnel.storage.tables import Tables


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["applications"]


def _read_applications_with_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Tables(spark, data_dir)
    return reports.join_jobs(store["applications"], store["jobs"])


def analysis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application with its job, week and month, as a base for further analysis."""
    return reports.analysis_frame(_read_applications_with_jobs(spark, data_dir))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of applications per status, including those with no matching job."""
    return reports.status_share(_read_applications(spark, data_dir))


def status_share_actioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage per status of actioned applications (those with a known status)."""
    return reports.status_share_actioned(_read_applications_with_jobs(spark, data_dir))


def month_week_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications per month and week of the year, including those with no matching job."""
    return reports.month_week_volume(_read_applications(spark, data_dir))


def weekly_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications per Monday-to-Sunday week and flag the peak week, choosing the earliest on ties."""
    return reports.weekly_cadence(_read_applications_with_jobs(spark, data_dir))


def source_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rejection rate per job source."""
    return reports.source_rejection_rate(_read_applications_with_jobs(spark, data_dir))


def company_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies with a rejection rate above 50%."""
    return reports.company_rejection_rate(_read_applications_with_jobs(spark, data_dir))


def work_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications, rejections and interviews for remote openings versus all others."""
    return reports.work_type_breakdown(_read_applications_with_jobs(spark, data_dir))


def region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actioned applications per region."""
    return reports.region_distribution(_read_applications_with_jobs(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 locations by application count."""
    return reports.top_locations(_read_applications_with_jobs(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 companies by application count."""
    return reports.top_companies(_read_applications_with_jobs(spark, data_dir))


def top_company_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 companies by actioned applications, with their rejection and interview counts."""
    return reports.top_company_outcomes(_read_applications_with_jobs(spark, data_dir))


def repeat_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies with more than one application."""
    return reports.repeat_companies(_read_applications_with_jobs(spark, data_dir))


def first_application_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest application to each company. Null dates sort first."""
    return reports.first_application_per_company(
        _read_applications_with_jobs(spark, data_dir)
    )


def rejected_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rejected applications with their company, role and date."""
    return reports.rejected_applications(_read_applications_with_jobs(spark, data_dir))


def stale_applications(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return applications with no response for more than 14 full days."""
    return reports.stale_applications(
        _read_applications_with_jobs(spark, data_dir), as_of
    )


def waiting_applications(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    status: str = "waiting",
) -> DataFrame:
    """Return applications still in ``status`` after more than 14 days. Manual entries use the default, "waiting"."""
    return reports.waiting_applications(
        _read_applications_with_jobs(spark, data_dir), as_of, status
    )


def repeat_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications made within 30 days of the previous one for the same company and title."""
    return reports.repeat_applications(_read_applications_with_jobs(spark, data_dir))


def outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outreach contacts with their outreach and application statuses. Contains private data."""
    return reports.outreach_list(_read_applications_with_jobs(spark, data_dir))


def outreach_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications that have a contact per outreach status, including those with no matching job."""
    return reports.outreach_status_counts(_read_applications(spark, data_dir))


def outreach_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare response rates by outreach (none, contacted, replied), including applications with no matching job."""
    return reports.outreach_effect(_read_applications(spark, data_dir))


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of funnel stage counts with the response, rejection and outreach reply rates."""
    return reports.funnel_summary(_read_applications_with_jobs(spark, data_dir))


def funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the funnel by month, region and source, with subtotals for every combination."""
    return reports.funnel_rollup(_read_applications_with_jobs(spark, data_dir))


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    withhold_private: bool = False,
) -> DataFrame:
    """Write the eight sections of the analysis report and return the row and application counts of each.

    Jobs and applications are joined once and reused by all sections. The outreach list contains contact names and is
    written to ``<output_dir>/private``; the other sections are written to ``<output_dir>/public``. With
    ``withhold_private``, job field values that fail the privacy audit are treated as empty.
    """
    store = Tables(spark, data_dir)
    output_path = resolve_output_location(spark, output_dir)
    public_folder = PublicFolder(spark, f"{output_path}/public")
    private_tables = Tables(spark, f"{output_path}/private")
    jobs_df = store["jobs"]
    applications_df = store["applications"]
    with scratch_scope(), public_folder.publication() as draft, private_tables.update() as private_update:
        joined_df = reports.join_jobs(
            applications_df,
            (
                redact_private_values(jobs_df, applications_df)
                if withhold_private
                else jobs_df
            ),
        )
        base_df = materialize(
            reports.analysis_frame(joined_df).drop("week", "month"), "analysis-frame"
        )
        sections = {
            "status_share_actioned": reports.status_share_actioned(base_df),
            "weekly_cadence": reports.weekly_cadence(base_df),
            "top_company_outcomes": reports.top_company_outcomes(base_df),
            "region_distribution": reports.region_distribution(base_df),
            "rejected_applications": reports.rejected_applications(base_df),
            "stale_applications": reports.stale_applications(base_df, as_of),
            "funnel_summary": reports.funnel_summary(base_df),
        }
        draft.tables(sections)
        outreach_df = private_update.replace(
            "outreach_list", reports.outreach_list(base_df)
        )
    return _summarize_coverage(
        {
            **{name: public_folder.table(name) for name in sections},
            "outreach_list": outreach_df,
        }
    )


def insights_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the seven standard insight tables and return the row and application counts of each.

    The store snapshot they were computed from remains available to ``spark.sql`` as the ``jobs``,
    ``applications`` and ``skills`` views, for ad hoc queries.
    """
    store = Tables(spark, data_dir)
    store.create_views(*[name for name in STORE_TABLES if name in store])
    applications_df = store["applications"]
    output_tables = open_output_tables(spark, output_dir)
    joined_df = reports.join_jobs(applications_df, store["jobs"]).select(
        "application_id",
        "job_id",
        "company",
        "role",
        "location",
        "remote",
        "source",
        "date_applied",
        "app_status",
    )
    with scratch_scope(), output_tables.update() as update:
        base_df = materialize(joined_df, "insight-frame")
        sections = {
            "status_share": reports.status_share(applications_df),
            "month_week_volume": reports.month_week_volume(applications_df),
            "source_rejection_rate": reports.source_rejection_rate(base_df),
            "outreach_status_counts": reports.outreach_status_counts(applications_df),
            "work_type_breakdown": reports.work_type_breakdown(base_df),
            "top_locations": reports.top_locations(base_df),
            "waiting_applications": reports.waiting_applications(base_df, as_of),
        }
        return _summarize_coverage(update.replace_all(sections))


def _summarize_coverage(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and applications in each section. Without a count column, each row is one application."""

    def summarize_section(name: str, df: DataFrame) -> DataFrame:
        weight = next(
            (col(column) for column in ("app_count", "total") if column in df.columns),
            lit(1),
        )
        return df.agg(
            lit(name).alias("section"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(weight)).alias("applications_covered"),
        )

    return reduce(
        DataFrame.unionByName,
        [summarize_section(name, df) for name, df in sections.items()],
    )
