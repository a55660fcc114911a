"""Jobs that publish the store without its private fields. Each report overwrites its previous version at a fixed path.

With ``withhold_private``, values that fail the privacy audit are treated as empty.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirefunnel.functions.screening import DEFAULT_SCREENING_RULES, ScreeningRules
from hirefunnel.plans.locations import open_public_folder
from hirefunnel.publishing import dashboard, privacy, site
from hirefunnel.settings import DEFAULT_AS_OF
from hirefunnel.storage.scratch import scratch_scope
from hirefunnel.storage.tables import Tables

# Default cutoff date for the earlier version of the site: the start of the month before the report date.
DEFAULT_EARLIER_EDITION = date(2026, 8, 1)


def publish_public_site(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    screen: ScreeningRules = DEFAULT_SCREENING_RULES,
    earlier_edition: date | None = DEFAULT_EARLIER_EDITION,
) -> DataFrame:
    """Publish all five reports with private values redacted, and return every published item.

    If ``earlier_edition`` is set, the openings found before that date are published first and then overwritten. This
    demonstrates on real storage that republishing leaves no stale data behind.
    """
    tables = Tables(spark, data_dir)
    public_folder = open_public_folder(spark, output_dir)
    with scratch_scope():
        current_publisher = site.Publisher.of(
            tables, tables, as_of, screen, withhold_private=True
        )
        earlier_publishers = (
            [current_publisher.where(col("date_found") < earlier_edition)]
            if earlier_edition
            else []
        )
        for publisher in [*earlier_publishers, current_publisher]:
            with public_folder.publication() as draft:
                publisher.write_daily_reports(draft)
                publisher.write_regions(draft)
    return site.read_report_items(public_folder)


def export_queue_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    screen: ScreeningRules = DEFAULT_SCREENING_RULES,
    withhold_private: bool = False,
) -> DataFrame:
    """Write all recommended openings as CSV, sorted by company and role, and read them back."""
    public_folder = open_public_folder(spark, output_dir)
    with scratch_scope(), public_folder.publication() as draft:
        site.write_queue(
            draft,
            site.get_public_jobs(Tables(spark, data_dir), screen, withhold_private),
        )
    return site.read_queue(public_folder)


def export_dashboard_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    screen: ScreeningRules = DEFAULT_SCREENING_RULES,
    withhold_private: bool = False,
) -> DataFrame:
    """Write the dashboard as a single JSON document, and read it back with the ``metrics`` struct flattened."""
    tables = Tables(spark, data_dir)
    public_folder = open_public_folder(spark, output_dir)
    with scratch_scope(), public_folder.publication() as draft:
        site.Publisher.of(
            tables, tables, as_of, screen, withhold_private
        ).write_dashboard(draft)
    return site.read_dashboard(public_folder).select(
        "refreshed_at",
        "headline",
        "primary_roles",
        "secondary_roles",
        "metrics.*",
        dashboard.sorted_status_counts().alias("status_counts"),
        "top_companies",
        "recent_roles",
    )


def export_daily_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    screen: ScreeningRules = DEFAULT_SCREENING_RULES,
    withhold_private: bool = False,
) -> DataFrame:
    """Write the daily Markdown summary, and read back its bullet points."""
    tables = Tables(spark, data_dir)
    public_folder = open_public_folder(spark, output_dir)
    with scratch_scope(), public_folder.publication() as draft:
        publisher = site.Publisher.of(tables, tables, as_of, screen, withhold_private)
        publisher.write_summary(draft, publisher.document())
    return site.read_summary(public_folder).drop("bullet_no")


def export_chart_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    withhold_private: bool = False,
) -> DataFrame:
    """Write and return the data series of the four bar charts: statuses, months, top companies and top locations."""
    public_folder = open_public_folder(spark, output_dir)
    with scratch_scope(), public_folder.publication() as draft:
        site.write_charts(
            draft,
            site.get_public_jobs(
                Tables(spark, data_dir), DEFAULT_SCREENING_RULES, withhold_private
            ),
        )
    return public_folder.table(site.CHARTS_PATH)


def privacy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find public fields that contain an email address, a phone number, a contact's name or a pasted note."""
    store = Tables(spark, data_dir)
    return privacy.audit_public_fields(store["jobs"], store["applications"])


def publish_sanitized_roles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write and return the public fields of every opening, redacting values that fail the privacy audit.

    The audit completes before any public file is opened.
    """
    store = Tables(spark, data_dir)
    public_folder = open_public_folder(spark, output_dir)
    with scratch_scope(), public_folder.publication() as draft:
        draft.table(
            "public_roles",
            privacy.build_sanitized_roles(store["jobs"], store["applications"], as_of),
        )
    return public_folder.table("public_roles")
