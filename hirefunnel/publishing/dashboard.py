"""Build, serialize and read the dashboard, a single nested JSON document."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
)

from hirefunnel.analytics import openings
from hirefunnel.functions.dates import iso_timestamp
from hirefunnel.functions.text import null_to_empty

_DASHBOARD_SCHEMA = """
    refreshed_at string, headline string, primary_roles array<string>, secondary_roles array<string>,
    metrics struct<
        tracked_roles: bigint, active_roles: bigint, response_rate_pct: double, linkedin_sent: bigint,
        pending_pipeline: bigint, recommended_pipeline: bigint, avg_evaluated_score: double
    >,
    status_counts map<string, bigint>,
    top_companies array<struct<company: string, count: bigint>>,
    recent_roles array<struct<date_found: string, company: string, role: string, location: string, status: string>>
"""


def collect_ordered_array(df: DataFrame, order_col: str, item: Column) -> Column:
    """Collect ``item`` into an array ordered by ``order_col``, as a scalar subquery. ``df`` must already be small."""
    return df.agg(
        sort_array(collect_list(struct(order_col, item.alias("item"))))["item"]
    ).scalar()


def build_dashboard(
    jobs: DataFrame,
    applications: DataFrame,
    profiles: DataFrame,
    series: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build the single-row dashboard from screened jobs and their chart series. ``profiles`` may be empty."""

    def collect_bars(chart: str) -> Column:
        bar = struct(col("label").alias(chart), col("job_count").alias("count")).alias(
            "bar"
        )
        sorted_bars = sort_array(
            collect_list(when(col("chart") == chart, struct("bar_no", bar)))
        )
        return sorted_bars["bar"].alias(chart)

    metrics = openings.funnel_kpis(jobs, applications)
    profile = profiles.agg(
        max_by(struct("headline", "primary_roles", "secondary_roles"), "profile_id")
    ).scalar()
    counts = series.agg(
        struct(collect_bars("status"), collect_bars("company"))
    ).scalar()
    recent = openings.recent_roles(jobs)
    role = struct(
        *[
            null_to_empty(col(name).cast("string")).alias(name)
            for name in recent.columns[1:]
        ]
    )
    return metrics.withColumns({"profile": profile, "counts": counts}).select(
        lit(iso_timestamp(as_of)).alias("refreshed_at"),
        null_to_empty("profile.headline").alias("headline"),
        coalesce("profile.primary_roles", array()).alias("primary_roles"),
        coalesce("profile.secondary_roles", array()).alias("secondary_roles"),
        struct(*metrics.columns).alias("metrics"),
        map_from_entries("counts.status").alias("status_counts"),
        col("counts.company").alias("top_companies"),
        collect_ordered_array(recent, "rank_no", role).alias("recent_roles"),
    )


def serialize_to_json(document: DataFrame) -> DataFrame:
    """Serialize the document to JSON. A missing average is written as null rather than omitted."""
    return document.select(
        to_json(struct("*"), {"ignoreNullFields": "false", "pretty": "true"})
    )


def read_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(
        path, schema=_DASHBOARD_SCHEMA, multiLine=True, mode="FAILFAST"
    )


def sorted_status_counts() -> Column:
    """Convert the ``status_counts`` map to an array of ``status`` and ``count`` structs, sorted by status."""
    return sort_array(map_entries("status_counts")).cast(
        "array<struct<status:string,count:bigint>>"
    )
