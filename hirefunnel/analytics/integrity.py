"""Integrity checks for the store. Parquet does not enforce constraints, so violations are reported instead."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from hirefunnel.analytics.history import latest_change, filter_valid_changes
from hirefunnel.functions.cells import normalize_status
from hirefunnel.functions.text import clean_text, is_non_empty
from hirefunnel.operators.joins import skew_safe_join

# Key constraints as (table, column) pairs. Every foreign key references ``jobs.id``.
PRIMARY_KEYS = (("jobs", "id"), ("applications", "id"), ("skills", "id"))
UNIQUE_KEYS = (("jobs", "external_key"),)
FOREIGN_KEYS = (("applications", "job_id"), ("skills", "job_id"))
REQUIRED_COLUMNS = {
    "jobs": ("external_key", "company", "role", "source", "updated_at"),
    "applications": ("job_id",),
    "skills": ("job_id", "skill"),
}

_CHECK_COLUMNS = ("table_name", "column_name", "rule_name")


def _check_struct(*names: str) -> Column:
    return struct(
        *[lit(name).alias(field) for name, field in zip(names, _CHECK_COLUMNS)]
    )


def violations(store: Mapping[str, DataFrame]) -> DataFrame:
    """Return each constraint violation with the offending ``id``. ``row_count`` exceeds 1 for duplicate ids."""
    violation_dfs = []

    def add_violations(
        df: DataFrame, check: Column, row_count: Column | None = None
    ) -> None:
        row_count = lit(1).cast("long") if row_count is None else row_count
        violation_dfs.append(
            df.select(check.alias("check"), "id", row_count.alias("row_count"))
        )

    for table, column in PRIMARY_KEYS:
        ids = store[table].groupBy(column).count()
        add_violations(
            ids.where(isnull(column) | (ids["count"] > 1)),
            _check_struct(table, column, "primary_key"),
            ids["count"],
        )

    for table, column in UNIQUE_KEYS:
        duplicate_keys = store[table].groupBy(column).count().where(col("count") > 1)
        add_violations(
            skew_safe_join(store[table], duplicate_keys, column, how="left_semi"),
            _check_struct(table, column, "unique"),
        )

    for table, column in FOREIGN_KEYS:
        job_ids = store["jobs"].select(col("id").alias(column))
        orphans = (
            store[table].where(isnotnull(column)).join(job_ids, column, "left_anti")
        )
        add_violations(orphans, _check_struct(table, column, "foreign_key"))

    for table, columns in REQUIRED_COLUMNS.items():
        dtypes = dict(store[table].dtypes)
        is_missing = {
            name: ~is_non_empty(name) if dtypes[name] == "string" else isnull(name)
            for name in columns
        }
        failed = array(
            *[
                when(cond, _check_struct(table, name, "required"))
                for name, cond in is_missing.items()
            ]
        )
        add_violations(
            store[table].where(reduce(or_, is_missing.values())),
            explode(array_compact(failed)),
        )

    return reduce(DataFrame.unionByName, violation_dfs).select(
        "check.*", "id", "row_count"
    )


def violation_summary(violations_df: DataFrame) -> DataFrame:
    """Summarize the output of :func:`violations` as one row per check, including checks that passed."""
    checks = [
        *[
            _check_struct(table, column, "primary_key")
            for table, column in PRIMARY_KEYS
        ],
        *[_check_struct(table, column, "unique") for table, column in UNIQUE_KEYS],
        *[
            _check_struct(table, column, "foreign_key")
            for table, column in FOREIGN_KEYS
        ],
        *[
            _check_struct(table, column, "required")
            for table, columns in REQUIRED_COLUMNS.items()
            for column in columns
        ],
    ]
    all_checks = violations_df.sparkSession.tvf.inline(array(*checks))
    return (
        all_checks.unionByName(violations_df, allowMissingColumns=True)
        .groupBy(*_CHECK_COLUMNS)
        .agg(
            zeroifnull(F.sum("row_count")).alias("bad_rows"),
            F.min("id").alias("first_bad_id"),
        )
    )


def jobs_without_application(jobs: DataFrame, applications: DataFrame) -> DataFrame:
    """Return jobs that are not referenced by any application, regardless of status."""
    referenced_job_ids = applications.select(col("job_id").alias("id")).distinct()
    return jobs.join(referenced_job_ids, "id", "left_anti").select(
        "id", "company", "role"
    )


def status_disagreements(
    jobs: DataFrame, applications: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return applications whose status differs from the job's stored status or its latest status change.

    The dashboard uses the job status and the analysis uses the application status, so these rows explain discrepancies
    between the two. All three statuses are normalized first, so 'Waiting' matches 'applied'.
    """

    def normalize(status_col: str) -> Column:
        return normalize_status(clean_text(status_col))

    job_statuses = jobs.select(
        col("id").alias("job_id"), normalize("normalized_status").alias("job_status")
    )
    latest = filter_valid_changes(changes).groupBy("job_id").agg(latest_change())
    per_job = job_statuses.join(
        latest.select("job_id", normalize("latest.status").alias("edited_status")),
        "job_id",
        "left",
    )
    app_statuses = applications.select(
        col("id").alias("application_id"),
        "job_id",
        normalize("app_status").alias("app_status"),
    )
    return (
        skew_safe_join(app_statuses, per_job, "job_id", how="inner")
        .where(
            (col("app_status") != col("job_status"))
            | (col("app_status") != col("edited_status"))
        )
        .select(*app_statuses.columns, "job_status", "edited_status")
    )
