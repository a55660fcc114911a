"""Restore uniqueness and referential integrity in a manually edited store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit

from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.storage.scratch import materialize, scratch_scope
from hirefunnel.storage.tables import Tables

_DEPENDENT_TABLES = ("applications", "skills")


def repair(store: Tables) -> None:
    """Deduplicate jobs by key, remap applications and skills to the surviving (oldest) job, and remove orphans.

    All tables change in a single update. Removed rows are appended to the ``<table>_set_aside`` quarantine table with
    their ``reason``, so rows from earlier repairs are preserved. Only ``job_id`` values are modified.
    """
    jobs = store["jobs"]
    key_stats = jobs.groupBy("external_key").agg(
        F.min("id").alias("kept_id"), count("*").alias("sharing")
    )
    with scratch_scope(), store.update() as update:
        duplicate_keys = materialize(
            key_stats.where("sharing > 1").drop("sharing"), "shared-keys"
        )
        mapped_jobs = skew_safe_join(jobs, duplicate_keys, "external_key").withColumn(
            "kept_id", coalesce("kept_id", "id")
        )
        is_survivor = col("id").eqNullSafe(col("kept_id"))
        update.replace("jobs", mapped_jobs.where(is_survivor).select(jobs.columns))
        duplicates = mapped_jobs.where(~is_survivor).select(
            *jobs.columns, lit("merged").alias("reason"), "kept_id"
        )
        update.append("jobs_set_aside", duplicates)

        id_mapping = mapped_jobs.select(col("id").alias("job_id"), "kept_id")
        for name in _DEPENDENT_TABLES:
            columns = store[name].columns
            joined_df = materialize(
                skew_safe_join(store[name], id_mapping, "job_id"), f"pointed-{name}"
            )
            remapped_df = joined_df.where(isnotnull("kept_id")).withColumn(
                "job_id", col("kept_id")
            )
            update.replace(name, remapped_df.select(columns))
            orphans = joined_df.where(isnull("kept_id")).select(
                *columns, lit("orphan").alias("reason")
            )
            update.append(f"{name}_set_aside", orphans)


def get_repair_outcomes(before: Tables, after: Tables) -> DataFrame:
    """Return the outcome of a single repair for each row, based on the tables that it wrote."""

    def read_quarantined(name: str) -> DataFrame:
        table = f"{name}_set_aside"
        return after.spark.read.schema(after[table].schema).parquet(
            after.paths(table)[-1]
        )

    def to_report_rows(
        name: str, df: DataFrame, outcome_expr: str, job_id_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS table_name",
            "id",
            f"{outcome_expr} AS outcome",
            f"{job_id_expr} AS job_id",
        )

    report = to_report_rows("jobs", after["jobs"], "'kept'", "id")
    report = report.union(
        to_report_rows("jobs", read_quarantined("jobs"), "reason", "kept_id")
    )
    for name in _DEPENDENT_TABLES:
        joined_df = after[name].join(
            before[name].select("id", col("job_id").alias("old_job_id")), "id"
        )
        report = report.union(
            to_report_rows(
                name, joined_df, "if(job_id = old_job_id, 'kept', 'moved')", "job_id"
            )
        )
        report = report.union(
            to_report_rows(name, read_quarantined(name), "reason", "NULL")
        )
    return report
