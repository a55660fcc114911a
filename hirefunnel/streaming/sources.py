"""Streaming jobs that build the observations table, merged records and new opportunities feed from source files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from hirefunnel.functions.cells import is_link
from hirefunnel.functions.screening import (
    DEFAULT_SCREENING_RULES,
    RECOMMENDED,
    ScreeningRules,
)
from hirefunnel.maintenance import incremental
from hirefunnel.sources import checklist
from hirefunnel.sources.observations import Sources
from hirefunnel.storage.keyed import KeyedTable
from hirefunnel.storage.scratch import materialize
from hirefunnel.storage.tables import create_empty_table
from hirefunnel.streaming.runner import (
    AVAILABLE_NOW,
    StreamingTables,
    TriggerConfig,
    run,
)

NEW_OPPORTUNITIES = KeyedTable("new_opportunities", ("jd_url",))
_STORED_URLS = KeyedTable("stored_links", ("jd_url",), bucket_by="jd_url")


def ingest(
    streams: Sources, location: str, trigger_config: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Append observations as lines arrive, and return the table.

    Parsing is stateless and needs no shuffle, and Spark's file sink commits each batch exactly once.
    """
    observations = streams.observations()
    path = f"{location}/observations"
    spark = observations.sparkSession
    run(
        spark,
        observations.writeStream.format("parquet").option("path", path),
        location,
        trigger_config,
    )
    return spark.read.schema(observations.schema).parquet(path)


def merged_records(
    streams: Sources, location: str, trigger_config: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Update the golden records as lines arrive, and return them. Each micro-batch is one incremental load."""
    observations = streams.observations()
    spark = observations.sparkSession
    sink = StreamingTables(spark, location)
    sink.follow(observations, incremental.absorb, trigger_config)
    if incremental.RECORDS.name not in sink.tables:
        with sink.update() as txn:
            incremental.absorb(txn, create_empty_table(spark, observations.schema))
    return incremental.records(sink.tables)


def new_opportunities(
    checklist_lines: DataFrame,
    jobs: DataFrame,
    location: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    screening_rules: ScreeningRules = DEFAULT_SCREENING_RULES,
) -> DataFrame:
    """Maintain one row per recommended URL that matches no stored job, and return the table.

    Occurrences are aggregated before the anti-join with the jobs, so a frequently listed URL joins as one row. The job
    URLs are stored once per run, and each micro-batch reads only the buckets that its own URLs fall into.
    """
    sink = StreamingTables(jobs.sparkSession, location)
    with sink.update() as txn:
        _STORED_URLS.replace(
            txn, jobs.where(is_link("jd_url")).select("jd_url").distinct()
        )

    def exclude_stored_urls(batch_df: DataFrame) -> DataFrame:
        candidates = materialize(batch_df, "sighted-links", jobs.sparkSession)
        return candidates.join(
            _STORED_URLS.read(sink.tables, candidates.select("jd_url")),
            "jd_url",
            "left_anti",
        )

    is_recommended = screening_rules.verdict("role", lit("")) == RECOMMENDED
    items = checklist.parse(checklist_lines, "uploaded_at").where(
        is_link("jd_url") & is_recommended
    )
    first_occurrence = F.min(
        struct(
            col("uploaded_at").alias("first_seen"),
            "file_id",
            "line_no",
            "company",
            "role",
        )
    )
    feed = (
        items.groupBy("jd_url")
        .agg(first_occurrence.alias("first"), count("*").alias("sighting_count"))
        .select(
            "jd_url",
            "first.company",
            "first.role",
            "first.first_seen",
            "sighting_count",
        )
    )
    return sink.mirror(feed, NEW_OPPORTUNITIES, trigger_config, exclude_stored_urls)
