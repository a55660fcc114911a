"""Audit reports for the merge: source overlap, field conflicts, and key drift or collisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from hirefunnel.functions.funnel import is_actioned
from hirefunnel.functions.text import slugify
from hirefunnel.operators.resolution import IDENTIFYING_FIELDS, resolve, with_match_keys
from hirefunnel.operators.survivorship import (
    merge_fields,
    presence_flags,
    source_detail,
)


def find_field_conflicts(observations: DataFrame) -> DataFrame:
    """Return the fields that have more than one distinct non-empty value across an entity's observations."""
    field_exprs = {
        "role": col("role_slug"),
        "location": slugify("location"),
        "date_found": col("date_found").cast("string"),
        "normalized_status": when(
            is_actioned("normalized_status"), col("normalized_status")
        ),
    }
    resolved = resolve(
        observations, keep=["role_slug", "location", "date_found", "normalized_status"]
    ).rows
    return (
        resolved.withColumns(field_exprs)
        .unpivot("entity_key", list(field_exprs), "field_name", "value")
        .where(col("value") != "")
        .groupBy("entity_key", "field_name")
        .agg(
            count_distinct("value").alias("value_count"),
            count("*").alias("observation_count"),
        )
        .where(col("value_count") > 1)
    )


def source_overlap(observations: DataFrame) -> DataFrame:
    """Count entities, observations, and exact and prefix matches per combination of sources."""
    metrics = {
        "observation_count": count("*"),
        "exact_joins": count_if(col("decision") == "exact"),
        "prefix_joins": count_if(col("decision") == "prefix"),
    }
    resolved = resolve(observations, keep=["source"]).rows
    entities = resolved.groupBy("entity_key").agg(
        *presence_flags(), *[m.alias(name) for name, m in metrics.items()]
    )
    return entities.groupBy(source_detail().alias("source_detail")).agg(
        count("*").alias("entity_count"), *[F.sum(name).alias(name) for name in metrics]
    )


def key_drift(observations: DataFrame) -> DataFrame:
    """Return merged records whose key, recomputed from the merged values, has changed or collides with another.

    A key changes only when its entity takes a location or URL from a row with a different key, and only the
    first entity for each title can do so. The window partitions are therefore very small.
    """
    records = merge_fields(observations, *IDENTIFYING_FIELDS)
    keys = with_match_keys(records).select(
        "entity_key", col("exact_key").alias("external_key")
    )
    flagged = keys.withColumns(
        {
            "drifted": col("external_key") != col("entity_key"),
            "sharing_count": count("*").over(Window.partitionBy("external_key")),
        }
    )
    return flagged.where(col("drifted") | (col("sharing_count") > 1))
