"""Detect duplicates that key-based matching misses: reposts, company aliases and reworded titles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from hirefunnel.functions.cells import is_link
from hirefunnel.functions.keys import match_prefix
from hirefunnel.functions.text import empty_to_null, slug_words, slugify
from hirefunnel.operators.components import components_by_shared_key, relabel
from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.operators.set_similarity import similar_pairs
from hirefunnel.storage.scratch import materialize


def _with_slugs(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "company_slug": slugify("company"),
            "role_slug": slugify("role"),
            "link": when(is_link("jd_url"), col("jd_url")),
        }
    )


def job_clusters(jobs: DataFrame) -> DataFrame:
    """Cluster jobs into connected components by shared URL or matching company and title.

    Jobs with the same company and title collapse into one node, so only URLs shared across nodes become edges.
    """
    has_match_key = (col("company_slug") != "") & (col("role_slug") != "")
    node = when(has_match_key, match_prefix("company_slug", "role_slug")).otherwise(
        col("id").cast("string")
    )
    node_links = materialize(
        _with_slugs(jobs).select("id", node.alias("node"), "link"), "job-nodes"
    )
    members = relabel(
        node_links.drop("link"), "node", components_by_shared_key(node_links)
    )
    clusters = members.groupBy("node").agg(
        F.min("id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return skew_safe_join(members, clusters, "node").select(
        col("id").alias("job_id"), "cluster_id", "cluster_size"
    )


def company_aliases(observations: DataFrame) -> DataFrame:
    """Group company slugs into connected components by shared posting URL. The most frequent slug is canonical."""
    link_counts = (
        _with_slugs(observations)
        .groupBy(col("company_slug").alias("node"), "link")
        .count()
    )
    node_links = materialize(link_counts, "company-links").where(col("node") != "")
    companies = node_links.groupBy("node").agg(
        col("node").alias("company_slug"), F.sum("count").alias("observation_count")
    )
    members = relabel(companies, "node", components_by_shared_key(node_links))
    most_frequent = F.min(struct(-col("observation_count"), "company_slug"))[
        "company_slug"
    ]
    groups = members.groupBy("node").agg(
        most_frequent.alias("canonical_slug"), count("*").alias("group_size")
    )
    return skew_safe_join(members, groups, "node").select(
        "company_slug", "canonical_slug", "group_size", "observation_count"
    )


def similar_titles(jobs: DataFrame, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Return all pairs of titles within a company whose word-set similarity is at least ``threshold``."""
    titles = (
        _with_slugs(jobs).select(empty_to_null("company_slug"), "role_slug").distinct()
    )
    word_sets = titles.toDF("group", "item").withColumn("words", slug_words("item"))
    return similar_pairs(word_sets, threshold).toDF(
        "company_slug", "role_a", "role_b", "similarity"
    )
