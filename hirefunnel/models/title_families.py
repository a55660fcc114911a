"""Cluster similar job titles into families."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from hirefunnel.functions.funnel import response_counts, response_rate
from hirefunnel.functions.text import slug_words, slugify
from hirefunnel.models.linear import with_features
from hirefunnel.storage.scratch import materialize

# Centroids are dense vectors, so use fewer dimensions than the sparse linear models do.
_NUM_FEATURES = 2**13


def cluster_titles(
    jobs: DataFrame, *extra_aggs: Column, num_clusters: int = 20, seed: int = 0
) -> DataFrame:
    """Return each distinct title with its job count, any extra aggregates, and its ``family`` cluster id.

    Runs k-means on the titles' word sets. Titles are weighted equally, regardless of their job count.
    """
    title_counts = jobs.groupBy(slugify("role").alias("role_slug")).agg(
        count("*").alias("job_count"), *extra_aggs
    )
    titles = materialize(title_counts, "titles").where(col("role_slug") != "")
    if titles.isEmpty():
        return titles.withColumn("family", lit(0))

    features_df = with_features(
        titles.withColumn("tokens", slug_words("role_slug")), _NUM_FEATURES
    )
    normalized_df = Normalizer(inputCol="features", outputCol="point").transform(
        features_df
    )
    # The row solver keeps the vectors sparse and handles having fewer distinct points than clusters.
    k_means = KMeans(
        featuresCol="point",
        predictionCol="family",
        k=num_clusters,
        seed=seed,
        maxIter=12,
        solver="row",
    )
    return (
        k_means.fit(normalized_df)
        .transform(normalized_df)
        .select(*titles.columns, "family")
    )


def family_funnel(jobs: DataFrame) -> DataFrame:
    """Return the job count and response rate per title family, labelled with its most frequent title."""
    most_frequent_title = F.min(struct(-col("job_count"), "role_slug"))["role_slug"]
    sums = [F.sum(name).alias(name) for name in ("job_count", "submitted", "positive")]
    return (
        cluster_titles(jobs, *response_counts("normalized_status"))
        .groupBy("family")
        .agg(
            most_frequent_title.alias("typical_title"),
            count("*").alias("title_count"),
            *sums
        )
        .select("*", response_rate())
    )
