"""Jobs that detect duplicates missed by key-based deduplication."""

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.analytics import duplicates
from hirefunnel.sources.observations import read_observations
from hirefunnel.storage.tables import Tables


def duplicate_job_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate jobs into connected components, linked by URL or by company and title."""
    return duplicates.job_clusters(Tables(spark, data_dir)["jobs"])


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the aliases of each company, identified by shared posting URLs."""
    return duplicates.company_aliases(read_observations(spark, data_dir))


def similar_role_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of titles within a company whose word sets have a Jaccard similarity of at least 0.8."""
    return duplicates.similar_titles(Tables(spark, data_dir)["jobs"])
