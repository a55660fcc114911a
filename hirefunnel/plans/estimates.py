"""Approximate aggregation jobs that trade a small, bounded error for a single pass in fixed memory."""

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.analytics import estimates
from hirefunnel.sources.observations import read_observations
from hirefunnel.storage.tables import Tables


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct companies and titles tracked per month and overall."""
    return estimates.approx_monthly_distinct_counts(read_observations(spark, data_dir))


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent companies in the raw sources, with estimated counts."""
    return estimates.frequent_companies(read_observations(spark, data_dir))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response time percentiles per company, to indicate when a follow-up is due."""
    tables = Tables(spark, data_dir)
    return estimates.response_time_percentiles(tables["status_changes"], tables["jobs"])
