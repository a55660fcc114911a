"""Approximate aggregates using fixed-size sketches. Tasks shuffle sketches instead of rows, so skew adds no cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    zeroifnull,
)

from hirefunnel.analytics.history import compute_response_times
from hirefunnel.functions.dates import month_label
from hirefunnel.functions.keys import match_prefix
from hirefunnel.functions.text import empty_to_null, slugify
from hirefunnel.storage.scratch import materialize

# 2^15 registers give HyperLogLog a standard error of about 0.5%.
_HLL_LG_CONFIG_K = 15

# This many counters keep the frequent-items sketch's count error below 0.03% of the total row count.
_MAX_TRACKED_COMPANIES = 10_000

# Frequent-items sketches are first merged into this many groups, so no single task has to read them all.
_MERGE_GROUPS = 256

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def approx_monthly_distinct_counts(observations: DataFrame) -> DataFrame:
    """Estimate distinct companies and openings per month found. The 'ALL' row is the union of the monthly sketches."""
    normalized = observations.select(
        month_label("date_found").alias("period"),
        empty_to_null(slugify("company")).alias("company"),
        slugify("role").alias("role"),
    )
    # Rely on the aggregates to skip null companies. A filter would parse every row twice.
    opening_key = when(isnotnull("company"), match_prefix("company", "role"))
    monthly_sketches = normalized.groupBy("period").agg(
        count_if(isnotnull("period") & isnotnull("company")).alias("observation_count"),
        hll_sketch_agg("company", _HLL_LG_CONFIG_K).alias("company"),
        hll_sketch_agg(opening_key, _HLL_LG_CONFIG_K).alias("opening"),
    )
    with_all_period = monthly_sketches.where(col("observation_count") > 0).withColumn(
        "period", explode(array("period", lit("ALL")))
    )
    default_total_row = observations.sparkSession.range(0, 1, 1, 1).select(
        lit("ALL").alias("period")
    )
    by_period = with_all_period.unionByName(
        default_total_row, allowMissingColumns=True
    ).groupBy("period")
    return by_period.agg(
        zeroifnull(F.sum("observation_count")).alias("observation_count"),
        hll_sketch_estimate(hll_union_agg("company")).alias("company_estimate"),
        hll_sketch_estimate(hll_union_agg("opening")).alias("opening_estimate"),
    )


def frequent_companies(observations: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return companies estimated to account for at least ``min_share`` of the observations that have a company.

    With the default, every company with a true share of at least 0.5% is reported, and none below 0.4%.
    """
    companies = observations.select(
        empty_to_null(slugify("company")).alias("company"),
        pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group"),
    )
    max_tracked = lit(_MAX_TRACKED_COMPANIES)
    per_group = companies.groupBy("merge_group").agg(
        call_function("approx_top_k", col("company"), max_tracked, max_tracked).alias(
            "counters"
        ),
        count("company").alias("named"),
    )
    sketches = materialize(per_group, "frequent-companies")
    # Sum the per-group counters directly, because approx_top_k_combine fails if any task has no rows.
    totals = (
        sketches.select(inline("counters").alias("company_slug", "count"))
        .groupBy("company_slug")
        .agg(F.sum("count").alias("observation_estimate"))
        .withColumn("total_observations", sketches.agg(F.sum("named")).scalar())
    )
    is_frequent = col("observation_estimate") >= min_share * col("total_observations")
    return totals.where(isnotnull("company_slug") & is_frequent)


def response_time_percentiles(changes: DataFrame, jobs: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 days to first response for each company."""
    responded = compute_response_times(changes).where(isnotnull("wait_days"))
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "wait_days", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    by_company = responded.join(
        jobs.select(col("id").alias("job_id"), "company"), "job_id"
    ).groupBy("company")
    return by_company.agg(
        count("*").alias("answered_count"),
        *[
            quantiles[i].alias(f"p{percentile}_days")
            for i, percentile in enumerate(percentiles)
        ],
    )
