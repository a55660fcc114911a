"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, md5
from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.plans import applications, merging, openings
from tests.support import LARGE_SCALE_CONF, JOBS, configured

# Jobs that trigger no actions, so all of their work is visible in the physical plan.
LAZY_REPORTS = [
    name
    for name, job in JOBS.items()
    if job.__module__ in (applications.__name__, openings.__name__)
    and not name.endswith("_report")
]

# Spark's default AQE skew join handling, with thresholds scaled down for test-sized data.
SKEW_JOIN_CONF = {
    **LARGE_SCALE_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_reports_avoid_python_udfs_nested_loop_joins_and_forced_broadcasts(
    spark, empty_dir, plan_of, name
):
    with configured(spark, LARGE_SCALE_CONF):
        plan = plan_of(JOBS[name](spark, empty_dir))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|Broadcast", plan)


def test_parsing_is_single_pass_without_shuffle_or_python_udfs(spark, odd_dir, plan_of):
    plan = plan_of(merging.build_match_keys(spark, odd_dir))
    assert plan.count("FileScan") == 3
    assert not re.search("Exchange|Python|InArrow", plan)
    assert "linkedin_contact" not in plan


def test_status_and_age_filters_are_pushed_down(spark, odd_dir, plan_of):
    plan = plan_of(openings.overdue_followups(spark, odd_dir))
    assert "EqualTo(normalized_status,applied)" in plan
    assert "LessThanOrEqual(date_found,2026-08-18)" in plan
    assert (
        "ReadSchema: struct<id:bigint,date_found:date,company:string,role:string,normalized_status:string>"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["top_companies", "top_locations", "recent_roles", "needs_attention"]
)
def test_top_n_reports_avoid_global_sort(spark, odd_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, odd_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
    assert "jd_url" not in plan


def test_skew_safe_join_enables_aqe_skew_handling_unlike_plain_join(spark, plan_of):
    df = spark.range(0, 60_000, 1, 8).select(
        expr("if(id % 3 = 0, 0, id) AS key"), md5(F.bin("id")).alias("text")
    )
    min_by_key_df = df.groupBy("key").agg(F.min("text").alias("least"))

    def uses_skew_join(joined_df: DataFrame) -> bool:
        aggregated_df = joined_df.groupBy("key").agg(
            count_if(col("text") > col("least"))
        )
        aggregated_df.collect()
        return "skew=true" in plan_of(aggregated_df)

    with configured(spark, SKEW_JOIN_CONF):
        assert not uses_skew_join(df.join(min_by_key_df, "key", "left"))
        assert uses_skew_join(skew_safe_join(df, min_by_key_df, "key"))
