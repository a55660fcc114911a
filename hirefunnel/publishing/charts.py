"""Aggregate the data for the four public charts. Rendering is left to the dashboard frontend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, row_number, when

from hirefunnel.functions.dates import month_label
from hirefunnel.functions.funnel import is_actioned
from hirefunnel.functions.privacy import public_location
from hirefunnel.functions.text import null_to_empty

_TOP_LISTS = ("company", "location")
_TOP_BARS = 10


def build_chart_series(jobs: DataFrame) -> DataFrame:
    """Return one row per chart bar, computed in a single pass over the jobs.

    The top-N limit is applied per task before the shuffle, so windows only process as many rows as a chart shows.
    """
    labels = {
        "status": when(is_actioned("normalized_status"), col("normalized_status")),
        "month": month_label("date_found"),
        "company": null_to_empty("company"),
        "location": public_location("location"),
    }
    job_labels = jobs.select(
        "id", *[label.alias(name) for name, label in labels.items()]
    )
    counts = (
        job_labels.unpivot("id", list(labels), "chart", "label")
        .where(isnotnull("label"))
        .groupBy("chart", "label")
        .agg(count("*").alias("job_count"), F.min("id").alias("first_job_id"))
    )
    chart = col("chart")
    # Charts without a top-N limit are also partitioned by label, so every label ranks first and is kept.
    rank_window = Window.partitionBy(
        chart, when(~chart.isin(*_TOP_LISTS), col("label"))
    )
    ranked = counts.withColumn(
        "rank",
        row_number().over(rank_window.orderBy(desc("job_count"), "first_job_id")),
    )
    sort_key = when(chart == "status", col("first_job_id")).otherwise(col("rank"))
    bar_no = row_number().over(Window.partitionBy(chart).orderBy(sort_key, "label"))
    return ranked.where(col("rank") <= _TOP_BARS).select(
        chart, bar_no.alias("bar_no"), "label", "job_count"
    )
