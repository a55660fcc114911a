"""Build, render and read the human-readable daily summary: six sections of Markdown bullets."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    format_string,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hirefunnel.analytics import openings
from hirefunnel.functions.text import as_column, empty_to_null, null_to_empty
from hirefunnel.operators.ordering import top_n_with_rank
from hirefunnel.publishing.dashboard import collect_ordered_array, sorted_status_counts

_QUEUE_PREVIEW_SIZE = 15

# Indent after embedded newlines so that a multiline value stays in its bullet and cannot start a new bullet or heading.
_LINE_CONTINUATION = "\n  "


def _format_labeled_values(values: dict[str, Column]) -> Column:
    return array(
        *[
            concat(lit(f"{label}: "), value.cast("string"))
            for label, value in values.items()
        ]
    )


def _fill_not_set(text: Column) -> Column:
    return coalesce(empty_to_null(text), lit("Not set"))


def join_with_pipes(*parts: Column | str) -> Column:
    return concat_ws(
        " | ", *[null_to_empty(as_column(part).cast("string")) for part in parts]
    )


def _default_if_empty(bullets_col: str, message: str) -> Column:
    return when(size(bullets_col) > 0, col(bullets_col)).otherwise(array(lit(message)))


def summary(document: DataFrame, jobs: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with ``refreshed_at`` and ``sections``. Reuses the dashboard metrics so both reports agree."""
    queue = top_n_with_rank(
        openings.recommended_queue(jobs), openings.QUEUE_ORDER, _QUEUE_PREVIEW_SIZE
    )
    overdue_text = format_string("%d days with no response", "age_days")
    bullet_lists = {
        "queue": collect_ordered_array(
            queue,
            "rank_no",
            concat_ws(
                " | ", join_with_pipes("company", "role"), empty_to_null("jd_url")
            ),
        ),
        "overdue": collect_ordered_array(
            openings.needs_attention(jobs, as_of),
            "rank_no",
            join_with_pipes("company", "role", overdue_text),
        ),
    }
    metrics = col("metrics")
    score = col("metrics.avg_evaluated_score")
    score_text = regexp_replace(format_string("%.2f", score), r"0\z", "")

    sections = {
        "Positioning": _format_labeled_values(
            {
                "Headline": _fill_not_set(col("headline")),
                "Primary targets": _fill_not_set(array_join("primary_roles", ", ")),
                "Secondary targets": _fill_not_set(array_join("secondary_roles", ", ")),
            }
        ),
        "Snapshot": _format_labeled_values(
            {
                "Tracked roles": metrics["tracked_roles"],
                "Active roles": metrics["active_roles"],
                "Response rate": format_string("%.1f%%", metrics["response_rate_pct"]),
                "LinkedIn outreach sent": metrics["linkedin_sent"],
                "Pending pipeline items": metrics["pending_pipeline"],
                "Recommended pipeline items": metrics["recommended_pipeline"],
                "Average evaluated score": when(isnull(score), "N/A").otherwise(
                    score_text
                ),
            }
        ),
        "Status Breakdown": transform(
            sorted_status_counts(),
            lambda entry: format_string("%s: %d", entry["status"], entry["count"]),
        ),
        "Recent Activity": transform(
            "recent_roles",
            lambda job: concat_ws(
                ": ",
                job["date_found"],
                join_with_pipes(job["company"], job["role"], job["status"]),
            ),
        ),
        "Recommended Opportunity Queue": _default_if_empty(
            "queue", "No recommended pipeline items right now."
        ),
        "Needs Attention": _default_if_empty(
            "overdue", "No overdue follow-ups in the public snapshot."
        ),
    }
    section_structs = [
        struct(lit(title).alias("section"), lines.alias("lines"))
        for title, lines in sections.items()
    ]
    return document.withColumns(bullet_lists).select(
        "refreshed_at", array(*section_structs).alias("sections")
    )


def read_bullets(spark: SparkSession, path: str) -> DataFrame:
    """Parse a summary file into one row per bullet, with its ``position`` in the section and overall ``bullet_no``."""
    text = spark.read.text(path, wholetext=True)
    sections = text.select(
        posexplode(split("value", r"\n\n## |\n\z")).alias("section_no", "body")
    )
    items = sections.withColumn("items", split("body", r"\n- "))
    heading = btrim(col("items")[0], lit("\n")).alias("section")
    bullets = items.select("section_no", heading, posexplode("items"))
    sorted_bullets = bullets.where("pos > 0").agg(
        sort_array(collect_list(struct("*"))).alias("bullets")
    )
    return sorted_bullets.select(posexplode("bullets").alias("place", "bullet")).select(
        "bullet.section",
        col("bullet.pos").alias("position"),
        replace("bullet.col", lit(_LINE_CONTINUATION), lit("\n")).alias("line"),
        (col("place") + 1).alias("bullet_no"),
    )


def render_markdown(report: DataFrame) -> DataFrame:
    """Render the output of :func:`summary` as a single Markdown string."""
    blank_line = lit("")

    def render_bullet(line: Column) -> Column:
        return concat(lit("- "), replace(line, lit("\n"), lit(_LINE_CONTINUATION)))

    def render_section(section: Column) -> Column:
        heading = array(blank_line, concat(lit("## "), section["section"]), blank_line)
        return concat(heading, transform(section["lines"], render_bullet))

    header = array(
        lit("# Daily Job Search Summary"),
        blank_line,
        format_string("_Last refreshed: %s_", "refreshed_at"),
    )
    return report.select(
        array_join(concat(header, flatten(transform("sections", render_section))), "\n")
    )
