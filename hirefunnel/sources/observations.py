"""Union all sources into one observations table, with one row per source record of a job opening."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from hirefunnel.schemas import SHEET_COLUMNS, SOURCE_TABLES
from hirefunnel.sources import checklist, sheets, tracker
from hirefunnel.storage.tables import Tables
from hirefunnel.vocabulary import CHECKLIST, SHEET, TRACKER, UNKNOWN

# Composite key of an observation: the source line it was read from.
LINE_KEY = ("source", "file_id", "line_no")

OBSERVATION_FIELDS = (
    *LINE_KEY,
    "source_rank",
    "date_text",
    "date_found",
    "company",
    "role",
    "location",
    "jd_url",
    "raw_status",
    "normalized_status",
    "score",
    "pdf_ready",
    "report_path",
    "notes",
    "linkedin_contact",
    "linkedin_status",
    "oa_status",
    "interview_status",
)

_SOURCE_RANKS = {SHEET: 1, TRACKER: 2, CHECKLIST: 3}


@dataclass(frozen=True)
class Sources:
    """Raw source rows as batch or streaming DataFrames. ``workbook_rows`` holds rows decoded from XLSX files."""

    sheet_rows: DataFrame
    tracker_lines: DataFrame
    checklist_lines: DataFrame
    workbook_rows: DataFrame | None = None

    @classmethod
    def of(cls, tables: Tables) -> Sources:
        """Load the three required source tables, failing fast if any is missing."""
        tables.require(*SOURCE_TABLES)
        return cls(*(tables.spread(name) for name in SOURCE_TABLES))

    def where(self, condition: Column) -> Sources:
        """Filter every source by a condition on their shared columns."""
        return Sources(
            *(None if df is None else df.where(condition) for df in vars(self).values())
        )

    def observations(self) -> DataFrame:
        """Parse and union all sources, with null for the columns that a source lacks.

        ``position`` is unique and sorts in processing order: sheets, workbooks, tracker, checklist,
        each by file and line. It does not depend on dates or upload times.
        """
        feeds = [
            (SHEET, sheets.parse, self.sheet_rows),
            (SHEET, sheets.parse, self.workbook_rows),
            (TRACKER, tracker.parse, self.tracker_lines),
            (CHECKLIST, checklist.parse, self.checklist_lines),
        ]
        parsed = [
            parse(df).select(
                lit(source).alias("source"),
                lit(_SOURCE_RANKS[source]).alias("source_rank"),
                struct(lit(feed_no).alias("feed_no"), "file_id", "line_no").alias(
                    "position"
                ),
                "*",
            )
            for feed_no, (source, parse, df) in enumerate(feeds)
            if df is not None
        ]
        unioned = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            parsed,
        )
        return unioned.fillna({"normalized_status": UNKNOWN, "pdf_ready": 0})

    def lines(self) -> DataFrame:
        """Return every raw line of the three sources, with its content and the ``reason`` if it is dropped."""

        def annotate_lines(
            df: DataFrame, source: str, reason: Column, content: Column
        ) -> DataFrame:
            return df.select(
                lit(source).alias("source"),
                "file_id",
                "line_no",
                "uploaded_at",
                reason.alias("reason"),
                content.alias("raw_content"),
            )

        line = col("line_text")
        return (
            annotate_lines(
                self.sheet_rows,
                SHEET,
                sheets.drop_reason(),
                to_json(struct(*SHEET_COLUMNS)),
            )
            .union(
                annotate_lines(self.tracker_lines, TRACKER, tracker.drop_reason(), line)
            )
            .union(
                annotate_lines(
                    self.checklist_lines, CHECKLIST, checklist.drop_reason(), line
                )
            )
        )


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations from the three source tables in ``data_dir``."""
    return Sources.of(Tables(spark, data_dir)).observations()
