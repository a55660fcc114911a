"""Jobs that ingest the manually maintained sources and report their data quality issues.

Jobs that read only workbooks, trackers or checklists also accept a directory of raw files as ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from hirefunnel.analytics import source_quality
from hirefunnel.plans.locations import open_output_tables
from hirefunnel.sources import checklist, sheets, tracker, workbooks
from hirefunnel.sources.folders import SOURCE_FILES, SourceFiles
from hirefunnel.sources.observations import (
    OBSERVATION_FIELDS,
    Sources,
    read_observations,
)
from hirefunnel.storage.scratch import materialize
from hirefunnel.storage.tables import Tables


def _read_table_or_files(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Read the table ``name``, falling back to raw files if it does not exist.

    Return the rows and a dict of side tables, which holds the file listing when reading raw files.
    """
    tables = Tables(spark, data_dir)
    if name in tables:
        return tables.spread(name), {}
    if (
        not tables.root.exists()
        or not (files := SourceFiles(spark, name, data_dir)).ids
    ):
        raise FileNotFoundError(
            f"{data_dir} holds neither the table {name} nor files to make it from."
        )
    return files.rows(), {SOURCE_FILES: files.listing()}


def _markdown_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _read_table_or_files(spark, data_dir, name)[0]


def ingest_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast spreadsheet rows, dropping headers and rows with no company, role or location."""
    return sheets.parse(Tables(spark, data_dir).spread("sheet_rows"))


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the first worksheet of each XLSX file into cleaned sheet rows.

    Corrupt or empty files are recorded in the ``unreadable_workbooks`` table and do not fail the job. When reading
    raw files, the ``source_files`` table maps each file ID to its path and lists the skipped files.
    """
    files_df, side_tables = _read_table_or_files(spark, data_dir, "workbooks")
    decoded_df = materialize(workbooks.decode(files_df), "workbook-rows")
    with open_output_tables(spark, output_dir).update() as update:
        update.replace_all(
            {
                "unreadable_workbooks": workbooks.get_unreadable_files(decoded_df),
                **side_tables,
            }
        )
    return sheets.parse(decoded_df)


def split_tracker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the data lines of the Markdown trackers into cleaned cells."""
    return tracker.split_cells(_markdown_lines(spark, data_dir, "tracker_lines"))


def ingest_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse tracker rows into typed date, score, status, PDF flag, report link and location columns."""
    return tracker.parse(_markdown_lines(spark, data_dir, "tracker_lines"))


def ingest_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL, company and role from each unchecked checklist item."""
    return checklist.parse(_markdown_lines(spark, data_dir, "checklist_lines"))


def location_from_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracker rows whose notes mention a location, along with the matching note."""
    return tracker.extract_locations(_markdown_lines(spark, data_dir, "tracker_lines"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all three sources into a common schema. Processing order is source rank, file, then line."""
    return read_observations(spark, data_dir).select(*OBSERVATION_FIELDS)


def normalize_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw status with its normalized value and whether that value is canonical."""
    return source_quality.profile_status_values(read_observations(spark, data_dir))


def parse_found_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw spreadsheet date with its parsed value, so that invalid dates can be fixed."""
    return source_quality.profile_date_values(Tables(spark, data_dir)["sheet_rows"])


def quarantine_source_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every source line rejected during ingestion, with the reason.

    The ``quarantine`` table also stores the raw content, so it is as sensitive as the source data.
    """
    rejected_df = Sources.of(Tables(spark, data_dir)).lines().where(isnotnull("reason"))
    with open_output_tables(spark, output_dir).update() as update:
        return update.replace("quarantine", rejected_df).select(
            "source", "file_id", "line_no", "reason"
        )


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted lines, missing names, unparseable dates, unknown statuses and duplicates per source file."""
    return source_quality.file_quality(Sources.of(Tables(spark, data_dir)))
