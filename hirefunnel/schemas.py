"""Explicit schemas for the input and store tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DATE, _INSTANT = DateType(), TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Spreadsheet columns A to J, mapped by position because header names vary.
SHEET_COLUMNS = (
    "date_found",
    "company",
    "role",
    "location",
    "oa_status",
    "interview_status",
    "raw_status",
    "linkedin_contact",
    "linkedin_status",
    "jd_url",
)

SHEET_ROWS = _build_schema(
    file_id=_LONG,
    line_no=_INT,
    uploaded_at=_INSTANT,
    **dict.fromkeys(SHEET_COLUMNS, _TEXT)
)

WORKBOOKS = _build_schema(file_id=_LONG, uploaded_at=_INSTANT, file_bytes=BinaryType())

MARKDOWN_LINES = _build_schema(
    file_id=_LONG, line_no=_INT, uploaded_at=_INSTANT, line_text=_TEXT
)

JOBS = _build_schema(
    id=_LONG,
    external_key=_TEXT,
    date_found=_DATE,
    company=_TEXT,
    role=_TEXT,
    location=_TEXT,
    remote=_INT,
    jd_url=_TEXT,
    source=_TEXT,
    source_detail=_TEXT,
    score=DoubleType(),
    report_path=_TEXT,
    pdf_ready=_INT,
    in_pipeline=_INT,
    raw_status=_TEXT,
    normalized_status=_TEXT,
    updated_at=_INSTANT,
)

APPLICATIONS = _build_schema(
    id=_LONG,
    job_id=_LONG,
    date_applied=_DATE,
    app_status=_TEXT,
    source_status=_TEXT,
    linkedin_contact=_TEXT,
    linkedin_status=_TEXT,
    oa_status=_TEXT,
    interview_status=_TEXT,
    notes=_TEXT,
    excel_present=_INT,
    career_ops_present=_INT,
)

SKILLS = _build_schema(id=_LONG, job_id=_LONG, skill=_TEXT, category=_TEXT)

STATUS_CHANGES = _build_schema(
    change_id=_LONG,
    job_id=_LONG,
    new_status=_TEXT,
    changed_at=_INSTANT,
    received_at=_INSTANT,
)

NEW_APPLICATIONS = _build_schema(
    entry_id=_LONG,
    entered_at=_INSTANT,
    date_found=_DATE,
    company=_TEXT,
    role=_TEXT,
    location=_TEXT,
    source=_TEXT,
    date_applied=_DATE,
    app_status=_TEXT,
    linkedin_contact=_TEXT,
    linkedin_status=_TEXT,
)

SEARCH_PROFILES = _build_schema(
    profile_id=_LONG,
    headline=_TEXT,
    primary_roles=ArrayType(_TEXT),
    secondary_roles=ArrayType(_TEXT),
)

TABLE_SCHEMAS = {
    "sheet_rows": SHEET_ROWS,
    "workbooks": WORKBOOKS,
    "tracker_lines": MARKDOWN_LINES,
    "checklist_lines": MARKDOWN_LINES,
    "jobs": JOBS,
    "applications": APPLICATIONS,
    "skills": SKILLS,
    "status_changes": STATUS_CHANGES,
    "new_applications": NEW_APPLICATIONS,
    "search_profiles": SEARCH_PROFILES,
}

SOURCE_TABLES = ("sheet_rows", "tracker_lines", "checklist_lines")
STORE_TABLES = ("jobs", "applications", "skills")
