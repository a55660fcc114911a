"""Helpers to write input tables, run SQL over them and compare results."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from hirefunnel.plans.catalog import jobs
from hirefunnel.schemas import TABLE_SCHEMAS
from hirefunnel.settings import SKEWED_GROUP_ROW_LIMIT, SINGLE_TASK_EDGE_LIMIT

JOBS = jobs()
UPLOAD_TIME = datetime(2026, 4, 1, tzinfo=UTC)

# Force small tables through the large-scale code paths: disable broadcast joins and treat every group as skewed.
LARGE_SCALE_CONF = {
    SKEWED_GROUP_ROW_LIMIT.key: "12",
    SINGLE_TASK_EDGE_LIMIT.key: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def get_reference_sql(name: str) -> str | None:
    """Return the job's reference SQL from its companion `_sql` module, or None if it has none."""
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def append_table_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Atomically append a Parquet file to a table. Columns omitted from a row are null."""
    staging_path = Path(data_dir) / f"{name}.parquet" / ".arriving"
    staging_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])), staging_path
    )
    staging_path.rename(staging_path.with_name(f"{uuid4().hex}.parquet"))


def write_tables(
    data_dir: Path, exclude: Sequence[str] = (), **tables: list[dict]
) -> str:
    """Write every declared table not in `exclude`. Tables are empty unless rows are given."""
    for name in TABLE_SCHEMAS.keys() - exclude:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])),
        TABLE_SCHEMAS[name],
    )


def sheet(
    *rows: dict, file_id: int = 1, uploaded_at: datetime = UPLOAD_TIME
) -> list[dict]:
    """Build the records for one spreadsheet upload: a header followed by the given rows."""
    lines = enumerate([{"company": "Company", "role": "Role"}, *rows], start=1)
    return [
        {"file_id": file_id, "line_no": line_no, "uploaded_at": uploaded_at, **row}
        for line_no, row in lines
    ]


def markdown(
    *lines: str, file_id: int = 1, uploaded_at: datetime = UPLOAD_TIME
) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "uploaded_at": uploaded_at,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                conn.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(query).to_arrow_table()


def to_sorted_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    columns = [
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in rows.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def count_files_read(rows: DataFrame, path_substring: str) -> int:
    """Execute the DataFrame and count the files read by scans whose root path contains `path_substring`."""

    def count_files(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "FileSourceScanExec":
            path_matches = (
                path_substring
                in node.relation().location().rootPaths().head().toString()
            )
            return node.metrics().apply("numFiles").value() * path_matches
        if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
            return count_files(
                node.executedPlan() if name == "AdaptiveSparkPlanExec" else node.plan()
            )
        return sum(
            count_files(node.children().apply(i)) for i in range(node.children().size())
        )

    rows.collect()
    return count_files(rows._jdf.queryExecution().executedPlan())


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, repr(value) if isinstance(value, list | float) else value)
        for value in row
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    schema = (
        expected.schema
        if isinstance(expected, DataFrame)
        else from_arrow_schema(expected.schema)
    )
    assert actual.schema.simpleString() == schema.simpleString(), (
        actual.schema.simpleString(),
        schema.simpleString(),
    )
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(result_df, run_sql(data_dir, get_reference_sql(name)))
