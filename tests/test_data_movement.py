"""Check job shuffles and broadcasts by inspecting the physical plans of their outputs."""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import (
    JOBS,
    assert_matches_sql,
    configured,
    parse_utc_timestamp,
    sheet,
    to_sorted_tuples,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class Exchange(NamedTuple):
    is_broadcast: bool
    columns: set[str]
    plan: str


def get_exchanges(df: DataFrame) -> list[Exchange]:
    def walk(node) -> Iterator[Exchange]:
        if node.nodeName().endswith("Exchange"):
            yield Exchange(
                node.nodeName() == "BroadcastExchange",
                set(node.schema().fieldNames()),
                node.treeString(),
            )
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        walk(plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
    )


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame written as Parquet, keyed by output directory name."""
    captured_dfs = {}
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str, **options) -> None:
        captured_dfs[Path(path).name] = writer._df
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured_dfs


@pytest.fixture
def small_dir(tmp_path) -> str:
    timestamp = parse_utc_timestamp("2026-08-15")
    first_upload = sheet(
        *[
            {"company": "Acme", "role": role}
            for role in ("Analyst", "Baker", "Chef de partie")
        ]
    )
    second_upload = sheet(
        {"company": "Acme", "role": "Chef", "location": "Oslo"},
        file_id=2,
        uploaded_at=timestamp,
    )
    base_change = {
        "new_status": "offer",
        "changed_at": timestamp,
        "received_at": timestamp,
    }
    return write_tables(
        tmp_path,
        sheet_rows=first_upload + second_upload,
        jobs=[
            {"id": 4, "external_key": "acme::baker", "company": "Acme", "role": "Baker"}
        ],
        applications=[{"id": 1, "job_id": 4}, {"id": 2, "job_id": 4}],
        status_changes=[
            base_change | {"change_id": job_id, "job_id": job_id}
            for job_id in (4, 9, 9)
        ],
    )


def test_merge_shuffles_once_and_handles_companies_spanning_arrow_batches(
    spark, odd_dir
):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        merged_df = JOBS["merge_sources"](spark, odd_dir)
        (shuffle,) = get_exchanges(merged_df)
        assert not shuffle.columns & {"exact_key", "match_prefix"}
        assert_matches_sql(merged_df, "merge_sources", odd_dir)


def test_initial_load_is_bucketed_without_extra_shuffles(spark, small_dir, written):
    assert_matches_sql(
        JOBS["stream_merged_records"](spark, small_dir),
        "stream_merged_records",
        small_dir,
    )
    assert [
        len(get_exchanges(written[name])) for name in ("observations", "records")
    ] == [0, 1]


def test_apply_status_changes_does_not_broadcast(spark, small_dir, written):
    updated_df = JOBS["apply_status_changes"](spark, small_dir)
    assert not any(
        exchange.is_broadcast
        for df in (updated_df, written["applications"])
        for exchange in get_exchanges(df)
    )
    assert to_sorted_tuples(updated_df.select("id", "app_status", "change_id")) == [
        (1, "offer", 4),
        (2, "offer", 4),
    ]


def test_unmatched_status_changes_does_not_broadcast(spark, small_dir):
    unmatched_df = JOBS["unmatched_status_changes"](spark, small_dir)
    assert not any(exchange.is_broadcast for exchange in get_exchanges(unmatched_df))
    assert to_sorted_tuples(unmatched_df.select("change_id", "job_id")) == [(9, 9)]
