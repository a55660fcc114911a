"""Test that streaming jobs match the batch results regardless of arrival order or restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from hirefunnel import cli
from hirefunnel.plans import streams
from hirefunnel.schemas import SOURCE_TABLES
from hirefunnel.storage.paths import SharedPath
from hirefunnel.storage.tables import Tables
from hirefunnel.streaming.runner import TriggerConfig
from hirefunnel.streaming.statuses import CURRENT_STATUS
from tests import odd_tables
from tests.support import (
    JOBS,
    append_table_file,
    assert_matches_sql,
    configured,
    parse_utc_timestamp,
    to_sorted_tuples,
)

STREAMED_TABLES = {
    "stream_source_ingest": SOURCE_TABLES,
    "stream_merged_records": SOURCE_TABLES,
    "stream_new_opportunities": ("checklist_lines",),
    "stream_current_status": ("status_changes",),
    "stream_weekly_activity": ("status_changes",),
    "stream_company_funnel": ("status_changes",),
    "stream_overdue_alerts": ("status_changes",),
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class IncrementalTableWriter:
    """Write the edge-case tables in four shuffled chunks to spread duplicates and late rows across files."""

    def __init__(self, data_dir: Path, streamed_tables: tuple[str, ...]):
        tables = odd_tables.generate_tables(seed=6)
        self.data_dir = str(data_dir)
        self._rows = {
            name: Random(7).sample(tables[name], len(tables[name]))
            for name in streamed_tables
        }
        append_table_file(data_dir, "jobs", tables["jobs"])
        for name in streamed_tables:
            (data_dir / f"{name}.parquet").mkdir()

    def deliver(self, *chunk_indices: int) -> None:
        for chunk_index in chunk_indices:
            for name, rows in self._rows.items():
                append_table_file(self.data_dir, name, rows[chunk_index::4])


def make_status_change(
    change_id: int, status: str, changed_at: str, job_id: int = 1
) -> dict:
    timestamps = dict.fromkeys(
        ("changed_at", "received_at"), parse_utc_timestamp(changed_at)
    )
    return {
        "change_id": change_id,
        "job_id": job_id,
        "new_status": status,
        **timestamps,
    }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_batches_match_sql_across_restart(spark, tmp_path, name):
    source = IncrementalTableWriter(tmp_path / "in", STREAMED_TABLES[name])
    for chunk_indices in [(0, 1), (2, 3)]:
        source.deliver(*chunk_indices)
        result_df = JOBS[name](
            spark, source.data_dir, str(tmp_path / "out"), ONE_FILE_PER_BATCH
        )
        assert_matches_sql(result_df, name, source.data_dir)


@pytest.mark.parametrize(
    "name", ["stream_weekly_activity", "stream_company_funnel", "stream_overdue_alerts"]
)
def test_output_is_exactly_once_with_crashes_before_and_after_commit(
    spark, tmp_path, monkeypatch, name
):
    source = IncrementalTableWriter(tmp_path / "in", STREAMED_TABLES[name])
    commit = SharedPath.create_text

    def crash_before_commit(path, text):
        raise OSError("simulated crash")

    def crash_after_commit(path, text):
        commit(path, text)
        raise OSError("simulated crash")

    def run_job():
        return JOBS[name](spark, source.data_dir, str(tmp_path / "out"))

    source.deliver(0)
    run_job()
    source.deliver(1, 2)
    for crash in (crash_before_commit, crash_after_commit):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            patch.setattr(SharedPath, "create_text", crash)
            run_job()
    source.deliver(3)
    assert_matches_sql(run_job(), name, source.data_dir)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, name):
    source = IncrementalTableWriter(tmp_path / "in", STREAMED_TABLES[name])
    initial_df = JOBS[name](spark, source.data_dir, str(tmp_path / "out"))
    assert initial_df.isEmpty() == (name != "stream_company_funnel")
    source.deliver(0)
    assert_matches_sql(
        JOBS[name](spark, source.data_dir, str(tmp_path / "out")), name, source.data_dir
    )


def test_cli_sets_files_per_batch(spark, tmp_path):
    for change_id in range(3):
        append_table_file(
            tmp_path,
            "status_changes",
            [make_status_change(change_id, "applied", "2026-03-01")],
        )
    output_dir = tmp_path / "out"
    cli.main(
        [
            "stream_current_status",
            f"--data-dir={tmp_path}",
            f"--output-dir={output_dir}",
            "--files-per-batch=1",
        ]
    )
    assert Tables(spark, output_dir).properties == {"last_batch": 2}


def test_resuming_without_checkpoint_raises(spark, odd_dir, tmp_path):
    with Tables(spark, tmp_path).update() as update:
        update.properties["last_batch"] = 3
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        streams.stream_current_status(spark, odd_dir, str(tmp_path))


def test_alert_fires_without_new_data_then_is_cleared_and_retracted(spark, tmp_path):
    def run_alerts_job(as_of: str, *new_changes: dict) -> list[tuple]:
        if new_changes:
            append_table_file(tmp_path, "status_changes", list(new_changes))
        alerts_df = streams.stream_overdue_alerts(
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            as_of=parse_utc_timestamp(as_of),
        )
        return to_sorted_tuples(alerts_df.select("due_at", "cleared_at"))

    due_at = parse_utc_timestamp("2026-03-15")
    assert (
        run_alerts_job(
            "2026-03-14T23:59",
            make_status_change(1, "applied", "2026-03-01"),
            make_status_change(2, "applied", "2026-03-09"),
        )
        == []
    )
    assert run_alerts_job("2026-03-15") == [(due_at, None)]
    assert run_alerts_job(
        "2026-03-21", make_status_change(3, "rejected", "2026-03-20")
    ) == [(due_at, parse_utc_timestamp("2026-03-20"))]
    assert (
        run_alerts_job("2026-04-01", make_status_change(4, "interview", "2026-03-12"))
        == []
    )


def test_long_running_stream_processes_new_files(spark, tmp_path):
    def await_status(status: str) -> None:
        deadline = monotonic() + 120
        while monotonic() < deadline:
            tables = Tables(spark, tmp_path / "out")
            if (
                CURRENT_STATUS.name in tables
                and CURRENT_STATUS.read(tables).first().status == status
            ):
                return
            sleep(0.3)
        pytest.fail(f"The status never became {status}.")

    append_table_file(
        tmp_path, "status_changes", [make_status_change(1, "applied", "2026-03-01")]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_current_status,
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            TriggerConfig(1, 1),
        )
        try:
            await_status("applied")
            append_table_file(
                tmp_path,
                "status_changes",
                [make_status_change(2, "offer", "2026-03-02")],
            )
            await_status("offer")
        finally:
            for query in spark.streams.active:
                query.stop()
        assert to_sorted_tuples(future.result().select("status", "change_count")) == [
            ("offer", 2)
        ]
