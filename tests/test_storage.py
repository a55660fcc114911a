"""Tests for versioned tables, keyed updates, scratch storage and CSV exports."""

import csv
import io
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error
from hirefunnel.storage.exports import (
    list_part_files,
    read_sorted_csv,
    write_sorted_csv,
)
from hirefunnel.storage.paths import SharedPath
from hirefunnel.storage.scratch import get_checkpoint_root, materialize, scratch_scope
from hirefunnel.storage.tables import ConcurrentUpdateError, Tables
from tests.support import LARGE_SCALE_CONF, configured, to_sorted_tuples, write_tables


def test_multi_table_update_is_atomic(spark, tmp_path):
    tables = Tables(spark, tmp_path)
    with tables.update() as update:
        update.replace_all({"a": spark.range(1), "b": spark.range(1)})
    snapshot = Tables(spark, tmp_path)

    with pytest.raises(PySparkException), tables.update() as update:
        update.replace("a", spark.range(5))
        update.append(
            "b", spark.range(5).where(raise_error("the write fails").isNull())
        )
    assert [Tables(spark, tmp_path)[name].count() for name in "ab"] == [1, 1]

    with tables.update() as update:
        update.replace("a", spark.range(2))
        update.append("b", spark.range(2))
    assert [Tables(spark, tmp_path)[name].count() for name in "ab"] == [2, 3]
    assert [snapshot[name].count() for name in "ab"] == [1, 1]
    assert set(snapshot.paths("a")) <= set(tables.superseded())
    assert not set(tables.superseded()) & {*tables.paths("a"), *tables.paths("b")}


def test_stale_writer_raises_concurrent_update_error(spark, tmp_path):
    first_writer = Tables(spark, tmp_path)
    second_writer = Tables(spark, tmp_path)
    with first_writer.update() as update:
        update.properties["writer"] = "first"
    with pytest.raises(ConcurrentUpdateError), second_writer.update() as update:
        update.properties["writer"] = "second"
    assert Tables(spark, tmp_path).properties == {"writer": "first"}


def test_loads_latest_version(spark, tmp_path):
    for version in range(20):
        tables = Tables(spark, tmp_path)
        assert tables.version == version
        with tables.update():
            pass


def test_tables_are_readable_after_moving_root_directory(spark, tmp_path):
    with Tables(spark, tmp_path / "old").update() as update:
        update.replace("a", spark.range(3))
    assert (
        Tables(spark, (tmp_path / "old").rename(tmp_path / "new place"))["a"].count()
        == 3
    )


def test_appending_to_shallow_clone_does_not_modify_source(spark, tmp_path):
    source = Tables(spark, write_tables(tmp_path / "origin", skills=[{"id": 1}]))
    source_files = sorted((tmp_path / "origin").rglob("*"))
    clone = Tables(spark, tmp_path / "copy")
    with clone.update() as update:
        update.adopt(source, "skills")
    with clone.update() as update:
        update.append("skills", source["skills"].withColumn("id", col("id") + 1))
    assert to_sorted_tuples(clone["skills"].select("id")) == [(1,), (2,)]
    assert sorted((tmp_path / "origin").rglob("*")) == source_files


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(1), "outer"))
    with scratch_scope():
        inner_file = get_first_input_file(materialize(spark.range(1), "inner"))
        assert inner_file.is_relative_to(urlparse(get_checkpoint_root(spark)).path)
    assert outer_file.exists()
    assert not inner_file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_csv_is_sorted_across_files_and_preserves_special_characters(spark, tmp_path):
    values = [
        None,
        "plain",
        " outer ",
        "a,b",
        'say "hi"',
        '"',
        "l1\nl2",
        "l1\r\nl2",
        "end\r",
        "#1",
        "\\",
        "数据\u2028",
    ]
    records = [(first, second) for first in values for second in values]
    df = spark.createDataFrame(
        [(-n, *record) for n, record in enumerate(records)], "n int, a string, b string"
    )
    with configured(spark, LARGE_SCALE_CONF):
        write_sorted_csv(
            df, ["a", "b"], ["n"], str(tmp_path / "csv"), records_per_file=7
        )
    records.reverse()

    files = sorted((tmp_path / "csv").glob("part-*"))
    written_records = []
    assert len(files) > 8
    for file in files:
        text = file.read_bytes().decode("utf-8")
        header, *file_records = csv.reader(io.StringIO(text, newline=""))
        expected_csv = io.StringIO()
        csv.writer(expected_csv).writerows([["a", "b"], *file_records])
        assert text == expected_csv.getvalue()
        written_records += file_records
    assert written_records == [[value or "" for value in record] for record in records]

    for number, part_file in enumerate(
        list_part_files(SharedPath(spark, tmp_path / "csv"))
    ):
        part_file.replace(SharedPath(spark, tmp_path / f"published/part-{number}.csv"))
    round_trip_df = read_sorted_csv(
        spark, str(tmp_path / "published"), ["a", "b"], "number"
    )
    assert to_sorted_tuples(round_trip_df) == [
        (number, *record) for number, record in enumerate(records, start=1)
    ]


def test_empty_csv_includes_header(spark, tmp_path):
    write_sorted_csv(
        spark.createDataFrame([], "a string, b string"),
        ["a", "b"],
        ["a"],
        str(tmp_path / "csv"),
    )
    assert [file.read_bytes() for file in (tmp_path / "csv").glob("part-*")] == [
        b"a,b\r\n"
    ]
