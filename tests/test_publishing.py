"""Test that published file paths are stable and that republishing leaves no stale data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from hirefunnel.plans import exports
from hirefunnel.storage.public import PublicFolder
from tests.support import (
    JOBS,
    configured,
    parse_utc_timestamp,
    to_sorted_tuples,
    write_tables,
)

# The email address is synthetic test data.
EMAIL_ADDRESS = "pat@example.com"
OPENING = {
    "role": "Data Analyst",
    "in_pipeline": 1,
    "normalized_status": "applied",
    "date_found": parse_utc_timestamp("2026-03-01"),
}


def read_folder_contents(folder: Path) -> dict[str, str]:
    def read_file(path: Path) -> str:
        return (
            str(pq.read_table(path).to_pylist())
            if path.suffix == ".parquet"
            else path.read_bytes().decode()
        )

    return {
        str(path.relative_to(folder)): read_file(path)
        for path in sorted(folder.rglob("*"))
        if path.is_file()
    }


@pytest.fixture(scope="module")
def leaky_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("leaky"),
        jobs=[
            {**OPENING, "id": 1, "company": "Acme", "location": f"ask {EMAIL_ADDRESS}"},
            {
                **OPENING,
                "id": 2,
                "company": f"Zenith ({EMAIL_ADDRESS})",
                "role": "ML Engineer",
            },
            {
                **OPENING,
                "id": 3,
                "company": "",
                "role": "Data Analyst\n- night shift\n\n## urgent",
            },
        ],
        applications=[
            {"id": job_id, "job_id": job_id, "app_status": "rejected"}
            for job_id in (1, 2)
        ],
    )


@pytest.mark.parametrize(
    "name", [*(name for name in JOBS if name.startswith("export_")), "analysis_report"]
)
def test_rerun_redacts_pii_and_preserves_file_paths(spark, leaky_dir, tmp_path, name):
    public_dir = tmp_path / "public" if name == "analysis_report" else tmp_path
    JOBS[name](spark, leaky_dir, str(tmp_path))
    first_run_contents = read_folder_contents(public_dir)
    JOBS[name](spark, leaky_dir, str(tmp_path), withhold_private=True)
    assert EMAIL_ADDRESS in str(first_run_contents) and EMAIL_ADDRESS not in str(
        read_folder_contents(public_dir)
    )
    assert read_folder_contents(public_dir).keys() == first_run_contents.keys()


def test_public_site_has_five_reports_and_sorts_redacted_values_as_empty(
    spark, leaky_dir, tmp_path
):
    items_df = exports.publish_public_site(spark, leaky_dir, str(tmp_path))
    assert list(read_folder_contents(tmp_path)) == [
        "charts/part-00000.parquet",
        "daily_summary.md",
        "public_dashboard.json",
        "regions/part-00000.parquet",
        "top_pipeline.csv/part-00000.csv",
    ]
    assert EMAIL_ADDRESS not in str(read_folder_contents(tmp_path))
    assert to_sorted_tuples(
        items_df.where(
            "section IN ('queue', 'regions', 'top_companies') OR position = 15"
        )
    ) == [
        ("queue", 1, " | Data Analyst\n- night shift\n\n## urgent |  | "),
        ("queue", 2, " | ML Engineer |  | "),
        ("queue", 3, "Acme | Data Analyst |  | "),
        ("regions", 1, "Unknown | 2"),
        ("summary", 15, " | Data Analyst\n- night shift\n\n## urgent"),
        ("top_companies", 1, " | 2"),
        ("top_companies", 2, "Acme | 1"),
    ]


def test_republishing_smaller_table_empties_stale_part_files(spark, tmp_path):
    public_folder = PublicFolder(spark, str(tmp_path))
    for df in (spark.range(100, 109, numPartitions=3), spark.range(2, numPartitions=1)):
        with public_folder.publication() as staging:
            staging.table("numbers", df)
    assert list(read_folder_contents(tmp_path).values()) == [
        "[{'id': 0}, {'id': 1}]",
        "[]",
        "[]",
    ]


def test_failed_publish_leaves_previous_output_unchanged(spark, tmp_path):
    public_folder = PublicFolder(spark, str(tmp_path))
    with public_folder.publication() as staging:
        staging.document("note.txt", spark.range(1).select(lit("first")))
    with pytest.raises(PySparkException), public_folder.publication() as staging:
        staging.document("note.txt", spark.range(1).select(lit("second")))
        staging.table(
            "numbers", spark.range(5).where(raise_error("the write fails").isNull())
        )
    assert read_folder_contents(tmp_path) == {"note.txt": "first\n"}


def test_folder_on_non_default_file_system_is_staged_in_sibling_directory(
    spark, tmp_path
):
    with configured(spark, {"fs.viewfs.mounttable.site.link./www": tmp_path.as_uri()}):
        public_folder = PublicFolder(spark, "viewfs://site/www/public")
        for text in ("first", "second"):
            with public_folder.publication() as staging:
                staging.document("note.txt", spark.range(1).select(lit(text)))
    assert [path.name for path in tmp_path.iterdir()] == ["public"]
    assert (tmp_path / "public/note.txt").read_text() == "second\n"
