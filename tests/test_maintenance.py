"""Tests for idempotency, side outputs and edge cases of jobs that update the store or write reports."""

import pytest

from hirefunnel.analytics import applications as reports
from hirefunnel.analytics import integrity
from hirefunnel.maintenance import edits
from hirefunnel.plans import applications, exports, openings, store
from hirefunnel.publishing import privacy
from hirefunnel.schemas import APPLICATIONS, STORE_TABLES
from hirefunnel.storage.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_utc_timestamp,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


def test_append_preserves_existing_rows_and_is_idempotent(spark, odd_dir, tmp_path):
    input_tables = Tables(spark, odd_dir)
    outcomes_df = store.append_applications(spark, odd_dir, str(tmp_path))
    added_count = outcomes_df.where("outcome = 'added'").count()
    first_run_tables = Tables(spark, tmp_path)
    assert added_count > 0
    assert (
        first_run_tables[edits.REFUSED_ENTRIES].count()
        == outcomes_df.count() - added_count
    )

    rerun_df = store.append_applications(spark, odd_dir, str(tmp_path))
    assert to_sorted_tuples(rerun_df.select("outcome").distinct()) == [
        ("exists",),
        ("invalid",),
    ]
    for name in ("jobs", "applications"):
        output_df = Tables(spark, tmp_path)[name]
        assert output_df.count() == input_tables[name].count() + added_count
        assert input_tables[name].exceptAll(output_df).isEmpty()


def test_orphan_referencing_next_job_id_is_not_matched_to_new_application(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        jobs=[{"id": 4, "external_key": "other"}],
        applications=[{"id": 8, "job_id": 5, "app_status": "rejected"}],
        new_applications=[
            {
                "entry_id": 1,
                "company": "Acme",
                "role": "Chef",
                "source": "s",
                "app_status": "Waiting",
            }
        ],
    )
    assert to_sorted_tuples(store.append_applications(spark, data_dir)) == [
        (1, "acme::chef", "added", 5, 9, "Waiting")
    ]


def test_apply_status_changes_is_idempotent_and_updates_only_status(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        assert_matches_sql(
            store.apply_status_changes(spark, odd_dir, str(tmp_path)),
            "apply_status_changes",
            odd_dir,
        )
    output_tables = Tables(spark, tmp_path)
    assert output_tables["applications"].schema == APPLICATIONS
    input_df = Tables(spark, odd_dir)["applications"]
    assert_same_rows(
        output_tables["applications"].drop("app_status"), input_df.drop("app_status")
    )
    unmatched_df = output_tables[edits.UNMATCHED_CHANGES].select(
        "change_id", "job_id", "status", "changed_at"
    )
    assert_matches_sql(unmatched_df, "unmatched_status_changes", odd_dir)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_two_change_batches_in_either_order_match_single_batch(
    spark, odd_dir, tmp_path, order
):
    inputs = {
        name: run_sql(odd_dir, f"FROM {name}").to_pylist()
        for name in ("applications", "status_changes")
    }
    for batch in order:
        batch_dir = write_tables(
            tmp_path / str(batch),
            **inputs | {"status_changes": inputs["status_changes"][batch::2]},
        )
        result_df = store.apply_status_changes(spark, batch_dir, str(tmp_path / "out"))
    assert_matches_sql(result_df, "apply_status_changes", odd_dir)


def test_appended_application_is_counted_in_funnel_kpis(spark, tmp_path):
    entry = {
        "entry_id": 1,
        "company": "Acme",
        "role": "Chef",
        "source": "s",
        "app_status": "applied",
    }
    store.append_applications(
        spark,
        write_tables(tmp_path / "in", new_applications=[entry]),
        str(tmp_path / "out"),
    )
    kpis = openings.funnel_kpis(spark, str(tmp_path / "out")).first()
    assert (kpis.tracked_roles, kpis.active_roles) == (1, 1)


def test_repair_removes_duplicate_keys_and_orphans_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    outcomes_df = (
        store.repair_store(spark, odd_dir, str(tmp_path)).select("outcome").distinct()
    )
    assert to_sorted_tuples(outcomes_df) == [
        ("kept",),
        ("merged",),
        ("moved",),
        ("orphan",),
    ]
    checks_df = store.constraint_violations(spark, str(tmp_path)).where(
        "rule_name IN ('unique', 'foreign_key')"
    )
    assert to_sorted_tuples(checks_df.select("bad_rows")) == [(0,)] * 3

    input_tables = Tables(spark, odd_dir)
    first_run_tables = Tables(spark, tmp_path)
    assert to_sorted_tuples(
        store.repair_store(spark, odd_dir, str(tmp_path)).select("outcome").distinct()
    ) == [("kept",)]
    rerun_tables = Tables(spark, tmp_path)
    for name in STORE_TABLES:
        assert_same_rows(rerun_tables[name], first_run_tables[name])
        all_rows_df = rerun_tables[name].union(
            rerun_tables[f"{name}_set_aside"].select(input_tables[name].columns)
        )
        assert_same_rows(all_rows_df.drop("job_id"), input_tables[name].drop("job_id"))


def test_constraints_detect_null_and_duplicate_ids(spark, tmp_path):
    job = {
        "external_key": "k",
        "company": "Acme",
        "role": "Analyst",
        "source": "s",
        "updated_at": parse_utc_timestamp("2026-01-01"),
    }
    data_dir = write_tables(
        tmp_path / "in",
        jobs=[
            {**job, "id": 2},
            {**job, "id": 2},
            {**job, "id": 3, "external_key": "other", "role": ""},
            {"id": None},
        ],
        applications=[
            {"id": 1, "job_id": 2},
            {"id": 2, "job_id": 9},
            {"id": 3, "job_id": None},
        ],
        skills=[{"id": 1, "job_id": 3, "skill": " "}],
    )
    summary_df = store.constraint_violations(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(summary_df, "constraint_violations", data_dir)
    violations_df = Tables(spark, tmp_path / "out")["violations"]
    assert to_sorted_tuples(
        violations_df.where("table_name = 'applications'").select("rule_name", "id")
    ) == [
        ("foreign_key", 2),
        ("required", 3),
    ]
    assert integrity.violation_summary(violations_df).count() == 14


def test_report_sections_match_standalone_job_results(spark, odd_dir, tmp_path):
    applications.analysis_report(spark, odd_dir, str(tmp_path / "analysis"))
    applications.insights_report(spark, odd_dir, str(tmp_path / "insights"))
    public_dfs = {
        path.name: spark.read.parquet(str(path))
        for path in (tmp_path / "analysis/public").iterdir()
    }
    private_tables, insights_tables = (
        Tables(spark, tmp_path / folder) for folder in ("analysis/private", "insights")
    )
    assert list(private_tables.written()) == ["outreach_list"]
    assert (len(public_dfs), len(insights_tables.written())) == (7, 7)
    assert not [
        name for name, df in public_dfs.items() if "linkedin_contact" in df.columns
    ]
    other_dfs = {
        name: tables[name]
        for tables in (private_tables, insights_tables)
        for name in tables.written()
    }
    for name, df in (public_dfs | other_dfs).items():
        assert_matches_sql(df, name, odd_dir)
    assert (
        spark.sql("SELECT count(*) FROM jobs").first()[0]
        == Tables(spark, odd_dir)["jobs"].count()
    )


def test_sanitized_roles_pass_privacy_audit(spark, odd_dir):
    assert not exports.privacy_audit(spark, odd_dir).isEmpty()
    sanitized_df = exports.publish_sanitized_roles(spark, odd_dir).withColumnRenamed(
        "job_id", "id"
    )
    assert privacy.audit_public_fields(
        sanitized_df, Tables(spark, odd_dir)["applications"]
    ).isEmpty()


def test_kpi_and_summary_response_rates_differ_by_design(spark, tmp_path):
    counts = {
        "applied": 496,
        "discarded": 6,
        "evaluated": 11,
        "interview": 5,
        "rejected": 117,
        "responded": 6,
    }
    counts |= {"skip": 122, "stray": 2, "unknown": 151}
    statuses = list(
        enumerate(status for status, count in counts.items() for _ in range(count))
    )
    data_dir = write_tables(
        tmp_path,
        jobs=[{"id": n, "normalized_status": status} for n, status in statuses],
        applications=[
            {"id": n, "job_id": n, "app_status": status} for n, status in statuses
        ],
    )
    assert tuple(openings.funnel_kpis(spark, data_dir).first())[:3] == (916, 518, 1.8)
    assert to_sorted_tuples(
        applications.funnel_summary(spark, data_dir).select("any_response_pct")
    ) == [(19.4,)]


def test_null_groups_are_included_only_with_keep_missing(spark, tmp_path):
    tables = Tables(
        spark,
        write_tables(tmp_path, jobs=[{"id": 1}], applications=[{"id": 1, "job_id": 1}]),
    )
    joined_df = reports.join_jobs(tables["applications"], tables["jobs"])
    expected = {
        reports.month_week_volume: (None, None, 1),
        reports.outreach_status_counts: ("", 1),
        reports.top_locations: (1, "", 1),
    }
    for report, row in expected.items():
        assert report(joined_df).isEmpty()
        assert to_sorted_tuples(report(joined_df, keep_missing=True)) == [row]
