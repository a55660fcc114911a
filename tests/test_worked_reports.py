"""Test reports against hand-calculated results for a small edge-case dataset."""

from datetime import date

import pytest

from tests.support import (
    JOBS,
    markdown,
    parse_utc_timestamp,
    sheet,
    to_sorted_tuples,
    write_tables,
)

REPORT_TIME = parse_utc_timestamp("2026-03-20")


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    status_changes = [
        (1, 1, "applied", "2026-03-01"),
        (1, 1, "applied", "2026-03-01"),
        (2, 1, "interview", "2026-03-08"),
        (3, 2, "applied", "2026-02-28T23:59:59"),
        (4, 2, "rejected", "2026-03-08"),
        (5, 3, "rejected", "2026-03-01"),
        (6, 3, "applied", "2026-03-17T23:59:59"),
        (7, 4, "applied", "2026-03-02"),
        (8, 4, None, "2026-03-03"),
        (9, 4, "skip", "2026-03-19"),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        jobs=rows(
            "id external_key company location source normalized_status in_pipeline date_found",
            (
                1,
                "acme::analyst::seattle",
                "Acme",
                " Cambridge ",
                "excel",
                "interview",
                1,
                date(2026, 3, 31),
            ),
            (
                2,
                "acme::analyst::seattle",
                "acme",
                "Boston",
                "excel",
                "applied",
                0,
                date(2026, 1, 1),
            ),
            (3, "dune::chef", "", "x" * 81, "hand", None, 1, None),
            (4, "gone::role", "acme", "", "hand", "applied", None, date(2026, 3, 1)),
        ),
        applications=rows(
            "id job_id app_status date_applied",
            (1, 1, "interview", date(2026, 3, 1)),
            (2, 2, "applied", date(2026, 3, 31)),
            (3, 2, "rejected", None),
            (4, 2, "Offer", None),
            (5, 99, "offer", date(2026, 3, 1)),
        ),
        skills=rows(
            "id job_id skill category",
            (1, 1, "C++", "language"),
            (2, 1, " c++ ", "code"),
            (3, 2, "c++", None),
            (4, 3, "C#", None),
            (5, 3, " ", "blank"),
            (6, 99, "c++", "language"),
        ),
        status_changes=rows(
            "change_id job_id new_status changed_at",
            *[
                (*change[:3], parse_utc_timestamp(change[3]))
                for change in status_changes
            ]
        ),
        sheet_rows=sheet(
            {
                "company": "Acme",
                "role": "Analyst",
                "location": "Seattle",
                "raw_status": "Waiting",
            },
            {
                "company": "ACME",
                "role": "Analyst",
                "location": "Seattle",
                "raw_status": "Offer",
                "date_found": "soon",
            },
            {"company": "Dune", "role": "Chef"},
        ),
        tracker_lines=markdown(
            "| 1 | | Acme | Analyst | 4/5 | - | | |",
            "| 2 | | Acme | Analyst | 4/5 | | | |",
        ),
        checklist_lines=markdown("- [ ] link | Ember | Pilot"),
    )
    return lambda name, **options: to_sorted_tuples(
        JOBS[name](spark, data_dir, **options)
    )


def test_funnel_rollup(report):
    total_metrics = (4, 3, 1, 33.3)
    march_metrics = (2, 2, 1, 50.0)
    undated_metrics = (2, 1, 0, 0.0)
    assert report("funnel_rollup") == [
        (0, "2026-03", "Boston", "excel", *march_metrics),
        (0, "undated", "Boston", "excel", *undated_metrics),
        (1, "2026-03", "Boston", "ALL", *march_metrics),
        (1, "undated", "Boston", "ALL", *undated_metrics),
        (2, "2026-03", "ALL", "excel", *march_metrics),
        (2, "undated", "ALL", "excel", *undated_metrics),
        (3, "2026-03", "ALL", "ALL", *march_metrics),
        (3, "undated", "ALL", "ALL", *undated_metrics),
        (4, "ALL", "Boston", "excel", *total_metrics),
        (5, "ALL", "Boston", "ALL", *total_metrics),
        (6, "ALL", "ALL", "excel", *total_metrics),
        (7, "ALL", "ALL", "ALL", *total_metrics),
    ]


def test_skill_demand_counts_distinct_jobs_and_breaks_category_ties_alphabetically(
    report,
):
    assert report("skill_demand") == [("c#", None, 1, 1, 0), ("c++", "code", 2, 1, 1)]


def test_daily_backlog_assigns_midnight_status_change_to_new_day(report):
    march_17_18_counts = [("applied", 2), ("interview", 1), ("rejected", 1)]
    assert report(
        "daily_status_backlog", as_of=REPORT_TIME, first_day=date(2026, 3, 16)
    ) == [
        *[
            (date(2026, 3, 16), *status_count)
            for status_count in [("applied", 1), ("interview", 1), ("rejected", 2)]
        ],
        *[
            (date(2026, 3, day), *status_count)
            for day in (17, 18)
            for status_count in march_17_18_counts
        ],
        *[
            (date(2026, 3, 19), status, 1)
            for status in ("applied", "interview", "rejected", "skip")
        ],
    ]


def test_cohort_response_seven_day_boundary_is_inclusive_to_the_second(report):
    assert report("cohort_response") == [
        ("2026-02", 1, 1, 0, 1, 1),
        ("2026-03", 3, 1, 1, 1, 1),
    ]


def test_answer_time_curve_right_censors_recent_application(report):
    expected = [
        (2, 4, 0, 0.0),
        (7, 3, 2, pytest.approx(2 / 3)),
        (18, 1, 0, pytest.approx(2 / 3)),
    ]
    assert report("answer_time_curve", as_of=REPORT_TIME) == expected


def test_status_disagreements(report):
    assert report("status_disagreements") == [
        (2, 2, "applied", "applied", "rejected"),
        (3, 2, "rejected", "applied", "rejected"),
        (4, 2, "offer", "applied", "rejected"),
    ]


def test_field_lineage_tracks_raw_and_normalized_status_separately(report):
    assert report("field_lineage") == [
        ("acme::analyst::seattle", "date_text", "excel", 1, 3),
        ("acme::analyst::seattle", "location", "excel", 1, 2),
        ("acme::analyst::seattle", "normalized_status", "excel", 1, 3),
        ("acme::analyst::seattle", "raw_status", "tracker", 1, 1),
        ("acme::analyst::seattle", "score", "tracker", 1, 2),
        ("ember::pilot::link", "jd_url", "pipeline", 1, 1),
    ]


def test_chart_series_groups_by_exact_text_and_breaks_ties_by_oldest_job(report):
    assert report("export_chart_series") == [
        ("company", 1, "acme", 2),
        ("company", 2, "Acme", 1),
        ("company", 3, "", 1),
        ("location", 1, " Cambridge ", 1),
        ("location", 2, "Boston", 1),
        ("month", 1, "2026-01", 1),
        ("month", 2, "2026-03", 2),
        ("status", 1, "interview", 1),
        ("status", 2, "applied", 2),
    ]
