"""End-to-end CLI tests for the daily run, from raw input files to published reports."""

import json
from datetime import date
from pathlib import Path

import pytest

from hirefunnel import cli
from hirefunnel.plans import applications, ingest
from tests.support import to_sorted_tuples, write_tables

# All companies and contacts are synthetic.
SHEET_CSV = """\
date,company,role,location,oa,interview,status,contact,outreach,url
2026-03-02,Acme,Data Analyst,Seattle,,,Waiting,Contact A,Sent,https://x.example/1
2026-03-03,ACME,Data Analyst,Chicago,done,,Rejected,,,
2026-03-18,Borealis,ML Engineer,Remote,,,waiting,,,
,,,,,,,,,
2026-03-10,Cobalt,Data Scientist,,,,rechazado,Contact B,Replied,
"""
TRACKER_MARKDOWN = """\
| # | Date | Company | Role | Score | Status | PDF | Report | Notes |
|---|---|---|---|---|---|---|---|---|
| 1 | 2026-03-05 | Acme | Data Analyst | 4.5/5 | Entrevista | ✅ | [1](reports/1.md) | resume v2 | Remote |
| 2 | 2026-03-20 | Dune | Product Analyst | 3.5/5 | Evaluated | - | - | San Jose |
"""
CHECKLIST_MARKDOWN = """\
- [ ] https://x.example/2 | Dune | Product Analyst
- [ ] https://x.example/3 | Ember | Senior Data Scientist
- [x] https://x.example/4 | Fjord | Data Analyst
"""
PROFILE_YAML = """\
narrative:
  headline: Analyst who likes forecasts
target_roles:
  primary: [Data Analyst, Product Analyst]
"""
EXPECTED_SUMMARY = """\
# Daily Job Search Summary

_Last refreshed: 2026-04-01T00:00:00+00:00_

## Positioning

- Headline: Analyst who likes forecasts
- Primary targets: Data Analyst, Product Analyst
- Secondary targets: Not set

## Snapshot

- Tracked roles: 5
- Active roles: 3
- Response rate: 33.3%
- LinkedIn outreach sent: 1
- Pending pipeline items: 2
- Recommended pipeline items: 1
- Average evaluated score: 4.0

## Status Breakdown

- applied: 1
- evaluated: 1
- interview: 1
- rejected: 1

## Recent Activity

- 2026-03-20: Dune | Product Analyst | evaluated
- 2026-03-18: Borealis | ML Engineer | applied
- 2026-03-10: Cobalt | Data Scientist | rejected
- 2026-03-02: Acme | Data Analyst | interview

## Recommended Opportunity Queue

- Dune | Product Analyst | https://x.example/2

## Needs Attention

- Borealis | ML Engineer | 14 days with no response
"""


def test_show_prints_top_rows_and_save_writes_all_rows(spark, tmp_path, capsys):
    application_rows = [
        {"id": n, "app_status": status}
        for n, status in enumerate(["applied", "rejected", "rejected"])
    ]
    command = [
        "status_share",
        f"--data-dir={write_tables(tmp_path, applications=application_rows)}",
    ]
    cli.main([*command, "--show=1"])
    assert "rejected" in capsys.readouterr().out
    cli.main([*command, f"--save={tmp_path / 'saved'}"])
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "saved"))) == [
        ("applied", 1, 33.3),
        ("rejected", 2, 66.7),
    ]


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.jobs())
