"""Random test tables sampled from small pools of edge-case values, so that key collisions and edge cases are common.

All names, addresses and phone numbers are synthetic.
"""

from datetime import date, timedelta
from random import Random

from tests.support import markdown, parse_utc_timestamp, sheet

NOTE_WITH_PII = "Remote; spoke with Pat Example about the team, write to pat@example.com or call (555) 010-0199 soon"
LONG_TITLE = "Data Analyst for pricing and growth in the new retail markets team"

MISSING_VALUES = [None, "", " ", "\xa0\t"]
COMPANIES = ["Acme"] * 6 + [
    "ACME\xa0",
    " acme",
    "Acme, Inc.",
    'Bo "B" Co',
    "Café",
    "数据",
]
COMPANIES += ["Data Analyst", "a\r\nb", "#1", ""]
ROLES = [
    "Data Analyst",
    "data  analyst",
    "Data Analyst I",
    "Data Analyst II",
    "Data Analyst III",
    "Analyst, Data",
    "Data",
    "Senior Data Scientist",
    "Senior Associate Data Analyst",
    "Senior Associate Data Analyst, Pricing",
    "ML Engineer\n(Pat Example)",
    "Data\u200bAnalyst",
    LONG_TITLE,
    f"{LONG_TITLE} (north east)",
    "Remote",
    "Acme",
    "数据分析",
    "",
]
LOCATIONS = [
    *MISSING_VALUES,
    "Remote",
    "REMOTE (US)",
    "Seattle",
    "\u3000Cupertino ",
    "Milwaukee",
    "Boston",
    "Cambridge",
    "北京",
]
LOCATIONS += ["Data Analyst II", "Acme", NOTE_WITH_PII, "😀" * 80]
LINKS = [
    *MISSING_VALUES,
    "-",
    "n/a",
    "HTTP://X.EXAMPLE/1",
    *[f"https://x.example/{number}" for number in range(12)],
]
DATE_CELLS = [
    *MISSING_VALUES,
    "2026-03-05",
    "2026-03-06 00:00:00",
    "2026-03-07T09:30",
    "2026-03-055",
    "3/5/2026 00:00:00",
]
DATE_CELLS += ["2026-02-30", "0000-01-01", "0001-01-01", "1582-10-10", "9999-12-31"]
DATE_CELLS += ["2026-3-5", "2026", "soon", "２０２６-03-05"]
STATUS_CELLS = [
    *MISSING_VALUES,
    "Waiting",
    "APPLIED",
    "No  Aplicar",
    "Rechazado",
    "Oferta",
    "-",
    "Unknown",
    "Applied ✅",
]
STATUSES = (
    ["applied"] * 4
    + ["rejected"] * 2
    + ["waiting", "evaluated", "responded", "interview", "offer", "skip"]
)
STATUSES += ["discarded", "unknown", "Applied", "", None]
CONTACTS = [*MISSING_VALUES, "Pat Example", " pat example ", "Acme", "Sam Sample"]
OUTREACH_STATUSES = [None, "", "sent", "replied", "SENT ", "accepted"]
SCORES = [None, None, 4.5, 3.0, 2.675, 8.0, 0.0, -0.5, float("nan"), float("inf")]
NOTES = [
    "",
    " ",
    "resume v2, Seattle",
    "San Jose",
    "san ",
    "Artisan team",
    "Oakland, California",
    "REMOTE",
    NOTE_WITH_PII,
]
DATES = [
    None,
    date(2024, 12, 30),
    date(2026, 1, 1),
    date(2026, 1, 5),
    date(2026, 7, 18),
    date(2026, 9, 20),
]
DATES += [date(2026, 8, day) for day in (17, 18, 19, 31)]
UPLOAD_TIMES = [
    parse_utc_timestamp(text)
    for text in (
        "2026-08-01T00:00",
        "2026-02-01T12:00",
        "2026-08-20T08:00",
        "2026-07-31T23:59:59",
    )
]
EDIT_TIMES = [
    "2024-12-20T10:00",
    "2025-01-01T00:00",
    "2026-03-01T01:00",
    "2026-03-15T01:00",
]
EDIT_TIMES += [
    "2026-03-15T23:59:59.999999",
    "2026-03-16T00:00",
    "2026-08-18T02:00",
    "2026-08-18T02:00:01",
]
EDIT_TIMES += ["2026-08-31T23:00", "2026-09-01T01:00"]
NEW_LINKS = [f"https://new.example/{number}" for number in range(6)]
STORED_KEYS = [
    "",
    "acme::data-analyst",
    "acme::data-analyst::remote",
    "acme::data::seattle",
    *"abcdefghijklmnopqrst",
]
SKILLS = ["SQL", " sql\xa0", "C++", "c#", "Deep  learning", "", " "]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def sample_fields(**pools: list) -> dict:
        return {name: choice(pool) for name, pool in pools.items()}

    def make_sheet_row() -> dict:
        if rng.random() < 0.08:
            return sample_fields(
                company=MISSING_VALUES,
                role=MISSING_VALUES,
                jd_url=[None, "\t", "https://x.example/1"],
            )
        return sample_fields(
            date_found=DATE_CELLS,
            company=[*COMPANIES, None],
            role=[*ROLES, None],
            location=LOCATIONS,
            oa_status=[*MISSING_VALUES, "done"],
            interview_status=[*MISSING_VALUES, "phone\x1cscreen"],
            raw_status=STATUS_CELLS,
            linkedin_contact=CONTACTS,
            linkedin_status=OUTREACH_STATUSES,
            jd_url=LINKS,
        )

    def make_tracker_line() -> str:
        cells = sample_fields(
            number=["1", " 2 ", "+3", "-4", "\xa007", "5", "6", "#", "1.5", "٣", ""],
            date=DATE_CELLS,
            company=COMPANIES,
            role=[*ROLES, "Data | Analyst"],
            score=["4.2/5", "8/10", "N/A", "-/5", "4,5", "-3", "3.", ""],
            status=STATUS_CELLS,
            pdf=["✅", "❌", "", "yes ✅"],
            report=["[1](reports/1.md)", "-", "[a]() [b]( b.md )", "[c]( )", ""],
        )
        body = "|".join(
            [cell or "" for cell in cells.values()]
            + rng.choices(NOTES, k=rng.randrange(4))
        )
        malformed_lines = [
            f"|{body}",
            f" |{body}|",
            f"|{body}| lost",
            "| 1 | short |",
            "# Title",
            "",
            "\xa0",
        ]
        return choice([f"|{body}|"] * 8 + malformed_lines)

    def make_checklist_line() -> str:
        fields = [
            choice(LINKS + NEW_LINKS) or "",
            choice(COMPANIES),
            choice(ROLES),
            "x",
        ]
        checkbox = choice(
            ["- [ ] "] * 6
            + ["\t\u3000- [ ] ", "- [x] ", "* [ ] ", "- [\xa0] ", "- [ ]"]
        )
        return choice(
            [checkbox + " | ".join(fields[: choice([2, 3, 3, 3, 4])])] * 10
            + ["", " ", "- [ ] ||", "- [ ] "]
        )

    def make_upload_rows(build_file, make_line, num_lines: int) -> list[dict]:
        uploads = zip((-5, 2, 3, 2**62), UPLOAD_TIMES)
        return [
            row
            for file_id, uploaded_at in uploads
            for row in build_file(
                *[make_line() for _ in range(num_lines)],
                file_id=file_id,
                uploaded_at=uploaded_at,
            )
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 3)

    job_ids = rng.sample(range(1, 200), 120)
    referenced_job_ids = job_ids[:1] * 40 + job_ids[1:80] + [900, 901]
    flags = [0, 1, 1, None]
    job_pools = {
        "external_key": STORED_KEYS,
        "date_found": DATES,
        "company": COMPANIES,
        "role": ROLES,
        "location": LOCATIONS,
        "remote": flags,
        "jd_url": [*LINKS, *[None] * 20],
        "source": ["career.xlsx", "Referral", "ALL", ""],
        "score": SCORES,
        "in_pipeline": flags,
        "normalized_status": STATUSES,
        "updated_at": UPLOAD_TIMES,
    }
    application_pools = {
        "date_applied": DATES,
        "app_status": STATUSES,
        "linkedin_contact": CONTACTS,
        "linkedin_status": OUTREACH_STATUSES,
    }
    skill_pools = {"skill": SKILLS, "category": [None, "", "tool", "Tool"]}
    entry_pools = {
        "company": [*COMPANIES, None],
        "role": ROLES[:7],
        "location": LOCATIONS[:7],
        "source": ["Fair"] * 5 + MISSING_VALUES,
    }

    def make_status_change(change_id: int) -> dict:
        event_time = parse_utc_timestamp(choice(EDIT_TIMES))
        delay = timedelta(hours=choice([0, 1, 30, 1000]))
        fields = sample_fields(
            job_id=referenced_job_ids,
            new_status=STATUSES,
            changed_at=[event_time] * 12 + [None],
        )
        return {"change_id": change_id, "received_at": event_time + delay, **fields}

    return {
        "sheet_rows": make_upload_rows(sheet, make_sheet_row, 50),
        "tracker_lines": make_upload_rows(markdown, make_tracker_line, 50),
        "checklist_lines": make_upload_rows(markdown, make_checklist_line, 40),
        "jobs": [{"id": job_id, **sample_fields(**job_pools)} for job_id in job_ids],
        "applications": [
            {
                "id": 1000 - n,
                **sample_fields(job_id=referenced_job_ids, **application_pools),
            }
            for n in range(300)
        ],
        "skills": [
            {"id": n, **sample_fields(job_id=referenced_job_ids, **skill_pools)}
            for n in range(100)
        ],
        "status_changes": add_duplicates([make_status_change(n) for n in range(400)]),
        "new_applications": add_duplicates(
            [
                {
                    "entry_id": n,
                    **sample_fields(
                        entered_at=UPLOAD_TIMES, **entry_pools, **application_pools
                    ),
                }
                for n in range(90)
            ]
        ),
        "search_profiles": [
            {
                "profile_id": 7,
                "headline": None,
                "primary_roles": ["Analyst", None, 'A "B"'],
                "secondary_roles": None,
            },
            {
                "profile_id": 2,
                "headline": "Older",
                "primary_roles": [],
                "secondary_roles": ["Other"],
            },
        ],
    }
