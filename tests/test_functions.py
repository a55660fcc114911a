"""Tests for column expressions, using hand-computed expected values."""

import sys
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array

from hirefunnel.functions import cells, dates, funnel, keys, locations, privacy, text
from hirefunnel.functions.screening import DEFAULT_SCREENING_RULES, ScreeningRules

# The email addresses and phone numbers are synthetic test data.
TEXT_CASES = {
    "clean_text": (
        text.clean_text,
        {
            None: None,
            " ": None,
            " a\t\tb ": "a b",
            "a  b": "a b",
            "a\xa0\u3000b": "a b",
            "a\u200bb": "a\u200bb",
        },
    ),
    "strip_space": (text.strip_space, {"\xa0a  b\n": "a  b", " ": ""}),
    "slugify": (
        text.slugify,
        {None: "", "Acme & Sons, Inc.": "acme-sons-inc", "Café": "caf", "数据分析": ""},
    ),
    "slug_words": (text.slug_words, {"": [], "data-analyst-data": ["analyst", "data"]}),
    "normalize_status": (
        cells.normalize_status,
        {
            None: "unknown",
            "-": "unknown",
            "Waiting": "applied",
            "Aplicado": "applied",
            "respondido": "responded",
            "ENTREVISTA": "interview",
            "Oferta": "offer",
            "Rechazado": "rejected",
            "Descartado": "discarded",
            "No Aplicar": "skip",
            "Applied ✅": "applied ✅",
        },
    ),
    "parse_score": (
        cells.parse_score,
        {
            None: None,
            "4.2/5": 4.2,
            "8/10": 8.0,
            "N/A": None,
            "-/5": 5.0,
            "-3": 3.0,
            "4,5": 4.0,
        },
    ),
    "link_target": (
        cells.link_target,
        {"[12](reports/12.md)": "reports/12.md", "-": None, "[a]() [b](b)": "b"},
    ),
    "checkmark_flag": (cells.checkmark_flag, {None: 0, "❌": 0, "done ✅": 1}),
    "date_text": (
        dates.date_text,
        {
            "2026-03-05 00:00:00": "2026-03-05",
            "2026-03-05T10:00": "2026-03-05",
            "3/5/2026 00:00:00": "3/5/2026",
        },
    ),
    "iso_date": (
        dates.iso_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "2026-02-30": None,
            "2026-3-5": None,
            "2026": None,
            "0000-01-01": None,
        },
    ),
    "names_a_place": (
        locations.names_a_place,
        {
            "Remote (US)": True,
            "Artisan team": True,
            "Boston": False,
            "Oakland, California": False,
        },
    ),
    "places_in_notes": (
        locations.places_in_notes,
        {
            "resume v2, Seattle | San Jose | Remote": ["San Jose", "Remote"],
            "san | x": [],
            None: None,
        },
    ),
    "remote_flag": (locations.remote_flag, {None: 0, "Seattle": 0, "US REMOTE": 1}),
    "region": (
        locations.region,
        {
            " Cupertino": "Silicon Valley",
            "cupertino": "cupertino",
            "US remote": "Remote",
            None: "Unknown",
        },
    ),
    "has_email": (
        privacy.has_email,
        {"write to pat.e+x@mail.example.com": True, "pat@home": False, "@a.bc": False},
    ),
    "has_phone": (
        privacy.has_phone,
        {"(555) 010-0199": True, "555.010.0199": True, "5550100199": False},
    ),
    "public_location": (
        privacy.public_location,
        {"": None, "😀" * 80: "😀" * 80, "x" * 81: None},
    ),
}


def evaluate(spark, function, schema: str, inputs: list[tuple]) -> list:
    df = spark.createDataFrame(inputs, schema).coalesce(1)
    return [value for (value,) in df.select(function(*df.columns)).collect()]


@pytest.mark.parametrize("name", TEXT_CASES)
def test_text_function(spark, name):
    function, cases = TEXT_CASES[name]
    assert evaluate(
        spark, function, "value string", [(value,) for value in cases]
    ) == list(cases.values())


def test_whitespace_matches_python_isspace(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode // 16)
        if not 0xD800 <= code <= 0xDFFF
    ]
    df = spark.createDataFrame(
        [(character,) for character in characters], "value string"
    )
    expected = {character for character in characters if character.isspace()}
    assert {
        row.value for row in df.where(text.clean_text("value").isNull()).collect()
    } == expected
    assert {row.value for row in df.where(text.is_blank("value")).collect()} == expected


def test_exact_key_drops_empty_parts_and_match_prefix_keeps_them(spark):
    slugs = [
        ("acme", "analyst", "seattle"),
        ("", "analyst", "remote"),
        ("acme", "", ""),
        ("", "", ""),
    ]
    schema = "company string, role string, place string"
    assert evaluate(spark, keys.exact_key, schema, slugs) == [
        "acme::analyst::seattle",
        "analyst::remote",
        "acme",
        "",
    ]
    prefixes = evaluate(
        spark, lambda company, role, _: keys.match_prefix(company, role), schema, slugs
    )
    assert prefixes == ["acme::analyst", "::analyst", "acme::", "::"]


def test_calendar_buckets_match_standard_library(spark):
    days = [date(2019, 12, 20) + timedelta(days=offset) for offset in range(3000)]

    def build_buckets(day):
        return array(
            dates.month_label(day), dates.week_number(day), dates.week_label(day)
        )

    mondays = [day - timedelta(days=day.weekday()) for day in days]
    expected = [
        [f"{day:%Y-%m}", f"{day:%W}", f"{m}/{m + timedelta(days=6)}"]
        for day, m in zip(days, mondays)
    ]
    assert (
        evaluate(spark, build_buckets, "day date", [(day,) for day in days]) == expected
    )


def test_report_time_is_converted_to_utc(spark):
    report_time = datetime(
        2026, 8, 31, 19, 0, 0, 500, tzinfo=timezone(timedelta(hours=-7))
    )
    assert dates.iso_timestamp(report_time) == "2026-09-01T02:00:00+00:00"
    assert evaluate(
        spark,
        lambda day: dates.age_days(day, report_time),
        "day date",
        [(date(2026, 8, 18),)],
    ) == [14]


def test_percent_rounds_half_up_and_handles_zero_denominator(spark):
    ratios = [(1, 16), (23, 80), (1, 3), (0, 0), (5, 5)]
    assert evaluate(spark, funnel.percent, "part long, whole long", ratios) == [
        6.3,
        28.8,
        33.3,
        0.0,
        100.0,
    ]


@pytest.mark.parametrize(
    ("scores", "mean"),
    [
        ([2.675], 2.68),
        ([1.0, 1.01], 1.01),
        ([float("nan"), float("-inf"), 4.0], 4.0),
        ([None], None),
        ([1e30], 1e30),
    ],
)
def test_rounded_mean_uses_decimal_arithmetic(spark, scores, mean):
    rows = [(score,) for score in scores]
    assert evaluate(
        spark, lambda score: funnel.rounded_mean(score, 2), "score double", rows
    ) == [mean]


def test_screening_returns_first_matching_reason(spark):
    cases = {
        ("Data Analyst", None): "recommended",
        ("Senior Associate Data Analyst", "Austin"): "recommended",
        ("Sr Data Analyst", None): "recommended",
        ("Senior Data Analyst", "London"): "too_senior",
        ("Data Analyst, Leadership Program", None): "too_senior",
        ("Data Analyst", "Milwaukee"): "non_us",
        ("Senior Chef", None): "off_target",
        (None, None): "off_target",
    }
    assert evaluate(
        spark, DEFAULT_SCREENING_RULES.verdict, "role string, place string", list(cases)
    ) == list(cases.values())


def test_screening_accepts_custom_keyword_lists(spark):
    rules = ScreeningRules(target_titles=("c++ developer",), non_us_words=())
    openings = [("C++ Developer", "London"), ("C Developer", None)]
    assert evaluate(spark, rules.verdict, "role string, place string", openings) == [
        "recommended",
        "off_target",
    ]
