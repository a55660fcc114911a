"""Tests for reading workbooks, Markdown lines and folders of raw source files."""

import json
from datetime import date
from io import BytesIO
from zipfile import is_zipfile

import pytest

from hirefunnel.plans import ingest
from hirefunnel.schemas import SHEET_COLUMNS
from hirefunnel.sources import folders, sheets, tracker, workbooks, xlsx
from hirefunnel.storage.tables import Tables
from tests import odd_tables
from tests.support import (
    UPLOAD_TIME,
    assert_same_rows,
    configured,
    markdown,
    sheet,
    table,
    to_sorted_tuples,
    write_tables,
)
from tests.workbook_files import build_text_rows_xml, build_workbook


def test_all_workbook_cell_types_are_read_as_strings():
    shared_strings_xml = "<si><t>plain</t></si><si><r><t>Ac</t></r><r><t>me </t></r><rPh><t>hint</t></rPh></si>"
    row_xml = """<row r="7">
        <c r="A7" s="1"><v>46086.75</v></c> <c r="B7" t="s"><v>1</v></c>
        <c r="C7" t="str"><f>T("x")</f><v>saved</v></c> <c r="E7" t="b"><v>0</v></c>
        <c r="F7" s="3"><v>3.0</v></c> <c><v>1E-7</v></c> <c r="H7"><v>0.10000000000000001</v></c>
        <c r="I7" s="2"><v>59</v></c> <c r="J7"><f>NOW()</f></c> <c r="K7" t="s"><v>0</v></c>
        <c r="AA7"><v>1</v></c>
    </row>"""
    expected = [
        "2026-03-05 18:00:00",
        "Acme ",
        "saved",
        None,
        "False",
        "3",
        "0.0000001",
        "0.1",
        "1900-02-28 00:00:00",
    ]
    assert xlsx.Workbook(build_workbook(row_xml, shared_strings_xml)).rows(10) == {
        7: [*expected, None]
    }


def test_dates_use_workbook_date_system():
    row_xml = (
        '<row><c s="1"><v>44624</v></c><c s="1"><v>1e12</v></c><c><v>1200</v></c></row>'
    )
    assert xlsx.Workbook(build_workbook(row_xml, from_1904=True)).rows(3) == {
        1: ["2026-03-05 00:00:00", "1000000000000", "1200"]
    }


def test_workbook_ingestion_matches_sheet_row_ingestion(spark, tmp_path):
    rows = odd_tables.generate_tables(seed=2)["sheet_rows"]
    files = [
        {
            "file_id": file_id,
            "uploaded_at": UPLOAD_TIME,
            "file_bytes": build_workbook(
                build_text_rows_xml(
                    *[
                        [row.get(column) for column in SHEET_COLUMNS]
                        for row in rows
                        if row["file_id"] == file_id
                    ]
                )
            ),
        }
        for file_id in {row["file_id"] for row in rows}
    ]
    data_dir = write_tables(tmp_path, sheet_rows=rows, workbooks=files)
    assert_same_rows(
        ingest.ingest_workbooks(spark, data_dir),
        ingest.ingest_sheet_rows(spark, data_dir),
    )


def test_corrupt_workbooks_yield_no_rows_and_are_reported(spark, tmp_path):
    rows_xml = build_text_rows_xml(["Date", "Company"], [None, "Acme"])
    valid_workbook = build_workbook(rows_xml)
    # The last three are deliberately corrupt: empty, truncated, and malformed after the first rows.
    contents = [
        valid_workbook,
        valid_workbook,
        b"",
        valid_workbook[:200],
        build_workbook(rows_xml + "<row><c>"),
    ]
    files = [
        {"file_id": n, "uploaded_at": UPLOAD_TIME, "file_bytes": content}
        for n, content in enumerate(contents)
    ]
    result_df = ingest.ingest_workbooks(
        spark, write_tables(tmp_path, workbooks=files), str(tmp_path / "out")
    )
    assert to_sorted_tuples(result_df.select("file_id", "line_no", "company")) == [
        (0, 2, "Acme"),
        (1, 2, "Acme"),
    ]
    assert to_sorted_tuples(
        Tables(spark, tmp_path / "out")["unreadable_workbooks"].select("file_id")
    ) == [(2,), (3,), (4,)]


def test_every_sample_workbook_is_parsed_or_reported_unreadable(spark, sample_dir):
    files_df = Tables(spark, sample_dir)["workbooks"]
    decoded_df = workbooks.decode(files_df)
    parsed_df = sheets.parse(decoded_df).select("file_id").distinct()
    unreadable_df = workbooks.get_unreadable_files(decoded_df).select("file_id")
    assert to_sorted_tuples(parsed_df.union(unreadable_df)) == to_sorted_tuples(
        files_df.select("file_id")
    )
    non_zip_ids = [
        (file.file_id,)
        for file in files_df.collect()
        if not is_zipfile(BytesIO(file.file_bytes))
    ]
    assert (
        to_sorted_tuples(unreadable_df) == sorted(non_zip_ids)
        and len(non_zip_ids) <= files_df.count() / 10
    )


def test_tracker_line_is_parsed_into_typed_row(spark):
    lines = markdown(
        "| # | Date | Company | Role | Score | Status | PDF | Report | Notes |",
        "|---|---|---|---|---|---|---|---|---|",
        "| 1 | 2026-03-05 | Acme | Data  Analyst | 4.5/5 | Entrevista | ✅ | [1](r/1.md) | resume v2 || Remote | lost",
    )
    assert to_sorted_tuples(
        tracker.parse(table(spark, "tracker_lines", lines)).drop("file_id", "date_text")
    ) == [
        (
            3,
            date(2026, 3, 5),
            "Acme",
            "Data Analyst",
            "Remote",
            4.5,
            "Entrevista",
            "interview",
            1,
            "r/1.md",
        )
        + ("resume v2 | | Remote",)
    ]


def test_quarantine_preserves_raw_content_of_dropped_lines(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        sheet_rows=sheet(
            {"company": "Acme"}, {"role": " "}, {"raw_status": "Applied "}
        ),
        tracker_lines=markdown("| 1 | a |", "|x|||||||||", " |1|||||||||"),
        checklist_lines=markdown("- [x] a | b | c", "- [ ] a | b | c"),
    )
    ingest.quarantine_source_lines(spark, data_dir, str(tmp_path / "out"))
    rows = to_sorted_tuples(
        Tables(spark, tmp_path / "out")["quarantine"].select(
            "source", "line_no", "reason", "raw_content"
        )
    )
    assert [
        (reason, json.loads(raw) if source == "excel" else raw)
        for source, _, reason, raw in rows
    ] == [
        ("header", {"company": "Company", "role": "Role"}),
        ("blank", {"role": " "}),
        ("no_identity", {"raw_status": "Applied "}),
        ("not_item", "- [x] a | b | c"),
        ("too_few_fields", "| 1 | a |"),
        ("bad_number", "|x|||||||||"),
        ("not_item", " |1|||||||||"),
    ]


def test_markdown_folder_preserves_file_and_line_order_across_splits(spark, tmp_path):
    long_file_lines = [
        f"- [ ] https://x.example/{n} | Café {n} | 分析" if n % 7 else ""
        for n in range(1, 600)
    ]
    (tmp_path / "b.md").write_bytes("\r\n".join(long_file_lines).encode())
    (tmp_path / "a file+1%.MD").write_bytes("\ufeff- [ ] u | c | r\n\nlast".encode())
    (tmp_path / "notes.txt").write_text("- [ ] not | a | source")
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = folders.SourceFiles(spark, "checklist_lines", str(tmp_path)).rows()
    expected = markdown("- [ ] u | c | r", "", "last") + markdown(
        *long_file_lines, file_id=2
    )
    assert_same_rows(
        lines_df.drop("uploaded_at"),
        table(spark, "checklist_lines", expected).drop("uploaded_at"),
    )
    items = to_sorted_tuples(ingest.ingest_checklist(spark, str(tmp_path)))
    assert items[:2] == [
        (1, 1, "u", "c", "r"),
        (2, 1, "https://x.example/1", "Café 1", "分析"),
    ]


def test_workbook_file_ids_are_assigned_in_path_order(spark, tmp_path):
    for name in ("b", "a"):
        (tmp_path / f"{name}.xlsx").write_bytes(
            build_workbook(build_text_rows_xml(["Date", "Company"], [None, name]))
        )
    result_df = ingest.ingest_workbooks(spark, str(tmp_path))
    assert to_sorted_tuples(result_df.select("file_id", "company")) == [
        (1, "a"),
        (2, "b"),
    ]
    with pytest.raises(FileNotFoundError, match="tracker_lines"):
        ingest.split_tracker_lines(spark, str(tmp_path))


def test_every_file_in_folder_is_ingested_or_reported(spark, tmp_path, caplog):
    (tmp_path / "in").mkdir()
    workbook = build_workbook(build_text_rows_xml(["Date", "Company"], [None, "Acme"]))
    for name, content in {
        "B.XLSX": workbook,
        "_c.xlsx": workbook,
        "d.xls": workbook,
        "e.xlsx": b"",
    }.items():
        (tmp_path / "in" / name).write_bytes(content)
    result_df = ingest.ingest_workbooks(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    output_tables = Tables(spark, tmp_path / "out")

    assert to_sorted_tuples(result_df.select("file_id", "company")) == [(1, "Acme")]
    assert to_sorted_tuples(
        output_tables["unreadable_workbooks"].select("file_id")
    ) == [(2,)]
    assert to_sorted_tuples(
        output_tables["source_files"].selectExpr(
            "substring_index(path, '/', -1)", "file_id", "problem"
        )
    ) == [
        ("B.XLSX", 1, None),
        ("_c.xlsx", None, "hidden name"),
        ("d.xls", None, "other extension"),
        ("e.xlsx", 2, "empty"),
    ]
    assert "_c.xlsx: hidden name" in caplog.text


def test_folder_with_only_empty_workbooks_yields_no_rows(spark, tmp_path):
    (tmp_path / "a.xlsx").touch()
    assert ingest.ingest_workbooks(spark, str(tmp_path)).isEmpty()


def test_explicit_file_path_is_read_or_raises_instead_of_being_skipped(spark, tmp_path):
    for name in ("list.txt", "_list.md"):
        (tmp_path / name).write_text("- [ ] u | c | r")
    assert to_sorted_tuples(
        ingest.ingest_checklist(spark, str(tmp_path / "list.txt"))
    ) == [(1, 1, "u", "c", "r")]
    with pytest.raises(ValueError, match="cannot read"):
        ingest.ingest_checklist(spark, str(tmp_path / "_list.md"))


def test_file_ids_stay_ordered_and_are_rarely_reassigned_as_files_are_added(
    spark, tmp_path
):
    ids, renumber_count = {}, 0
    for name in ["z", "a", *[f"m{99 - number}" for number in range(30)], "zz"]:
        (tmp_path / f"{name}.md").write_text("text")
        previous_ids, ids = (
            ids,
            folders.SourceFiles(spark, "tracker_lines", str(tmp_path), ids).ids,
        )
        renumber_count += not previous_ids.items() <= ids.items()
        assert [ids[path] for path in sorted(ids)] == sorted(set(ids.values()))
    assert renumber_count == 1
