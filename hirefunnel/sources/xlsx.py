"""Extract cell text from an XLSX file. Spark has no XLSX reader, so this runs on the executors."""

import io
import posixpath
import re
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# IDs of the number formats that ECMA-376 predefines as dates or times.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}

# Parts of a format code that are not placeholders: quoted text, [colours], escapes and padding.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

# XLSX escape sequences for characters that XML cannot represent, and for the underscore that starts an escape.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


class Workbook:
    """Reader for the first sheet, in tab order, of an in-memory XLSX file."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        workbook_part = self._related_parts("")["officeDocument"]
        workbook = self._xml(workbook_part)
        parts = self._related_parts(workbook_part)
        first_sheet = workbook.find("{*}sheets/{*}sheet")
        self._sheet_part = parts[
            next(value for name, value in first_sheet.items() if name.endswith("}id"))
        ]
        self._from_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        )
        self._strings = [
            _join_text_runs(si)
            for si in self._xml(parts.get("sharedStrings")).iterfind("{*}si")
        ]
        self._date_styles = _date_styles(self._xml(parts.get("styles")))

    def rows(self, num_columns: int) -> dict[int, list[str | None]]:
        """Return the first ``num_columns`` cells of each stored row, keyed by sheet row number."""
        rows, row_no = {}, 0
        for _, element in iterparse(self._archive.open(self._sheet_part)):
            if element.tag.rpartition("}")[2] != "row":
                continue
            row_no = int(element.get("r", row_no + 1))
            column_no = 0
            if not 0 < row_no < 2**31:
                raise ValueError(f"row number {row_no} is out of range")
            cells = rows.setdefault(row_no, [None] * num_columns)
            for cell in element.iterfind("{*}c"):
                column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
                if column_no <= num_columns:
                    cells[column_no - 1] = self._text(cell)
            element.clear()
        return rows

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(map(_join_text_runs, cell.iterfind("{*}is")))
        if not raw_value:
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value.strip() in ("1", "true"))
        if cell_type == "d":
            return raw_value.replace("T", " ")[:19]
        if cell_type != "n":
            return raw_value
        is_date = int(cell.get("s", 0)) in self._date_styles
        return (is_date and self._date(float(raw_value))) or _format_shortest_decimal(
            float(raw_value)
        )

    def _date(self, serial: float) -> str | None:
        # The 1900 date system wrongly treats 1900 as a leap year, so dates before 1 March 1900 are off by one day.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if serial < 60 else 30)
        )
        try:
            return (epoch + timedelta(seconds=round(serial * 86_400))).isoformat(" ")
        except (OverflowError, ValueError):
            return None

    def _xml(self, part: str | None) -> Element:
        return (
            fromstring(self._archive.read(part))
            if part in self._archive.namelist()
            else Element("absent")
        )

    def _related_parts(self, part: str) -> dict[str, str]:
        """Return the archive members that a part references, keyed by both relationship ID and type."""
        directory, name = posixpath.split(part)
        related = {}
        for rel in self._xml(posixpath.join(directory, "_rels", f"{name}.rels")):
            member = posixpath.normpath(
                posixpath.join(directory, rel.get("Target"))
            ).lstrip("/")
            related[rel.get("Id")] = related[posixpath.basename(rel.get("Type"))] = (
                member
            )
        return related


def _join_text_runs(item: Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    text = "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _date_styles(styles: Element) -> set[int]:
    is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.get("numFmtId"))] = any(
            letter in placeholders for letter in "ymdhs"
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.upper().rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_shortest_decimal(number: float) -> str:
    return format(Decimal(repr(number + 0.0)).normalize(), "f")
