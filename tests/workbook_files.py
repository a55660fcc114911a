"""Helpers for building minimal XLSX files in tests."""

import io
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell styles: 0 is general, 1 a built-in date, 2 a custom date, 3 a number with letters in its format.
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}>
<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
<numFmt numFmtId="165" formatCode="[Red]0.00 &quot;days&quot;"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    elements = [
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    ]
    package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{package_ns}">{"".join(elements)}</Relationships>'


def build_workbook(
    rows_xml: str, shared_strings_xml: str = "", from_1904: bool = False
) -> bytes:
    """Build a workbook with the given rows in its first sheet, archived after a second sheet that readers must ignore."""
    ignored_rows_xml = build_text_rows_xml(["", "x"], ["", "y"])
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>
            <sheets><sheet name="Main" sheetId="2" r:id="r1"/><sheet name="Other" sheetId="1" r:id="r0"/></sheets>
            </workbook>""",
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{ignored_rows_xml}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
        "xl/styles.xml": _STYLES_XML,
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_text_rows_xml(*rows: list[str | None]) -> str:
    """Build XML rows of inline strings, omitting the optional row and cell references."""

    def build_cell_xml(text: str | None) -> str:
        escaped_text = "".join(
            f"_x{ord(char):04X}_" if char < " " else char for char in escape(text or "")
        )
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escaped_text}</t></is></c>'
        )

    return "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows)
