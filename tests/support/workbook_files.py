"""Build XLSX files from hand-written sheet XML."""

import io
from xml.sax.saxutils import escape
from zipfile import ZipFile

_SPREADSHEETML_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
)
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_sheet_row(*values: str | float | None) -> str:
    """Build the XML for a row of inline strings and numbers, without cell references."""

    def build_cell(value: str | float | None) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return f"<row>{''.join(map(build_cell, values))}</row>"


def build_workbook(*rows: str, shared: tuple[str, ...] = ()) -> bytes:
    """Build a workbook with ``rows`` in its first sheet, which is stored as ``sheet2.xml``."""
    relationships = [
        ("rId1", "worksheet", "worksheets/sheet1.xml"),
        ("rId2", "worksheet", "/xl/worksheets/sheet2.xml"),
        *([("rId3", "sharedStrings", "sharedStrings.xml")] if shared else []),
    ]
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    sheet_template = (
        f"<worksheet {_SPREADSHEETML_XMLNS}><sheetData>%s</sheetData></worksheet>"
    )
    parts = {
        "xl/workbook.xml": f'<workbook {_SPREADSHEETML_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="First" r:id="rId2"/><sheet name="Other" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/worksheets/sheet1.xml": sheet_template
        % (build_sheet_row("other") + build_sheet_row("sheet")),
        "xl/worksheets/sheet2.xml": sheet_template % "".join(rows),
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEETML_XMLNS}>{''.join(f'<si>{s}</si>' for s in shared)}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
