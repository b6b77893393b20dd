"""Build xlsx files for tests, independently of the library's own writer."""

import io
import zipfile
from string import ascii_uppercase
from xml.sax.saxutils import escape

from tests.odd_books import FILLS

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
RGB_FILLS = sorted(set(filter(None, FILLS)))
DATE_STYLE = 1
THEME_STYLE = 2
INDEXED_STYLE = 3
FIRST_RGB_STYLE = 4


def zip_parts(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for path, content in parts.items():
            package.writestr(path, content)
    return buffer.getvalue()


def build_workbook(sheets, shared_strings=()):
    """Build xlsx bytes from sheet names mapped to row XML, using deliberately unusual part names."""
    colours = ['theme="4"', 'indexed="13"', *(f'rgb="{fill}"' for fill in RGB_FILLS)]
    fills_xml = "".join(
        f'<fill><patternFill patternType="solid"><fgColor {colour}/></patternFill></fill>'
        for colour in colours
    )
    fill_styles_xml = "".join(
        f'<xf fillId="{index + 1}"/>' for index in range(len(colours))
    )
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="t{n}.xml"/>' for n, name in enumerate(sheets)
    )
    sheet_parts = {
        f"t{n}.xml": rows for n, rows in reversed(list(enumerate(sheets.values())))
    }
    strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    other_part_types = {"/xl/looks.xml": "styles", "../xl/words.xml": "sharedStrings"}
    return zip_parts(
        {
            "_rels/.rels": _build_relationships_xml({"xl/book.xml": "officeDocument"}),
            "xl/_rels/book.xml.rels": _build_relationships_xml(
                dict.fromkeys(sheet_parts, "worksheet") | other_part_types
            ),
            "xl/book.xml": (
                f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
            ),
            "xl/words.xml": f"<sst {SPREADSHEET_XMLNS}>{strings_xml}</sst>",
            "xl/looks.xml": (
                f'<styleSheet {SPREADSHEET_XMLNS}><fills><fill><patternFill patternType="none"/></fill>{fills_xml}'
                f'</fills><cellStyleXfs><xf fillId="3"/></cellStyleXfs>'
                f'<cellXfs><xf/><xf numFmtId="14"/>{fill_styles_xml}</cellXfs></styleSheet>'
            ),
            **{
                f"xl/{path}": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
                for path, rows in sheet_parts.items()
            },
        }
    )


def grid_to_xml(grid):
    """Convert a grid in the format accepted by `tests.books.sheet` to worksheet row XML."""
    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            _build_cell_xml(f"{column}{row_number}", cell)
            for column, cell in zip(ascii_uppercase, row)
            if cell
        )
        + "</row>"
        for row_number, row in enumerate(grid, start=1)
        if row is not None
    )


def _build_cell_xml(address, cell):
    text, fill = (cell, None) if isinstance(cell, str) else cell
    style = FIRST_RGB_STYLE + RGB_FILLS.index(fill) if fill else 0
    content = escape(text or "", {"\r": "&#13;"})
    return f'<c r="{address}" s="{style}" t="inlineStr"><is><t>{content}</t></is></c>'


def _build_relationships_xml(part_types):
    relationships_xml = "".join(
        f'<Relationship Id="{path}" Type="{RELATIONSHIPS_NAMESPACE}/{part_type}" Target="{path}"/>'
        for path, part_type in part_types.items()
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships_xml}</Relationships>'
