"""Builders for small test workbooks, and an independent reference reader for validating the library's parser."""

import html
import io
import re
import zipfile
from decimal import Decimal
from itertools import product
from string import ascii_uppercase

import pyarrow.parquet as pq

from ledgercast.schema import MEASURES, REPORT_COLUMNS, REPORT_TEXT_COLUMNS
from ledgercast.sources.tables import table_path

COLUMN_LETTERS = [*ascii_uppercase, *map("".join, product("ABC", ascii_uppercase))]
_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook_from_xml(
    rows_xml: str, shared_strings_xml: str = "", sheet_name: str = "Data"
) -> bytes:
    """Build a workbook whose second sheet contains the given ``<row>`` elements."""
    parts = {
        "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>
            <sheet name="Cover" r:id="a"/><sheet name="{sheet_name}" r:id="b"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="cover.xml"/>
            <Relationship Id="b" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/sheets/report.xml"/>
            <Relationship Id="c" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="texts.xml"/></Relationships>""",
        "xl/cover.xml": f'<worksheet xmlns="{_MAIN_NAMESPACE}"/>',
        "xl/sheets/report.xml": f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/texts.xml": f'<sst xmlns="{_MAIN_NAMESPACE}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml)
    return buffer.getvalue()


def build_workbook(
    rows: dict[int, list], first_column: str = "G", sheet_name: str = "Data"
) -> bytes:
    """Build a workbook from values keyed by row number, starting at ``first_column``. ``None`` omits the cell."""

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t>{html.escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value!r}</v></c>'

    columns = COLUMN_LETTERS[COLUMN_LETTERS.index(first_column) :]
    row_elements = (
        f'<row r="{row_no}">{"".join(render_cell(f"{column}{row_no}", value) for column, value in zip(columns, values))}</row>'
        for row_no, values in rows.items()
    )
    return build_workbook_from_xml("".join(row_elements), sheet_name=sheet_name)


def read_reference_cells(content: bytes) -> dict[int, dict[str, object]] | None:
    """Parse the ``Data`` sheet with regexes into cells keyed by row number and column letter; ``None`` if unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    rel_id_match = re.search(
        r'name="Data"[^>]* r:id="(\w+)"', archive.read("xl/workbook.xml").decode()
    )
    if not rel_id_match:
        return None

    def read_part(rel_pattern: str) -> str:
        target = re.search(
            rf'{rel_pattern}"[^>]* Target="(.*?)"',
            archive.read("xl/_rels/workbook.xml.rels").decode(),
        )[1]
        return archive.read("xl/" + target.removeprefix("/xl/")).decode()

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<.*?>", "", xml))

    shared_strings = [
        extract_text(item)
        for item in re.findall("<si>(.*?)</si>", read_part("sharedStrings"), re.S)
    ]
    parsers = {
        "": float,
        "s": lambda index: shared_strings[int(index)],
        "inlineStr": str,
        "e": lambda _: None,
    }
    rows = {}
    cell_pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>'
    for column, row_no, cell_type, inner_xml in re.findall(
        cell_pattern, read_part(f'Id="{rel_id_match[1]}'), re.S
    ):
        if (value := parsers[cell_type](extract_text(inner_xml))) != "":
            rows.setdefault(int(row_no), {})[column] = value
    return rows


def read_reference_files(data_dir: str) -> dict[str, dict | None]:
    """Return the ``read_reference_cells`` result for each workbook in ``report_workbooks``, keyed by file path."""
    files = pq.read_table(table_path(data_dir, "report_workbooks")).to_pylist()
    return {file["file_path"]: read_reference_cells(file["workbook"]) for file in files}


def read_reference_lines(data_dir: str) -> list[dict]:
    """Return the report lines from every workbook in ``report_workbooks``."""
    column_by_name = dict(
        zip(REPORT_COLUMNS, COLUMN_LETTERS[COLUMN_LETTERS.index("G") :])
    )
    lines = []
    for path, rows in read_reference_files(data_dir).items():
        for row_no, cells in (rows or {}).items():
            if row_no >= 17 and cells.keys() & column_by_name.values():
                line = {"file_path": path, "sheet_row": row_no} | {
                    name: cells.get(column) for name, column in column_by_name.items()
                }
                for name in REPORT_TEXT_COLUMNS:
                    if isinstance(line[name], float):
                        line[name] = f"{Decimal(repr(line[name])):f}".removesuffix(".0")
                lines.append(
                    line
                    | {name: None for name in MEASURES if isinstance(line[name], str)}
                )
    return lines
