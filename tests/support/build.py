"""Builders for small test inputs. All vessels, clients and figures in the tests are synthetic."""

import io
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaybook.layouts import LAYOUTS
from quaybook.sources.inbox import INBOX_SCHEMA

AS_OF = date(2026, 9, 30)

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days)


def make_df(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or tuples, accepting numbers for decimals and ISO strings for dates and timestamps."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    assert all(set(row) <= set(arrow_schema.names) for row in records)
    typed_records = [
        {
            field.name: _coerce_value(row.get(field.name), field.type)
            for field in arrow_schema
        }
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(typed_records, arrow_schema), schema
    )


def make_table(
    spark: SparkSession, layout: str, rows: list[dict], **defaults
) -> DataFrame:
    """Build a DataFrame for a layout. ``row_id`` starts at 1; columns with no row value or default are null."""
    extra_ddl = ", file_rank int, sheet string" if layout == "claim_tracker" else ""
    records = [
        {"row_id": row_id, **defaults, **row} for row_id, row in enumerate(rows, 1)
    ]
    return make_df(spark, LAYOUTS[layout].schema + extra_ddl, records)


def tracker(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build tracker lines, defaulting to a pending CFR demurrage claim of 1,000 on ALPHA's BL of 1 June 2025."""
    return make_table(
        spark,
        "claim_tracker",
        rows,
        file_rank=1,
        sheet="DEM 2025",
        vessel="ALPHA",
        bl_text="2025-06-01",
        claim_type="DEMURRAGES",
        amount_text="1000",
        status_text="PENDING",
        delivery_mode="CFR",
    )


def ledger(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build ledger notes, defaulting to a settled debit note that matches the default tracker line."""
    return make_table(
        spark,
        "ledger_notes",
        [{"doc_no": str(95_000_000 + 1111 * i), **row} for i, row in enumerate(rows)],
        doc_type="ZDS",
        vessel="ALPHA",
        bl_date="2025-06-01",
        amount=1000,
        balance=0,
        created="2025-07-01",
        run_date=AS_OF,
    )


def make_inbox(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    """Build an inbox DataFrame from ``{'folder/name': bytes}``. Files are numbered from 1 and arrive in that order."""
    rows = [
        (
            file_id,
            *path.split("/"),
            datetime(2026, 9, 1) + timedelta(hours=file_id),
            payload,
        )
        for file_id, (path, payload) in enumerate(files.items(), 1)
    ]
    return make_df(spark, INBOX_SCHEMA, rows)


def make_workbook(
    sheets: dict[str, list[list] | str], shared_strings: str = "", options: str = ""
) -> bytes:
    """Build an .xlsx file in memory. Each sheet is given as rows of values or as raw row XML.

    Cell styles 1 and 2 are built-in date formats, 3 is a custom date format and 4 a custom number format.
    """
    sheet_ids = range(len(sheets), 0, -1)
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="s{n}"/>'
        for n, name in zip(sheet_ids, sheets)
    )
    targets = {f"s{n}": ("worksheet", f"worksheets/sheet{n}.xml") for n in sheet_ids}
    targets |= {kind: (kind, f"{kind}.xml") for kind in ("styles", "sharedStrings")}
    relationships_xml = "".join(
        f'<Relationship Id="{name}" Type="{_RELATIONSHIPS_NAMESPACE}/{kind}" Target="{part}"/>'
        for name, (kind, part) in targets.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 22, 164, 165)
    )
    formats_xml = '<numFmt numFmtId="164" formatCode="d/m/y"/><numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/>'
    parts = {
        "workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{options}<sheets>{sheets_xml}</sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}><numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>",
        "sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
    }
    for n, rows in zip(sheet_ids, sheets.values()):
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(
                _row_xml(row_number, row) for row_number, row in enumerate(rows, 1)
            )
        )
        parts[f"worksheets/sheet{n}.xml"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def _row_xml(row_number: int, values: list) -> str:
    cells = []
    for index, value in enumerate(values):
        cell_ref = f'r="{chr(65 + index)}{row_number}"'
        if isinstance(value, str):
            cells.append(
                f'<c {cell_ref} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        elif isinstance(value, date):
            cells.append(
                f'<c {cell_ref} s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        elif value is not None:
            cells.append(f"<c {cell_ref}><v>{value}</v></c>")
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value
