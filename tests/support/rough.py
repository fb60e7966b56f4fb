"""A dirty copy of the sample tables that preserves only their constraints: unique row ids and some non-null columns."""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quaybook.layouts import LAYOUTS

TABLES = [name for name in LAYOUTS if name != "monthly_sales"]

_NON_NULL_COLUMNS = {
    "ledger_notes": {"amount", "balance", "created", "doc_no", "doc_type"},
    "claim_tracker": {"file_rank", "sheet"},
    "invoices": {"invoice_no"},
}

# Synthetic, deliberately corrupted test values.
_EDGE_CASE_VALUES = {
    "vessel": [
        "",
        " ",
        "M/V",
        "mv mv Étoile-du_x000D_ Nord\t",
        "MVÉ 7",
        "ALPHA\u00a0STAR",
        "_x0001_",
    ],
    "bl_text": [
        "31/02/2025",
        "2025-13-01",
        " 2025-03-04 x",
        "1/3/2024 - 9/3/2924",
        "5/6/0225",
        "1/1/0000",
        "112/3/20245",
    ],
    "amount_text": [
        "1,234.56",
        "+12,505",
        "-0,004",
        ".5",
        "7.",
        "1e3",
        "9" * 17,
        "\t1 000,5\n",
        "1\u00a0000",
    ],
    "cited_text": [
        "x9000000001 9000000001_ é90000001",
        "900000001;90000000011",
        "9000_x000D_000100",
    ],
    "claim_type": [
        "ZDS",
        "ZDS/ZDP",
        "",
        " dem / desp ",
        "LC charge and discount",
        "Shifting",
    ],
    "status_text": ["unpaid", "paid, balance pending", " clôturé ", "nan", ""],
    "doc_no": [" 9000000100.0 ", "", "900000010O"],
    "doc_type": [" zds", "ZDP/ZDS", ""],
    "invoice_no": ["", " ", "7000000100.0 ", "a-1"],
    "delivery_no": ["", ".0"],
    "order_no": ["\t"],
    "client": ["", " a\u2003b ", "A B", "Ω ; 😀", "\uff21"],
    "imo": ["", " 2000002.0"],
    "discrepancies": ["2.", ".5", "1.2.3", " ;\u00a0; late ", "nil", "-1"],
    "sheet": ["dem", " DEM", "Remises"],
    "file_rank": [0, 7],
    "bl_date": [date(2024, 1, 1), date(2023, 12, 31), date(2205, 6, 1)],
    "due_date": [date(1900, 1, 1), date(2026, 9, 30), date(2026, 8, 31)],
    "amount": [Decimal(0), Decimal("0.01"), Decimal("-1.00")],
    "balance": [Decimal("0.01"), Decimal("1.00"), Decimal("-99999999.99")],
    "daily_rate": [Decimal(0), Decimal("-7000.0001")],
    "allowed_hours": [Decimal("71.6451")],
    "used_hours": [Decimal("-3.0050")],
}

# Columns set to the same hot value in a fraction of the rows to simulate data skew.
_SKEWED_COLUMNS = ("vessel", "client", "sales_region", "imo")


def write_dirty_copy(data_dir: str, out_dir: Path) -> str:
    for name in TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        dirty_table = pa.Table.from_pylist(
            _inject_dirty_values(name, table.to_pylist()), table.schema
        )
        pq.write_table(dirty_table, out_dir / f"{name}.parquet")
    return str(out_dir)


def _inject_dirty_values(table_name: str, rows: list[dict]) -> list[dict]:
    rng = random.Random(table_name)
    hot_row = {**rows[len(rows) // 2], "vessel": "ALPHA STAR"}
    for row in rows:
        is_hot = rng.random() < 0.15
        for column in list(row)[1:]:
            draw = rng.random()
            if draw < 0.03 and column not in _NON_NULL_COLUMNS.get(table_name, ()):
                row[column] = None
            elif draw < 0.06 and column in _EDGE_CASE_VALUES:
                row[column] = rng.choice(_EDGE_CASE_VALUES[column])
            elif draw < 0.08:
                row[column] = rng.choice(rows)[column]
            elif is_hot and column in _SKEWED_COLUMNS:
                row[column] = hot_row[column]
    rows += rng.choices(rows, k=len(rows) // 20) + [hot_row] * 40
    rng.shuffle(rows)
    return [{**row, "row_id": 3 * position - 500} for position, row in enumerate(rows)]
