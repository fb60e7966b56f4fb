"""Naive reference implementations of the file jobs, run one file at a time, for validating the Spark versions."""

import io
import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from xml.dom import minidom

import duckdb
import pyarrow as pa

from quaybook.layouts import LAYOUTS
from quaybook.operators.hints import FAMILY_KEYWORDS
from quaybook.queries import sql

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}

_ROLE_PATTERNS = {
    "vessel": r"VESSEL|NAVIRE|SHIP\b",
    "bl_date": "B/?L DATE|DATE BL",
    "date": "DATE|ÉCH[ÉE]ANCE|ECHEANCE|CREATED|DUE",
    "amount": "AMOUNT|MONTANT|VALUE|SOLDE|PRICE|PRIX|TOTAL",
    "document": "BILLING|DN/?CN|(DEBIT|CREDIT) NOTE|INVOICE|FACTURE",
    "client": "RECEIVER|CLIENT|CUSTOMER|BUYER|SOLD TO",
    "type": "TYPE|CLAIM|PROCESS",
    "status": "STATU[ST]|PAYMENT",
    "region": r"R[EÉ]GION|S\.GRP|GROUP|OFFICE|PAYS|COUNTRY",
    "product": "PRODUCT|PRODUIT|MATERIAL",
    "imo": r"\bIMO\b",
    "incoterm": "DELIVERY MODE|INCOTERM|MODE DE VENTE",
}

_MODULES = {
    "CLAIMS": (["ledger_notes", "claim_tracker"], "claim_reconciliation", "billed"),
    "ORDER_TO_CASH": (
        ["sales_orders", "deliveries", "invoices"],
        "order_to_cash",
        "invoiced",
    ),
    "AGING": (["open_items"], "aged_balance", "net"),
    "LC": (["credit_letters"], "lc_monitoring", "unpaid"),
    "COMPLAINTS": (["complaints"], "complaint_sla", "claimed"),
    "LAYTIME": (["port_calls"], "laytime_audit", "computed"),
}


@dataclass
class Sheet:
    file: dict
    position: int
    name: str
    cells: dict[tuple[int, int], str]

    @property
    def key(self) -> dict:
        return {"file_id": self.file["file_id"], "sheet_pos": self.position}

    @cached_property
    def headers(self) -> dict[int, str]:
        return {
            column: text
            for (row, column), text in sorted(self.cells.items())
            if row == 1
        }

    @cached_property
    def row_numbers(self) -> list[int]:
        return sorted({row for row, _ in self.cells if row > 1})

    def column(self, col_no: int) -> list[str]:
        return [
            self.cells[row, col_no]
            for row in self.row_numbers
            if (row, col_no) in self.cells
        ]

    def named(self, layout: str) -> dict[str, int]:
        mapping = {}
        for field in LAYOUTS[layout].fields:
            for alias in field.headers:
                for col_no, header in self.headers.items():
                    if _normalize_text(header) == _normalize_text(alias):
                        mapping.setdefault(field.name, col_no)
        return mapping

    @cached_property
    def layout(self) -> str:
        counts = {name: len(self.named(name)) for name in LAYOUTS}
        candidates = [
            name
            for name, count in counts.items()
            if count >= (2 if name == "monthly_sales" else 3)
        ]
        return max(candidates, key=counts.get, default="other")

    @cached_property
    def mapped(self) -> dict[str, int]:
        return self.named(self.layout) if self.layout != "other" else {}

    @property
    def fields(self) -> tuple:
        return LAYOUTS[self.layout].fields if self.layout != "other" else ()

    @property
    def missing(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.required and field.name not in self.mapped
        ]

    def module_value(self, row: int, field):
        """Parse a cell as a module would. For open items, a missing date column falls back to the other one."""
        column = self.mapped.get(field.name)
        if self.layout == "open_items" and field.data_type == "date":
            column = (
                column or self.mapped.get("doc_date") or self.mapped.get("due_date")
            )
        return _parse_value(self.cells.get((row, column)), field.data_type)


class NaiveInbox:
    """Reference implementation with one method per file query, each returning that query's expected rows."""

    def __init__(self, files: list[dict]):
        self.files = files
        self.data_files = [
            f
            for f in files
            if re.search(r"(?is)^(?!~\$).*\.(csv|xls[xm]?)\Z", f["file_name"])
        ]
        self.sheets = [
            sheet for file in self.data_files for sheet in _read(file) if sheet.cells
        ]

    def csv_ingest(self):
        return [
            {
                "file_id": sheet.file["file_id"],
                "row_no": row,
                "col_no": column,
                "cell_text": text,
            }
            for sheet in self.sheets
            if _is_csv(sheet.file)
            for (row, column), text in sheet.cells.items()
        ]

    def workbook_ingest(self):
        return [
            {
                **sheet.key,
                "sheet": sheet.name,
                "row_no": row,
                "col_no": column,
                "cell_text": text,
            }
            for sheet in self.sheets
            if not _is_csv(sheet.file)
            for (row, column), text in sheet.cells.items()
        ]

    def header_mapping(self):
        return [
            {
                **sheet.key,
                "sheet": sheet.name,
                "layout": sheet.layout,
                "mapped_columns": " ; ".join(
                    f"{name}={col_no}" for name, col_no in sheet.mapped.items()
                ),
                "missing_columns": " ; ".join(sheet.missing),
                "data_rows": len(sheet.row_numbers),
            }
            for sheet in self.sheets
        ]

    def input_detection(self):
        rows = []
        for file in self.data_files:
            names = [
                s.name.upper()
                for s in self.sheets
                if s.file is file and s.layout == "claim_tracker"
            ]
            families = {"demdesp" for name in names if name.startswith("DEM")}
            families |= {
                "priceadj"
                for name in names
                if re.match("(?!DEM).*(PRICE ADJ|DISCOUNT|REMISE|CLAIM)", name)
            }
            trackers, selected = self._trackers(file["folder"]), self._picks(
                file["folder"]
            )
            supplied_layouts = {
                sheet.layout for sheet in selected if sheet.file is file
            } - {"claim_tracker"}
            rows.append(
                {
                    **{name: file[name] for name in ("file_id", "folder", "file_name")},
                    "file_kind": self._kinds[file["file_id"]],
                    "families": " ; ".join(sorted(families)),
                    "tracker_rank": (
                        trackers.index(file) + 1 if file in trackers else None
                    ),
                    "supplies": " ; ".join(sorted(supplied_layouts)),
                }
            )
        return rows

    def typed_landing(self):
        rows = []
        for sheet in self.sheets:
            for field in sheet.fields:
                if field.name in sheet.mapped and not sheet.missing:
                    parsed = [
                        _parse_value(text, field.data_type)
                        for text in sheet.column(sheet.mapped[field.name])
                    ]
                    numbers = [value for value in parsed if isinstance(value, Decimal)]
                    timestamps = [
                        datetime.fromisoformat(str(value))
                        for value in parsed
                        if isinstance(value, date)
                    ]
                    rows.append(
                        {
                            **sheet.key,
                            "layout": sheet.layout,
                            "column_name": field.name,
                            "filled": len(parsed),
                            "unparsed": parsed.count(None),
                            "total": sum(numbers) if numbers else None,
                            "earliest": min(timestamps, default=None),
                            "latest": max(timestamps, default=None),
                        }
                    )
        return rows

    def file_profile(self):
        return [
            {
                **sheet.key,
                "col_no": col_no,
                "header": sheet.headers.get(col_no),
                **_profile_column(sheet, col_no),
            }
            for sheet in self.sheets
            for col_no in {column for _, column in sheet.cells}
        ]

    def sheet_value_profile(self):
        rows = []
        for sheet in self.sheets:
            for col_no in {column for _, column in sheet.cells}:
                counts = Counter(sheet.column(col_no))
                is_complete = len(counts) <= 12
                for position, (text, frequency) in enumerate(
                    list(counts.items())[: 12 if is_complete else 4], 1
                ):
                    value = {
                        "first_seen": position,
                        "cell_text": text,
                        "frequency": frequency,
                    }
                    rows.append(
                        {
                            **sheet.key,
                            "col_no": col_no,
                            **value,
                            "is_complete": is_complete,
                        }
                    )
        return rows

    def column_role_inference(self):
        return [
            {
                **sheet.key,
                "col_no": col_no,
                "header": header,
                "column_role": _detect_role(header),
            }
            for sheet in self.sheets
            for col_no, header in sheet.headers.items()
        ]

    def sheet_hints(self):
        rows = []
        for sheet in self.sheets:
            roles = set(map(_detect_role, sheet.headers.values()))
            keys = {
                "voyage": "vessel" in roles and roles & {"bl_date", "date"},
                "document": "document" in roles,
                "client_period": {"client", "date"} <= roles,
            }
            families = [
                family
                for family, keywords in FAMILY_KEYWORDS.items()
                if any(
                    keyword in text.upper()
                    for keyword in keywords
                    for text in sheet.cells.values()
                )
            ]
            candidate_keys = " ; ".join(filter(keys.get, keys))
            rows.append(
                {
                    **sheet.key,
                    "candidate_keys": candidate_keys,
                    "families": " ; ".join(families),
                }
            )
        return rows

    def kpi_history_merge(self):
        headers = ("Mois", "Domaine", "Indicateur", "Valeur", "Unité", "Lecture")
        sheets = [
            s
            for s in self.sheets
            if s.name == "KPI" and set(headers) <= set(s.headers.values())
        ]
        by_arrival = sorted(
            sheets, key=lambda sheet: (sheet.file["arrived_at"], sheet.file["file_id"])
        )
        latest = {sheet.file["folder"]: sheet.file for sheet in by_arrival}
        history = {}
        for sheet in sorted(
            sheets,
            key=lambda s: (s.file is not latest[s.file["folder"]], s.file["file_name"]),
        ):
            columns = [
                min(n for n, text in sheet.headers.items() if text == header)
                for header in headers
            ]
            for row in sheet.row_numbers:
                month, domain, indicator, figure, unit, note = (
                    sheet.cells.get((row, n)) for n in columns
                )
                key = dict(
                    folder=sheet.file["folder"],
                    kpi_month=month,
                    domain_name=domain,
                    indicator_name=indicator,
                )
                figure = (
                    float(figure)
                    if re.fullmatch(r"-?[\d.]+([eE]-?\d+)?", figure or "")
                    else None
                )
                if month and domain and indicator:
                    attributes = {
                        "figure": figure,
                        "unit": unit,
                        "note": note,
                        "file_id": sheet.file["file_id"],
                    }
                    history.setdefault(tuple(key.values()), {**key, **attributes})
        return list(history.values())

    def kpi_trend(self):
        history = self.kpi_history_merge()
        months = defaultdict(set)
        for row in history:
            months[row["folder"]].add(row["kpi_month"])
        columns = {f"2026-0{month}": f"m_2026_0{month}" for month in range(5, 9)}
        pivoted = {}
        for row in history:
            if (
                len(months[row["folder"]]) > 1
                and row["kpi_month"] in columns
                and row["figure"] is not None
            ):
                key = {
                    name: row[name]
                    for name in ("folder", "domain_name", "indicator_name")
                }
                pivot_row = pivoted.setdefault(
                    tuple(key.values()), {**key, **dict.fromkeys(columns.values())}
                )
                pivot_row[columns[row["kpi_month"]]] = row["figure"]
        return list(pivoted.values())

    def folder_readiness(self):
        groups = defaultdict(list)
        for sheet in self.sheets:
            groups[sheet.file["folder"], sheet.layout].append(sheet)
        return [
            {
                "folder": folder,
                "layout": layout,
                "file_count": len({sheet.file["file_id"] for sheet in sheets}),
                "sheet_count": len(sheets),
                "refused_sheets": sum(bool(sheet.missing) for sheet in sheets),
                "data_rows": sum(
                    len(sheet.row_numbers) for sheet in sheets if not sheet.missing
                ),
                "last_arrival": max(sheet.file["arrived_at"] for sheet in sheets),
            }
            for (folder, layout), sheets in groups.items()
        ]

    def folder_run(self):
        rows = []
        for folder in {file["folder"] for file in self.files}:
            selected, states, connection = (
                self._picks(folder),
                {},
                self.folder_database(folder),
            )
            for module, (required, query_name, column) in _MODULES.items():
                totals = (None, None)
                if not set(required) <= {sheet.layout for sheet in selected}:
                    states[module] = "SKIPPED"
                elif any(
                    sheet.missing for sheet in selected if sheet.layout in required
                ):
                    states[module] = "FAILED"
                elif states.get("CLAIMS") == "FAILED":
                    states[module] = "ABORTED"
                else:
                    states[module] = "DONE"
                    totals_sql = f"SELECT count(*), coalesce(sum({column}), 0) FROM ({sql.load_statement(query_name)})"
                    (totals,) = connection.execute(totals_sql).fetchall()
                state = {
                    "folder": folder,
                    "module_name": module,
                    "run_state": states[module],
                }
                rows.append({**state, "result_rows": totals[0], "total": totals[1]})
        return rows

    def folder_database(self, folder: str) -> duckdb.DuckDBPyConnection:
        """Return an in-process DuckDB connection with the folder's selected sheets registered as typed tables."""
        connection = duckdb.connect()
        trackers = self._trackers(folder)
        selected = self._picks(folder)
        for name, layout in LAYOUTS.items():
            rows = [
                {
                    "file_rank": (
                        trackers.index(sheet.file) + 1
                        if sheet.file in trackers
                        else None
                    ),
                    "sheet": sheet.name,
                    **{
                        field.name: sheet.module_value(row, field)
                        for field in layout.fields
                    },
                }
                for sheet in selected
                if sheet.layout == name and not sheet.missing
                for row in sheet.row_numbers
            ]
            metadata_columns = {
                "row_id": pa.int64(),
                "file_rank": pa.int32(),
                "sheet": pa.string(),
            }
            schema = pa.schema(
                {
                    **metadata_columns,
                    **{f.name: _ARROW_TYPES[f.data_type] for f in layout.fields},
                }
            )
            rows_with_ids = [
                {"row_id": row_id, **row} for row_id, row in enumerate(rows)
            ]
            connection.register(name, pa.Table.from_pylist(rows_with_ids, schema))
        return connection

    @cached_property
    def _kinds(self) -> dict[int, str]:
        layouts_by_file = {file["file_id"]: set() for file in self.data_files}
        for sheet in self.sheets:
            layouts_by_file[sheet.file["file_id"]].add(sheet.layout)
        return {
            file_id: (
                "order_to_cash"
                if {"sales_orders", "deliveries", "invoices"} <= layouts
                else next(
                    (name for name in [*LAYOUTS, "other"] if name in layouts),
                    "unreadable",
                )
            )
            for file_id, layouts in layouts_by_file.items()
        }

    def _trackers(self, folder: str) -> list[dict]:
        files = [
            f
            for f in self.data_files
            if f["folder"] == folder and self._kinds[f["file_id"]] == "claim_tracker"
        ]
        return sorted(
            files, key=lambda file: (-len(file["payload"]), file["file_name"])
        )

    def _picks(self, folder: str) -> list[Sheet]:
        sheets = [sheet for sheet in self.sheets if sheet.file["folder"] == folder]
        first_by_layout = {}
        for sheet in sorted(
            sheets, key=lambda sheet: (sheet.file["file_name"], sheet.position)
        ):
            if sheet.layout not in ("claim_tracker", "other"):
                first_by_layout.setdefault(sheet.layout, sheet)
        tracker_sheets = [sheet for sheet in sheets if sheet.layout == "claim_tracker"]
        ranked_trackers = [
            sheet
            for file in self._trackers(folder)
            for sheet in tracker_sheets
            if sheet.file is file
        ]
        return [*ranked_trackers, *first_by_layout.values()]


def _is_csv(file: dict) -> bool:
    return file["file_name"].lower().endswith(".csv")


def _normalize_text(text: str) -> str:
    return " ".join(text.upper().split())


def _detect_role(header: str) -> str | None:
    return next(
        (
            role
            for role, pattern in _ROLE_PATTERNS.items()
            if re.search(pattern, _normalize_text(header))
        ),
        None,
    )


def _read(file: dict) -> list[Sheet]:
    try:
        if _is_csv(file):
            return [
                Sheet(
                    file,
                    1,
                    "csv",
                    _parse_csv_cells(file["payload"].decode().removeprefix("\ufeff")),
                )
            ]
        return (
            []
            if file["file_name"].lower().endswith(".xls")
            else _read_workbook_sheets(file)
        )
    except (UnicodeDecodeError, zipfile.BadZipFile, KeyError):
        return []


def _parse_csv_cells(text: str) -> dict:
    separator = max(",;\t|", key=text.split("\n")[0].count)
    field_pattern = re.compile(
        rf'(?:"((?:[^"]|"")*)"|(.*?))({re.escape(separator)}|\r?\n|\Z)', re.DOTALL
    )
    cells, row, column = {}, 1, 1
    for quoted, unquoted, terminator in field_pattern.findall(text):
        if quoted or unquoted:
            cells[row, column] = quoted.replace('""', '"') or unquoted
        row, column = (row, column + 1) if terminator == separator else (row + 1, 1)
    return cells


def _read_workbook_sheets(file: dict) -> list[Sheet]:
    archive = zipfile.ZipFile(io.BytesIO(file["payload"]))

    def read_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = (
        read_elements("sharedStrings.xml", "si")
        if "sharedStrings.xml" in targets.values()
        else []
    )
    formats = [
        e.getAttribute("numFmtId")
        for e in read_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    sheets = []
    for position, sheet_element in enumerate(read_elements("workbook.xml", "sheet"), 1):
        cells = {}
        for cell in read_elements(targets[sheet_element.getAttribute("r:id")], "c"):
            text = get_text(cell, "v") or get_text(cell, "t")
            if cell.getAttribute("t") == "s":
                text = get_text(shared_strings[int(text)], "t")
            elif formats[int(cell.getAttribute("s") or 0)] in ("14", "22"):
                timestamp = datetime(1899, 12, 30) + timedelta(
                    seconds=round(Decimal(text) * 86400)
                )
                text = str(timestamp).replace(" 00:00:00", "")
            letters, row = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            if text:
                cells[
                    int(row),
                    sum((ord(c) - 64) * 26**i for i, c in enumerate(reversed(letters))),
                ] = text
        sheets.append(Sheet(file, position, sheet_element.getAttribute("name"), cells))
    return sheets


def _parse_value(text: str | None, data_type: str):
    if text is None:
        return None
    text = re.sub(r"_x[0-9A-Fa-f]{4}_|[\x00-\x08\x0b-\x1f]", "", text)
    if data_type == "string":
        return text
    if data_type.startswith("decimal"):
        number = re.sub("[ \u202f]", "", text.strip()).replace(",", ".")
        is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", number)
        return (
            _round_half_up(Decimal(number), int(data_type[-2])) if is_number else None
        )
    time_pattern = (
        r"(?:[ T](?P<hour>\d\d?):(?P<minute>\d\d)(?::(?P<second>\d\d))?)?"
        if data_type != "date"
        else ""
    )
    match = re.search(
        r"(?P<day>\d\d?)/(?P<month>\d\d?)/(?P<year>\d{4})" + time_pattern, text
    ) or re.match(
        r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)" + time_pattern, text.strip()
    )
    try:
        parts = (
            {name: int(value) for name, value in match.groupdict("0").items()}
            if match
            else None
        )
        return parts and (date if data_type == "date" else datetime)(**parts)
    except ValueError:
        return None


def _round_half_up(number: Decimal, scale: int) -> Decimal:
    return number.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)


def _profile_column(sheet: Sheet, col_no: int) -> dict:
    texts = sheet.column(col_no)
    row_count = len(sheet.row_numbers)
    numbers = [Decimal(text) for text in texts if re.fullmatch(r"-?\d+(\.\d+)?", text)]
    dates = [
        parsed
        for text in texts
        if re.match(r"\d{4}-", text) and (parsed := _parse_value(text[:10], "date"))
    ]
    kinds = {
        "EMPTY": not texts,
        "NUMBER": len(numbers) == len(texts),
        "DATE": len(dates) == len(texts),
        "TEXT": True,
    }
    kind = next(filter(kinds.get, kinds))

    def count_matches(pattern: str) -> int | None:
        return (
            sum(bool(re.search(pattern, text)) for text in texts)
            if kind == "TEXT"
            else None
        )

    return {
        "column_kind": kind,
        "filled": len(texts),
        "distinct_values": len(set(texts)),
        "null_pct": (
            _round_half_up(Decimal(100 * (row_count - len(texts))) / row_count, 1)
            if row_count
            else 100
        ),
        "min_number": float(min(numbers)) if kind == "NUMBER" else None,
        "max_number": float(max(numbers)) if kind == "NUMBER" else None,
        "total": _round_half_up(sum(numbers), 4) if kind == "NUMBER" else None,
        "negatives": sum(value < 0 for value in numbers) if kind == "NUMBER" else None,
        "min_date": min(dates) if kind == "DATE" else None,
        "max_date": max(dates) if kind == "DATE" else None,
        "text_dates": count_matches(r"\d/\d\d?/\d{4}"),
        "text_numbers": count_matches(r"^\s*-?\d[\d \u202f]*[,.]\d+\s*\Z"),
        "padded": count_matches(r"^\s|\s\Z"),
        "date_ranges": count_matches(r"\d{4}\s*-\s*\d\d?/"),
    }
