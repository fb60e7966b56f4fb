"""Per-folder reference implementations of the jobs on sheets with non-standard headers, given each sheet's role."""

from dataclasses import dataclass

from quaybook.layouts import LAYOUTS, header_words
from quaybook.queries import sql
from tests.support.compare import rows, run_sql
from tests.support.naive_files import NaiveInbox, Sheet


@dataclass
class KeywordSheet(Sheet):
    layout: str = "other"

    def named(self, layout: str) -> dict[str, int]:
        return {name: col_no for name, (_, _, col_no) in self.hits().items()}

    def hits(self) -> dict[str, tuple[int, int, int]]:
        """Return the best header match per column as (extra header characters, alias rank, column number)."""
        aliases = [
            (header_words(alias), f.name, rank)
            for f in self.fields
            for rank, alias in enumerate(f.names)
        ]
        best_matches = {}
        for col_no, header in self.headers.items():
            words = header_words(header)
            if candidates := [
                alias for alias in aliases if f" {alias[0]} " in f" {words} "
            ]:
                alias, column, rank = max(candidates, key=lambda alias: len(alias[0]))
                match = (len(words) - len(alias), rank, col_no)
                best_matches[column] = min(match, best_matches.get(column, match))
        return best_matches


class ReferenceAgencies(NaiveInbox):
    def __init__(self, files: list[dict], roles: dict[tuple[int, int], str]):
        super().__init__(files)
        self.sheets = [
            KeywordSheet(s.file, s.position, s.name, s.cells, roles[*s.key.values()])
            for s in self.sheets
        ]

    def keyword_column_mapping(self):
        records = []
        for sheet in self.sheets:
            for field in sheet.fields:
                extra_chars, _, col_no = sheet.hits().get(
                    field.name, (None, None, None)
                )
                column = {
                    "sheet_role": sheet.layout,
                    "column_name": field.name,
                    "is_required": field.required,
                }
                match_method = {None: "MISSING", 0: "NAME"}.get(extra_chars, "KEYWORD")
                header = {
                    "col_no": col_no,
                    "header": sheet.headers.get(col_no),
                    "found_by": match_method,
                }
                records.append({**sheet.key, **column, **header})
        return records

    def annotated_ledger(self):
        statement = f"""
            SELECT row_id, d.doc_no, d.doc_type, vessel, d.bl_date, client, d.amount, balance, open_amount, collected,
                created, due_date, paid_date, imo, sales_region, entity, currency,
                row_id IN (SELECT doc_row_id FROM ({sql.load_statement("document_matching")})) AS is_matched
            FROM ({sql.load_statement("ledger_preparation")}) d JOIN ledger_notes USING (row_id)"""
        records = []
        for folder, ledger in self._usable_ledgers():
            extras = {
                n: header
                for n, header in ledger.headers.items()
                if n not in ledger.mapped.values()
            }
            for note in rows(run_sql(self.folder_database(folder), statement)):
                row = ledger.row_numbers[note.pop("row_id")]
                cells = [
                    f"{header}={ledger.cells[row, n]}"
                    for n, header in extras.items()
                    if (row, n) in ledger.cells
                ]
                lineage = {
                    "folder": folder,
                    "file_id": ledger.file["file_id"],
                    "row_no": row,
                }
                records.append({**lineage, **note, "other_cells": " ; ".join(cells)})
        return records

    def _usable_ledgers(self):
        for folder in {file["folder"] for file in self.files}:
            required = [
                sheet
                for sheet in self._picks(folder)
                if sheet.layout in ("ledger_notes", "claim_tracker")
            ]
            if len({sheet.layout for sheet in required}) == 2 and not any(
                sheet.missing for sheet in required
            ):
                yield folder, next(
                    sheet for sheet in required if sheet.layout == "ledger_notes"
                )


class ReferenceLatestArrivals(ReferenceAgencies):
    def leakage(self):
        records = []
        for folder, ledger in self._usable_ledgers():
            statement = f"""
                SELECT r.vessel_key, r.bl_start, bl_end, type_key, {ledger.file["file_id"]} AS ledger_file_id,
                    line_count, master_lines, freight_paid, r.claimed, r.billed, r.collected, r.open_amount,
                    match_method, leakage_type, direction, exposed
                FROM ({sql.load_statement("claim_reconciliation")}) r
                JOIN ({sql.load_statement("leakage_analysis")}) USING (claim_id)
                JOIN (SELECT claim_id, count(*) FILTER (file_rank = 1) AS master_lines
                    FROM ({sql.load_statement("claim_lines")}) GROUP BY ALL) USING (claim_id)"""
            records += [
                {"folder": folder, **claim}
                for claim in rows(run_sql(self.folder_database(folder), statement))
            ]
        return records

    def _picks(self, folder: str) -> list[Sheet]:
        sheets = [sheet for sheet in self.sheets if sheet.file["folder"] == folder]
        sheets.sort(
            key=lambda sheet: (
                sheet.file["arrived_at"],
                sheet.file["file_id"],
                -sheet.position,
            ),
            reverse=True,
        )
        by_layout = {
            layout: [sheet for sheet in sheets if sheet.layout == layout]
            for layout in LAYOUTS
        }
        return (
            by_layout["claim_tracker"]
            + by_layout["ledger_notes"][:1]
            + by_layout["freight_invoices"][:1]
        )

    def _trackers(self, folder: str) -> list[dict]:
        sheets = [
            sheet for sheet in self._picks(folder) if sheet.layout == "claim_tracker"
        ]
        return list({sheet.file["file_id"]: sheet.file for sheet in sheets}.values())
