"""The sample inbox extended with edge-case files. Their content is synthetic and deliberately corrupted."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.build import make_workbook

_TRACKER_HEADERS = ["Vessel", "B/L Date", "Claims Type", "Final Amount", "DN/CN Number"]
_KPI_HEADERS = ["Lecture", "Mois", "Domaine", "Indicateur", "Valeur", "Unité", "Mois"]

_LEDGER_CSV = """Billing Document|Order Type|Vessel|BL Date|Montant Facture|Open Amount|Created On|Customer Name|Vessel
90000001.0| zds |M/V Al_x000D_pha|1/6/2025|"1 000,005"|n/a|soon|Acme|second vessel column
||ALPHA|2025-06-02|-7|-7||
90000002|ZDS||1/6/2025||5|1/7/2025|"two
lines"
"""

_PORT_CALLS_CSV = """VESSEL \tcommenced\tCompleted\tAllowed  Hours\tDemurrage Rate\t\t
A\t29/3/2026 2:30\t2026-03-30T02:30:45\t1,00005\t2400\t\tstray
B\t31/4/2026 1:00\t2026-03-30 25:00\t1e2\t-0.005
\t\t\t
\x01\t 2026-03-30\t5/6/0225
"""

_FILES = [
    ("odd", "ledger.CSV", _LEDGER_CSV.encode("utf-8-sig")),
    ("odd", "calls.csv", _PORT_CALLS_CSV.replace("\n", "\r\n").encode()),
    (
        "odd",
        "a.xlsm",
        make_workbook(
            {
                "": [],
                "dem": [
                    _TRACKER_HEADERS,
                    ["Alpha", date(2025, 6, 1), "Demurrage", 1, 90000001],
                ],
            }
        ),
    ),
    (
        "odd",
        "b.xlsx",
        make_workbook(
            {
                "DEM": [
                    _TRACKER_HEADERS,
                    [],
                    ["alpha", "2/6/2025", "other"],
                    ["-", "1/6/2025"],
                    [None, 1],
                ]
            }
        ),
    ),
    ("odd", "no headers.csv", b'\n,,\n"",x\r y,"a ""b"""\n-1.00005,007'),
    ("odd", "headers only.csv", b"Customer;Open Amount;Posting Date"),
    ("odd", "\U0001f600.csv", b"Month,Revenue\n2026-01,1"),
    ("odd", "\uff21.csv", b"Month,Revenue\n2026-01,2"),
    ("odd", "zip.csv", make_workbook({"S": [["é"]]}) + b"\xff"),
    ("odd", "text.xlsx", b"a,b\n1,2"),
    ("odd", "blank.xlsx", make_workbook({"S": [[""]]})),
    ("odd", "old.XLS", make_workbook({"S": [["a"]]})),
    ("odd", "~$lock.csv", b"a,b"),
    ("odd", "no extension", b"a,b"),
    (
        "tied",
        "a.xlsx",
        make_workbook(
            {
                "KPI": [
                    _KPI_HEADERS,
                    ["x", "2026-05", "LC", "fees", 1.5],
                    [None, "2026-06", "LC", "fees"],
                ]
            }
        ),
    ),
    (
        "tied",
        "b.xlsx",
        make_workbook(
            {
                "kpi": [_KPI_HEADERS],
                "KPI": [
                    _KPI_HEADERS,
                    [None, "2026-05", "LC ", "fees", "1,5", "USD", "y"],
                ],
            }
        ),
    ),
    (
        "",
        "hints.csv",
        "SHIPMENT;Ship-to;IMO_;imo n°;Échéance\ndead\u00a0freight;ord;type;zdp".encode(),
    ),
]


def write_edge_case_inbox(data_dir: str, out_dir: Path) -> str:
    sample = pq.read_table(f"{data_dir}/inbox_files.parquet")
    edge_case_rows = [
        dict(
            zip(
                sample.column_names,
                (-index, inbox_folder, file_name, datetime(2026, 9, 1), payload),
            )
        )
        for index, (inbox_folder, file_name, payload) in enumerate(_FILES, 1)
    ]
    files = pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
    )
    pq.write_table(files, out_dir / "inbox_files.parquet")
    return str(out_dir)
