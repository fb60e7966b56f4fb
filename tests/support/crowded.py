"""Generate random tracker and ledger data with low-cardinality values to force conflicts between all matching rules."""

import random
import shutil
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.rough import TABLES

_VESSELS = [None, "", *(f"SHIP {number}" for number in range(150))]
_DAYS = [date(2023, 12, 29) + timedelta(offset) for offset in range(20)]
_NUMBERS = [f"900000{tens}{units}" for tens in "0123" for units in "012"]
_AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.01", "1", "1.01", "100", "101", "200", "-100", "-1")
]


def write_high_collision_copy(data_dir: str, output_dir: Path) -> str:
    """Copy the sample tables to ``output_dir``, replacing the tracker and ledger with high-collision random data."""
    chance = random.Random(7)
    row_factories = {
        "claim_tracker": _random_tracker_line,
        "ledger_notes": _random_ledger_note,
    }
    for name in TABLES:
        source = f"{data_dir}/{name}.parquet"
        target = output_dir / f"{name}.parquet"
        if name in row_factories:
            rows = [
                {"row_id": row_id, **row_factories[name](chance)}
                for row_id in chance.sample(range(9999), 900)
            ]
            pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(source)), target)
        else:
            shutil.copyfile(source, target)
    return str(output_dir)


def _random_vessel(chance: random.Random) -> str | None:
    """Sample a vessel from a distribution skewed towards the start of the list."""
    return _VESSELS[int(len(_VESSELS) * chance.random() ** 2)]


def _random_tracker_line(chance: random.Random) -> dict:
    return {
        "file_rank": chance.choice([1, 1, 2, 3]),
        "sheet": chance.choice(["DEM", "DEM", "DEM", "Claims"]),
        "vessel": _random_vessel(chance),
        "bl_text": " - ".join(
            f"{day:%d/%m/%Y}"
            for day in chance.choices(_DAYS[::3], k=chance.choice([1, 1, 2]))
        ),
        "claim_type": chance.choice(
            [
                "Demurrage",
                "demurrage",
                "Despatch",
                "Despatch, demurrage",
                "Discount",
                None,
            ]
        ),
        "amount_text": chance.choice(["100", "100", "200", "0", None]),
        "cited_text": " ".join(
            chance.choices(
                [*_NUMBERS, "90000009", "99999999"], k=chance.choice([0, 0, 1, 3])
            )
        ),
        "status_text": chance.choice(["PAID", "pending", "NOT YET STARTED", None]),
        "delivery_mode": chance.choice(["FOB", "CFR", None]),
        "client": chance.choice(["A", "a ", "B", ""]),
        "sales_region": chance.choice(["East", "West", None]),
    }


def _random_ledger_note(chance: random.Random) -> dict:
    return {
        "doc_no": chance.choice(_NUMBERS),
        "doc_type": chance.choice(["ZDS", "ZDS", "ZDP", "ZG2"]),
        "vessel": _random_vessel(chance),
        "bl_date": chance.choice(_DAYS),
        "amount": chance.choice(_AMOUNTS),
        "balance": chance.choice(_AMOUNTS),
        "created": chance.choice(_DAYS[::6]),
        "client": chance.choice(["A", "B", None]),
        "due_date": chance.choice([*_DAYS, None]),
        "paid_date": chance.choice([*_DAYS, None]),
        "run_date": date(2024, 7, 8),
        "imo": str(chance.randrange(3000)),
    }
