"""Tests for decoding individual files. The corrupt files are synthetic."""

import csv
import io
import subprocess
import sys
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from quaybook.operators import comparison
from quaybook.sources import decoding, inbox
from quaybook.sources.decoding import SEPARATORS, decode_file
from tests.support.build import make_workbook


def decode_cells(file_name: str, payload: bytes) -> dict[int, list]:
    return {
        row_no: cells for _, _, _, row_no, cells, _ in decode_file(file_name, payload)
    }


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.text('ab é",;|\t\n\r\x00', max_size=5), min_size=2, max_size=4),
        max_size=5,
    ),
    st.sampled_from(SEPARATORS),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from(["utf-8", "utf-8-sig"]),
)
def test_csv_round_trip(records, separator, line_end, encoding):
    records = [["first", "second"], *records]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator=line_end).writerows(records)

    expected = {
        row_no: [cell or None for cell in cells]
        for row_no, cells in enumerate(records, 1)
        if any(cells)
    }
    assert decode_cells("export.CSV", buffer.getvalue().encode(encoding)) == expected


def test_csv_edge_cases():
    assert decode_cells("a.csv", b"a;b,c\nx;y") == {1: ["a;b", "c"], 2: ["x;y"]}
    assert decode_cells("a.csv", b'a,b\n\n1\r2,3" pipe\r\n') == {
        1: ["a", "b"],
        3: ["1\r2", '3" pipe'],
    }
    assert decode_cells("a.csv", b"\n" + b"x" * 200_000) == {1: [], 2: ["x" * 200_000]}


def test_workbook_cell_types():
    shared_strings = "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c t="b"><v>1</v></c>'
        '<c t="str"><f>A1</f><v>result</v></c><c t="e"><v>#N/A</v></c><c><v>1.50</v></c><c s="1"/>'
        '<c t="inlineStr"><is><t> a_x000D_ </t></is></c></row>'
        '<row><c r="AA2"><v>7</v></c></row>'
    )
    assert decode_cells("a.xlsx", make_workbook({"S": rows_xml}, shared_strings)) == {
        1: ["rich text", None, "TRUE", "result", "#N/A", "1.50", None, " a_x000D_ "],
        2: [None] * 26 + ["7"],
    }


def test_workbook_dates():
    serials = [
        (1, "45355"),
        (2, "45355.5"),
        (2, "45355.9999999"),
        (3, "59"),
        (3, "61"),
        (4, "45355"),
        (1, "9e9"),
    ]
    row_xml = (
        "<row>"
        + "".join(f'<c s="{style}"><v>{serial}</v></c>' for style, serial in serials)
        + "</row>"
    )
    expected = [
        "2024-03-04",
        "2024-03-04 12:00:00",
        "2024-03-05",
        "1900-02-28",
        "1900-03-01",
        "45355",
        "9e9",
    ]

    assert decode_cells("a.xlsm", make_workbook({"S": row_xml}))[1] == expected
    assert (
        decode_cells(
            "a.xlsx",
            make_workbook({"S": row_xml}, options='<workbookPr date1904="1"/>'),
        )[1][0]
        == "2028-03-05"
    )


def test_preserves_sheet_position_after_empty_sheet():
    payload = make_workbook({"Empty": [], "Data": [["h"], [], [1], [2]]})
    assert list(decode_file("a.xlsx", payload, headers_only=True)) == [
        (2, "Data", 2, 1, ["h"], None)
    ]


@pytest.mark.parametrize(
    ("name", "payload"),
    [
        ("empty.csv", b""),
        ("mark.csv", b"\xef\xbb\xbf"),
        ("latin.csv", "a;é".encode("latin-1")),
        ("old.xls", b"\xd0\xcf\x11\xe0"),
        ("cut.xlsx", make_workbook({"S": [["a"]]})[:-40]),
        ("second sheet.xlsx", make_workbook({"Fine": [["a"]], "Broken": "<row><c>"})),
        ("strings.xlsx", make_workbook({"S": '<row><c t="s"><v>5</v></c></row>'})),
        ("far.xlsx", make_workbook({"S": '<row><c r="ZZZZZZZ1"><v>5</v></c></row>'})),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_file_yields_only_an_error_record(name, payload):
    ((*content, error),) = decode_file(name, payload)
    assert error and not any(content)


def test_executor_code_runs_without_package_installed(tmp_path):
    pickled_functions = cloudpickle.dumps(
        (inbox.decoding.decode_file, comparison.day_pairing.pair_days)
    )
    script = """
import pickle, sys
sys.modules["quaybook"] = None
decode, pair = pickle.load(sys.stdin.buffer)
print(next(decode("a.csv", b"x"))[4], list(pair([], 3)))"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_functions,
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.strip() == b"['x'] []", result.stderr


def test_column_index_is_computed_once_per_column():
    sheet = [["a", None, "c"]] * 50
    with patch.object(decoding, "reduce", wraps=decoding.reduce) as reduce_spy:
        assert decode_cells("book.xlsx", make_workbook({"Sheet": sheet})) == dict(
            enumerate(sheet, 1)
        )
    assert reduce_spy.call_count == 2
