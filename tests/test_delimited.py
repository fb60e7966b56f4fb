"""Tests for reading delimited files in input splits. The malformed files are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from quaybook.errors import ConfigError, InputError
from quaybook.relational.packing import repartition_by_bytes
from quaybook.sources import inbox
from quaybook.sources.delimited import DelimitedFiles
from quaybook.sources.exports import load_delimited, read_delimited
from tests.support import build
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    executed_plan,
    rows,
    values,
)


def session_with_split_size(spark, split_size):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    return session


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def make_malformed_files(count):
    """Generate mostly malformed CSV files with randomly placed quotes, plus fixed edge cases."""
    rng = random.Random(0)
    tokens = [*'"";;,\n\n\ra\\é😀\x00 ', '""', "\r\n", '";"', "\ufeff", "\u2028"]
    files = {
        f"{i}.csv": "".join(rng.choices(tokens, k=rng.randrange(60))).encode()
        for i in range(count)
    }
    edge_cases = [
        b"",
        b"\n\n",
        b'"',
        b';"',
        b'a\n""\n";',
        b"a;b\n" * 9 + b"\xff",
        b"\xef\xbb\xbf",
        b'a\n"' + b"x\n" * 40,
    ]
    return files | {f"odd {i}.csv": content for i, content in enumerate(edge_cases)}


@pytest.mark.parametrize("split_bytes", [2, 9, 1000])
def test_split_read_matches_whole_file_read_for_any_split_size(
    spark, tmp_path, split_bytes
):
    files_df = inbox.list_files(spark, write_files(tmp_path, make_malformed_files(150)))
    whole_df = inbox.decode(files_df)
    split_reader = DelimitedFiles(files_df, split_bytes=split_bytes)

    columns = ("file_name", "row_no", "data_rows", "cells")
    has_cell = "size(array_compact(cells)) > 0"
    expected = collect_by_key(
        whole_df.filter(has_cell).selectExpr("file_name || row_no AS key", *columns),
        "key",
    )
    assert (
        collect_by_key(
            split_reader.records()
            .filter(has_cell)
            .selectExpr("file_name || row_no AS key", *columns),
            "key",
        )
        == expected
    )
    assert values(split_reader.problems(), "file_name") == values(
        inbox.unreadable_files(whole_df), "file_name"
    )
    assert len(expected) > 400


@pytest.mark.parametrize("headers_only", [False, True])
def test_inbox_split_decoding_matches_whole_file_decoding(
    spark, tmp_path, headers_only
):
    files = {f"d/{name}": content for name, content in make_malformed_files(40).items()}
    files["d/book.xlsx"] = build.make_workbook({"S": [["a"], [1]]})

    def decode_for_comparison(source_df, **options):
        decoded_df = inbox.decode(source_df, headers_only=headers_only, **options)
        return decoded_df.withColumns(
            {"cells": F.to_json("cells"), "problem": F.isnull("problem")}
        )

    for source_df in (
        build.make_inbox(spark, files),
        inbox.list_files(spark, write_files(tmp_path, files)),
    ):
        assert_same_rows(
            decode_for_comparison(source_df, whole_csv_bytes=20),
            decode_for_comparison(source_df),
        )


def test_large_file_is_read_in_parallel_and_preserves_row_numbers(spark, tmp_path):
    rng, buffer = random.Random(1), io.StringIO()
    remarks = [
        "",
        "plain",
        " padded ",
        'say "no"',
        "a;b",
        "two\r\nlines",
        "\\",
        '"\n"',
        "long\n" * 3000,
    ]
    records = [
        [] if i % 7 == 0 else [str(i), rng.choices(remarks, [200] * 8 + [1])[0]]
        for i in range(2, 20_000)
    ]
    csv.writer(buffer, delimiter=";").writerows([["number", "remark"], *records])
    loaded_df = load_delimited(
        session_with_split_size(spark, "16k"),
        write_files(tmp_path, {"_big.csv": buffer.getvalue()}),
        ";",
    )
    actual_rows = rows(loaded_df.withColumn("task", F.spark_partition_id()))

    assert values(actual_rows, "row_no", "number", "remark") == [
        (int(r[0]), r[0], r[1] or None) for r in records if r
    ]
    assert len({row["task"] for row in actual_rows}) > 15
    assert "Generate" not in executed_plan(loaded_df).partition("Exchange")[2]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("separator", [None, ";"])
def test_read_options_apply_regardless_of_file_name(
    spark, tmp_path, separator, multiline
):
    names = ["x.csv", "_x.csv", ".x.csv", "x", "a=1/[x] %20.txt"]
    folder = write_files(
        tmp_path,
        dict.fromkeys(names, 'Name, first, last;Sum\nAcme, Inc;1,5\n"two\nlines";2\n'),
    )
    expected_fields = ("Acme, Inc", "1,5") if separator else ("Acme", " Inc;1", "5")
    actual_rows = (
        load_delimited(spark, folder, separator, multiline)
        .drop("file_name", "surplus_cells")
        .collect()
    )

    rows_by_file = [
        sorted(tuple(row)[1:] for row in actual_rows if row.file_path == name)
        for name in names
    ]
    assert rows_by_file == [rows_by_file[0]] * len(names)
    assert rows_by_file[0][0] == (2, *expected_fields) and len(rows_by_file[0]) == (
        2 if multiline else 3
    )


@pytest.mark.parametrize("separator", [*"\\^]| a§", "😀"])
def test_supports_arbitrary_separator_characters(spark, tmp_path, separator):
    folder = write_files(tmp_path, {"x.csv": 'x?y\n"1?2"?3'.replace("?", separator)})
    assert rows(read_delimited(spark, folder, separator)) == [
        {"row_id": 1, "x": f"1{separator}2", "y": "3"}
    ]


def test_merges_schemas_by_header_without_dropping_fields(spark, tmp_path):
    files = {
        "1.csv": "a,b,,A,row_no\n1,2,3,4,5,6,7\n,,\n\n8",
        "2.csv": "\ufeffB|c.`d`|a\r\n9|10|11\r\n",
        "3.csv": "",
        "_SUCCESS": "done",
        ".1.csv.crc": b"\xff",
        "~$1.csv": b"\xff",
    }
    loaded_df = load_delimited(spark, write_files(tmp_path, files)).drop("file_path")

    assert (
        loaded_df.columns
        == "file_name row_no a b column_3 A_4 own_row_no c.`d` surplus_cells".split()
    )
    assert sorted(map(tuple, loaded_df.collect())) == [
        ("1.csv", 2, "1", "2", "3", "4", "5", None, ["6", "7"]),
        ("1.csv", 3, *[None] * 7),
        ("1.csv", 5, "8", *[None] * 6),
        ("2.csv", 2, "11", "9", None, None, None, "10", None),
    ]


def test_reads_files_with_same_name_from_multiple_paths(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"b/x.csv": "n\n3", "a/x.csv": "n\n1\n2", "c/x.csv": "", "d": "n,row_id\n1,9"},
    )
    combined_df = read_delimited(spark, [f"{folder}/b/x.csv", f"{folder}/a/x.csv"])
    assert values(combined_df, "row_id", "n") == [(1, "1"), (2, "2"), (3, "3")]
    assert rows(read_delimited(spark, f"{folder}/c")) == []
    assert rows(read_delimited(spark, f"{folder}/d")) == [{"n": "1", "row_id": 9}]


def test_reports_invalid_encoding_invalid_separator_and_missing_file(spark, tmp_path):
    folder = write_files(
        tmp_path, {"fine.csv": "a\n1", "latin.csv": "a\né".encode("latin-1")}
    )
    with pytest.raises(InputError, match="latin.csv.*UTF-8"):
        load_delimited(spark, folder)
    with pytest.raises(ConfigError, match="one character"):
        load_delimited(spark, folder, '"')
    missing_df = inbox.list_files(spark, f"{folder}/fine.csv").withColumn(
        "path", F.lit("gone.csv")
    )
    assert values(
        inbox.unfetched_files(inbox.decode(missing_df, whole_csv_bytes=0)), "file_name"
    ) == [("fine.csv",)]


def test_repartition_by_bytes_balances_partition_sizes(spark):
    sizes = [30_000_000] * 3 + [100_000] * 300
    splits_df = spark.createDataFrame(list(enumerate(sizes)), "piece int, size long")
    partition_sizes = (
        repartition_by_bytes(splits_df, "size", ["piece"])
        .groupBy(F.spark_partition_id())
        .sum("size")
        .collect()
    )
    assert (
        len(partition_sizes) == 4
        and max(size for _, size in partition_sizes) < 1.1 * sum(sizes) / 4
    )
