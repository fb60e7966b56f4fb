"""Tests for reading exports across compression codecs and text encodings. The corrupt files are synthetic."""

import bz2
import gzip

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quaybook.errors import ConfigError, InputError
from quaybook.sources import inbox
from quaybook.sources.exports import load_delimited
from quaybook.sources.plain_text import as_plain_text
from tests.support.compare import rows, values
from tests.test_delimited import session_with_split_size, write_files

TEXT = 'Client;Échéance\r\n"Œuvre; fils";5 €\r\n\r\n"two\r\nlines";\r\n'


def test_records_match_regardless_of_codec_encoding_and_file_name(spark, tmp_path):
    content = TEXT.encode("cp1252")
    files = {
        "plain.csv.gz": content,
        "deep/er/_gzip.csv": gzip.compress(content),
        "members.csv.gz": gzip.compress(content[:20]) + gzip.compress(content[20:]),
        "a b%20.bz2": bz2.compress(content),
        ".zstd": pa.compress(content, "zstd", asbytes=True),
        "lz4": pa.compress(content, "lz4", asbytes=True),
        "both.gz": gzip.compress(TEXT.encode("utf-16")),
    }
    files |= {
        encoding: f"\ufeff{TEXT}".encode(encoding)
        for encoding in ("utf-8", "utf-16-le", "utf-16-be", "utf-32-le")
    }
    folder = write_files(
        tmp_path,
        files
        | {
            "empty.gz": gzip.compress(b""),
            "empty.bz2": bz2.compress(b""),
            "empty": b"",
        },
    )
    actual = values(
        load_delimited(spark, folder, encoding="cp1252"),
        "file_path",
        "row_no",
        "Client",
        "Échéance",
    )

    records = [(2, "Œuvre; fils", "5 €"), (4, "two\r\nlines", None)]
    assert actual == [(name, *record) for name in sorted(files) for record in records]
    assert all(
        (tmp_path / name).read_bytes() == content for name, content in files.items()
    )


def test_single_compressed_file_is_parsed_in_parallel(spark, tmp_path):
    records = [(row_no, f"😀é\n{row_no}" * 6) for row_no in range(2, 30_000)]
    text = "number;remark\n" + "".join(
        f'{number};"{remark}"\n' for number, remark in records
    )
    folder = write_files(
        tmp_path, {"big.csv.gz": gzip.compress(text.encode("utf-16"), 1)}
    )
    actual = rows(
        load_delimited(session_with_split_size(spark, "256k"), folder).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert values(actual, "row_no", "remark") == records
    assert len({row["task"] for row in actual}) > 6


def test_corrupt_files_are_reported_and_plain_files_are_read_in_place(spark, tmp_path):
    valid_gzip = gzip.compress(TEXT.encode() * 500)
    files = {
        "cut.gz": valid_gzip[:-9],
        "flipped.gz": valid_gzip[:-8] + bytes(8),
        "half.csv": TEXT.encode("utf-16")[:-1],
        "latin.gz": gzip.compress(TEXT.encode("cp1252")),
        "plain.csv": "BZh9;b\n1;2",
    }
    files_df = inbox.list_files(spark, write_files(tmp_path, files))
    text_files = {file.path: file for file in as_plain_text(files_df, "UTF8").collect()}

    assert {
        name: (file.problem or "").partition(":")[0]
        for name, file in text_files.items()
    } == {
        "cut.gz": "the gzip data is damaged",
        "flipped.gz": "the gzip data is damaged",
        "half.csv": "the file is not valid UTF-16",
        "latin.gz": "the file is not valid UTF-8",
        "plain.csv": "",
    }
    assert text_files["plain.csv"].root_uri == files_df.head().root_uri
    with pytest.raises(InputError, match="cut.gz.*damaged"):
        load_delimited(spark, tmp_path)
    with pytest.raises(ConfigError, match="not a text encoding"):
        as_plain_text(files_df, "base64")
