"""Tests for CSV loading and export, using Python's csv module as a reference and round-trip checks."""

import csv
import io
import math
import random
import re
from contextlib import contextmanager

import pandas as pd
import pytest
from pricewright.schemas import TABLE_SCHEMAS
from pricewright.sources.exports import read_csv, write_reject_log
from tests.helpers import read_csv_rows

COLUMNS = ("sample_id", "catalog_content", "image_link", "price", "brand")

# Synthetic input files with deliberately malformed content.
SAMPLE_CSV_FILES = {
    "dirty.csv": b'sample_id,catalog_content,price\n1,"two\nlines, ""quoted""",2.5\n2,long,1,\n\n3,short\nx,NA,N/A\n',
    "latin.csv": b"price,note,sample_id,catalog_content\r\n 1e1 ,-, 4 ,caf\xe9\r\n\r\n1,,5,caf\xc3\xa9",
    "marked.csv": '﻿"sample_id",brand\n6, Ölmühle \n6, Ölmühle \n7,"null"\n8,5" pipe\n""\n'.encode(),
    "header.csv": b"sample_id,price\n",
    "empty.csv": b"",
}


def reference_parse_csv(content: bytes) -> tuple[str, list[str], list[list[str]]]:
    try:
        encoding, text = "UTF-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "ISO-8859-1", content.decode("latin-1")
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    return encoding, header, records


def reference_audit(files: dict[str, bytes]) -> list[tuple]:
    rows = []
    for name, content in sorted(files.items()):
        encoding, header, records = reference_parse_csv(content)
        skipped_count = sum(len(record) > len(header) for record in records)
        padded_count = sum(len(record) < len(header) for record in records)
        passes_strict_read = encoding == "UTF-8" and bool(header) and not skipped_count
        rows.append(
            (
                name,
                encoding,
                header,
                len(records),
                skipped_count,
                padded_count,
                passes_strict_read,
            )
        )
    return rows


def create_files_df(spark, files: dict[str, bytes]):
    return spark.createDataFrame(list(files.items()), TABLE_SCHEMAS["catalog_files"])


def write_files(path, files: dict[str, bytes]) -> str:
    path.mkdir()
    for name, content in files.items():
        (path / name).write_bytes(content)
    return str(path)


@contextmanager
def blocks_of(spark, max_partition_bytes: int):
    spark.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_strict_read_fails_on_malformed_record(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"bad.csv": b"sample_id,price\n1,2,3\n"})
    with pytest.raises(Exception, match="bad.csv"):
        read_csv(spark, input_dir, "sample_id bigint, price double").collect()


def test_reject_log_is_created_only_for_rejects_and_clears_stale_rows(spark, tmp_path):
    log_path = tmp_path / "log"
    rejects_df = spark.createDataFrame([(1, "a,b")], "sample_id bigint, reason string")
    write_reject_log(rejects_df.limit(0), str(log_path))
    assert not log_path.exists()
    write_reject_log(rejects_df, str(log_path))
    assert read_csv_rows(log_path, ["sample_id", "reason"]) == [
        {"sample_id": "1", "reason": "a,b"}
    ]
    write_reject_log(rejects_df.limit(0), str(log_path))
    assert read_csv_rows(log_path, ["sample_id", "reason"]) == []
