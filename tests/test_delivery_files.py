"""Test CSV file ingestion: multiline records, malformed quoting, encodings and any column order."""

from __future__ import annotations

import csv
import random

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows
from wardcast.queries.deliveries import load_delivery_files
from wardcast.runtime import create_local_dataframe
from wardcast.sources.csv_files import UnreadableInputError, split_files

FILE_SCHEMA = "file_name string, encoding string, content binary"
# Next state of a sequential RFC 4180 parser after a quote, a comma and any other character.
STATE_TRANSITIONS = {
    "start": ("quoted", "start", "plain"),
    "plain": ("broken", "start", "plain"),
    "quoted": ("closed", "quoted", "quoted"),
    "closed": ("quoted", "start", "broken"),
    "broken": ("broken", "broken", "broken"),
}


def parse_records_sequentially(text: str) -> dict[int, str]:
    lines = text.split("\n")
    records = {1: lines[0].removesuffix("\r")}
    start = 1
    while start < len(lines):
        state = "start"
        for end in range(start, len(lines)):
            for char in lines[end].removesuffix("\r"):
                state = STATE_TRANSITIONS[state]['",'.find(char)]
            if state != "quoted":
                break
        end = start if state in ("quoted", "broken") else end
        records[start + 1] = "\n".join(lines[start : end + 1]).removesuffix("\r")
        start = end + 1
    return records


def test_split_files_matches_sequential_parser(spark, monkeypatch):
    monkeypatch.setattr("wardcast.sources.csv_records.BUCKET_LINES", 5)
    # The inputs are intentionally malformed.
    rng = random.Random(0)
    fragments = ['"', '"', ",", "a", "\n", "\n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(120)] + [
        "h\n" + '"\n' * 25
    ]
    files = [
        (str(i), "UTF-16LE", text.encode("utf-16le")) for i, text in enumerate(texts)
    ]
    records_df = split_files(create_local_dataframe(spark, files, FILE_SCHEMA))
    assert sorted(
        records_df.select("file_name", "line_no", "line_text").collect()
    ) == sorted(
        (str(i), *record)
        for i, text in enumerate(texts)
        for record in parse_records_sequentially(text).items()
    )


def test_decode_error_includes_file_name(spark):
    files_df = create_local_dataframe(
        spark, [("a.csv", "UTF-8", b""), ("b.csv", "GB18030", b"\xff")], FILE_SCHEMA
    )
    with pytest.raises(UnreadableInputError, match="b.csv is not valid GB18030"):
        split_files(files_df)


def test_empty_file_returns_no_rows_but_empty_directory_raises(spark, tmp_path):
    with pytest.raises(UnreadableInputError, match="No CSV files"):
        load_delivery_files(spark, "", files=str(tmp_path))
    (tmp_path / "a.csv").touch()
    assert load_delivery_files(spark, "", files=str(tmp_path)).collect() == []


def test_every_record_is_loaded_by_header_or_rejected(spark, small_data, tmp_path):
    loaded = load_delivery_files(spark, small_data, str(tmp_path / "table")).toArrow()
    valid = {(row["file_id"], row["line_no"]): row for row in loaded.to_pylist()}
    rejected = pq.read_table(tmp_path / "table" / "rejected_lines").to_pylist()
    rejected = {(row["file_id"], row["line_no"]): row["line_text"] for row in rejected}
    assert len(rejected) < 0.03 * len(valid)
    assert any("\n" in (row["note"] or "") for row in valid.values())

    files = pq.read_table(f"{small_data}/delivery_files.parquet").to_pylist()
    for file in files:
        content = file["content"].decode(file["encoding"])
        records = parse_records_sequentially(content.removeprefix("\ufeff"))
        column_names = records.pop(1).split(",")
        for line_no, text in records.items():
            if row := valid.pop((file["file_id"], line_no), None):
                fields = dict(zip(column_names, next(csv.reader([text])), strict=True))
                assert row["row_id"] == int(fields["row_id"])
                assert row["note"] in (fields.get("note"), None)
            elif text.strip(" "):
                assert rejected.pop((file["file_id"], line_no)) == text
    assert not valid and not rejected

    largest_file = max(
        files, key=lambda file: (file["encoding"] != "UTF-8", len(file["content"]))
    )
    csv_path = tmp_path / "sent.csv"
    csv_path.write_bytes(largest_file["content"])
    from_disk_df = load_delivery_files(
        spark, "", None, str(csv_path), largest_file["encoding"]
    )
    expected = loaded.filter(loaded["file_id"].to_numpy() == largest_file["file_id"])
    assert_same_rows(
        from_disk_df.drop("file_id").toArrow(), expected.drop_columns("file_id")
    )
