"""Test CSV parsing, reading and writing. The malformed lines and edge-case notes are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.types import StructType
from wardcast.runtime import create_local_dataframe
from wardcast.sources.csv_files import UnreadableInputError, infer_schema, read_lines
from wardcast.sources.outputs import child_path, write_csv
from wardcast.sources.tables import EXPORT_LINES_SCHEMA, read_table

RECORD_SCHEMA = "row_id long, grade int, dose double, day date, note string"
LONG_NOTE = 'a""b,' * 20_000
LINES = {
    "row_id,grade,dose,day,note": "skipped",
    "   ": "skipped",
    '1, +2 ,"1e3", 2024-02-29 ," a,""b""\\ "': (
        1,
        2,
        1000.0,
        date(2024, 2, 29),
        ' a,"b"\\ ',
    ),
    '2,NA,"nan",,""': (2, None, None, None, None),
    "3,-2147483648,.5,NULL, NA": (3, -2147483648, 0.5, None, " NA"),
    f'4,0,5.,,"{LONG_NOTE}"': (4, 0, 5.0, None, LONG_NOTE.replace('""', '"')),
    "5,1,1,": "bad_shape",
    "5,1,1,,,": "bad_shape",
    '5,1,1,,a"b': "bad_shape",
    '5,1,1,,"open': "bad_shape",
    '5,1,1,,"a"b': "bad_shape",
    '5,1,1,,a,"': "bad_shape",
    "N/A,word,1,,": "no_id",
    "5,2147483648,1,,": "bad_value",
    "5,1.0,1,,": "bad_value",
    "5, ,1,,": "bad_value",
    "5,\t1,1,,": "bad_value",
    "5,1,1e999,,": "bad_value",
    "5,1,Infinity,,": "bad_value",
    "5,1,1d,,": "bad_value",
    "5,+,1,,": "bad_value",
    "5,1e1,1,,": "bad_value",
    "5,1.,1,,": "bad_value",
    "5,1,1 2,,": "bad_value",
    "5,1,.,,": "bad_value",
    "5,1,1e,,": "bad_value",
    '"6"," 07 ", -1.5E-2 ,,': (6, 7, -0.015, None, None),
    "5,1,1,2023-02-29,": "bad_value",
    "5,1,1,2023-2-1,": "bad_value",
}


def make_export_lines_df(spark, lines, days=None):
    days = days or [1] * len(lines)
    rows = [
        (line_no, "a.csv", line_no, datetime(2024, 1, day), text)
        for line_no, (text, day) in enumerate(zip(lines, days), 1)
    ]
    return create_local_dataframe(spark, rows, EXPORT_LINES_SCHEMA.toDDL())


def test_write_csv_overwrites_output_and_round_trips_strings_and_doubles(
    spark, tmp_path
):
    fragments = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "\0", "院", "NA"]
    notes = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(fragments, repeat=size)
    ]
    rows = [
        (i, 1 / (i + 3), note, note) for i, note in enumerate([*notes, "", LONG_NOTE])
    ]
    rows.append((len(rows), None, None, None))
    df = create_local_dataframe(
        spark, rows, "row_id long, dose double, cause string, note string"
    )
    write_csv(df.limit(3), str(tmp_path), "cohort")
    assert sorted(map(tuple, write_csv(df, str(tmp_path), "cohort").collect())) == rows


def test_unreadable_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(UnreadableInputError, match="Cannot read"):
        read_lines(spark, str(tmp_path / "absent"))
    (tmp_path / "a.csv").write_bytes("id\nbrûlure".encode("latin-1"))
    with pytest.raises(UnreadableInputError, match="a.csv is not valid UTF-8"):
        read_lines(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "_hidden", "*"])
def test_child_path_rejects_unsafe_output_names(name):
    with pytest.raises(ValueError, match="cannot name an output"):
        child_path("folder", name)
