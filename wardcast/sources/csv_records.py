"""Merge physical CSV lines into records when a quoted field spans multiple lines.

A record with malformed quoting ends at its first line, so an unmatched quote cannot consume the
rest of the file. Although that rule is sequential, each line can be classified independently as
opening, closing or continuing a quoted field, so files of any size can be parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    left,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from wardcast.operators.ordering import BUCKET, running_sums
from wardcast.runtime import broadcast_if_small, checkpoint

BUCKET_LINES = 1 << 16

# RFC 4180 quoting. Possessive quantifiers prevent stack overflows on long text fields.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_OPENS_QUOTE = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_CONTINUES_QUOTE = rf'\A{_QUOTED_CONTENT}(?:",(?:{_FIELD},)*+"{_QUOTED_CONTENT})?\z'
_CLOSES_QUOTE = rf'\A{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?\z'


def _number_lines(df: DataFrame, **kwargs) -> DataFrame:
    bucketed_df = df.withColumns(
        {BUCKET: expr(f"line_no div {BUCKET_LINES}"), "one": lit(1)}
    )
    return running_sums(bucketed_df, ["file_name"], col("line_no"), ["one"], **kwargs)


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``first_line`` and ``last_line`` for each multiline record."""
    text = col("line_text")
    boundaries_df = lines_df.filter(
        (col("line_no") > 1) & text.contains('"') & ~text.rlike(_CONTINUES_QUOTE)
    )
    quote_flags = {
        "opens": text.rlike(_OPENS_QUOTE),
        "closes": text.rlike(_CLOSES_QUOTE),
    }
    boundaries_df = boundaries_df.withColumns(quote_flags).select(
        "file_name", "line_no", *quote_flags
    )
    candidate_spans_df = (
        _number_lines(checkpoint(boundaries_df), peek=struct("line_no", "closes"))
        .filter("opens AND following.closes")
        .selectExpr(
            "file_name",
            "line_no",
            "one_running AS turn",
            "following.line_no AS last_line",
        )
    )
    # A line that closes one record cannot open the next, so keep every other span in a chain.
    chain_window = Window.partitionBy("file_name", expr("turn - one_running")).orderBy(
        "turn"
    )
    return (
        _number_lines(checkpoint(candidate_spans_df))
        .withColumn("place", row_number().over(chain_window))
        .filter("place % 2 = 1")
        .selectExpr("file_name", "line_no AS first_line", "last_line")
    )


def join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Merge lines into one row per record, taking the other columns from the record's first line.

    The input must be materialised and have ``file_name``, ``line_no`` and ``line_text``, with any
    trailing carriage return still present. Line breaks within a record are preserved.
    """
    span_lines_df = _find_multiline_spans(lines_df).selectExpr(
        "file_name", "first_line", "explode(sequence(first_line, last_line)) AS line_no"
    )
    tagged_df = lines_df.join(
        broadcast_if_small(checkpoint(span_lines_df)), ["file_name", "line_no"], "left"
    )
    other_cols = [name for name in lines_df.columns if name != "line_no"]
    multiline_df = (
        tagged_df.filter("first_line IS NOT NULL")
        .groupBy("file_name", "first_line")
        .agg(sort_array(collect_list(struct("line_no", *other_cols))).alias("parts"))
        .select(
            col("parts")[0].withField("line_text", array_join("parts.line_text", "\n"))
        )
        .toDF("record")
        .select("record.*")
    )
    records_df = (
        tagged_df.filter("first_line IS NULL")
        .select(*lines_df.columns)
        .unionByName(multiline_df)
    )
    text = col("line_text")
    trimmed_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return records_df.withColumn("line_text", trimmed_text)
