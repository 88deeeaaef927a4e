"""Read CSV files of any size and encoding into a DataFrame of numbered lines.

A record with multiline quoted fields becomes a single row, numbered by its first line.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    spark_partition_id,
    split,
    struct,
    try_validate_utf8,
)
from pyspark.sql.types import StructType

from wardcast.functions.columns import quoted
from wardcast.operators.ordering import BUCKET, running_sums
from wardcast.runtime import checkpoint, shuffle_partitions
from wardcast.sources.csv_records import join_quoted_lines
from wardcast.sources.deliveries import header_text, infer_types, with_fields


class UnreadableInputError(ValueError):
    """Raised when CSV input is missing, is incorrectly encoded or has inconsistent headers."""


def _resolve_codec(encoding: str) -> str:
    try:
        codec = codecs.lookup(encoding).name.removesuffix("-sig")
    except LookupError as error:
        raise UnreadableInputError(f"Unknown encoding {encoding!r}") from error
    if codec in ("utf-16", "utf-32"):
        raise UnreadableInputError(f"Name the byte order: {encoding}LE or {encoding}BE")
    return codec


def _decode(content: bytes | None, encoding: str | None) -> str | None:
    try:
        return str(content, encoding)
    except (UnicodeDecodeError, LookupError, TypeError):
        return None


def _decode_udf() -> Callable[..., Column]:
    @arrow_udf("string")
    def decode(contents: pa.Array, encodings: pa.Array) -> pa.Array:
        return pa.array(
            map(_decode, contents.to_pylist(), encodings.to_pylist()), pa.string()
        )

    return decode


def _decoded(raw_bytes: Column, codec: str) -> Column:
    """Decode a line, returning null if its bytes are invalid in the given encoding.

    JVM decoding is used only where it cannot raise, because its errors do not identify the file.
    """
    if codec == "utf-8":
        return try_validate_utf8(raw_bytes.cast("string"))
    if codec == "iso8859-1":
        return F.decode(raw_bytes, "ISO-8859-1")
    return _decode_udf()(raw_bytes, lit(codec))


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read the files at ``path`` as lines, using each file's modification time as ``exported_at``.

    ``line_id`` numbers all lines from 1, ordered by that time, file name and position. Large
    files are read and numbered in parallel.
    """
    codec = _resolve_codec(encoding)
    # The reader only splits bytes on the line separator, so it only needs the separator's encoding.
    separator_encoding = (
        codec.replace("-le", "le").replace("-be", "be") if "utf" in codec else "utf-8"
    )
    try:
        raw_df = spark.read.options(lineSep="\n", encoding=separator_encoding).text(
            path
        )
    except AnalysisException as error:
        raise UnreadableInputError(
            f"Cannot read CSV input at {path}: {error}"
        ) from error
    if not raw_df.inputFiles():
        raise UnreadableInputError(f"No CSV files at {path}")

    decoded_df = raw_df.select(
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("exported_at"),
        col("_metadata.file_path").alias("file_name"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        _decoded(col("value").cast("binary"), codec).alias("line_text"),
    )
    order_cols = ["exported_at", "file_name", "place"]
    partitioned_df = decoded_df.repartitionByRange(
        shuffle_partitions(spark), *order_cols
    )
    partitioned_df = checkpoint(
        partitioned_df.withColumn("range_no", spark_partition_id())
    )
    if invalid_row := partitioned_df.filter("line_text IS NULL").first():
        raise UnreadableInputError(f"{invalid_row.file_name} is not valid {encoding}")

    lines_df = partitioned_df
    for counter_col, keys in {"line_id": [], "line_no": ["file_name"]}.items():
        bucketed_df = lines_df.withColumns(
            {BUCKET: col("range_no"), counter_col: lit(1)}
        )
        lines_df = running_sums(bucketed_df, keys, struct(*order_cols), [counter_col])
    lines_df = lines_df.selectExpr(
        "line_id_running AS line_id",
        "file_name",
        "line_no_running AS line_no",
        "exported_at",
        "line_text",
    )
    return join_quoted_lines(checkpoint(lines_df))


def split_files(files_df: DataFrame) -> DataFrame:
    """Explode a DataFrame of whole files into lines, keeping each file's other columns.

    Each input row has a unique ``file_name``, binary ``content`` and its ``encoding``.
    """
    text = _decode_udf()("content", "encoding")
    metadata_cols = [name for name in files_df.columns if name != "content"]
    lines_df = files_df.select(
        *metadata_cols, posexplode_outer(split(text, "\n")).alias("at", "line_text")
    )
    lines_df = lines_df.withColumn("line_no", col("at") + 1).drop("at")
    n_partitions = shuffle_partitions(files_df.sparkSession)
    lines_df = checkpoint(lines_df.repartition(n_partitions, "file_name", "line_no"))
    if invalid_row := lines_df.filter("line_text IS NULL").first():
        raise UnreadableInputError(
            f"{invalid_row.file_name} is not valid {invalid_row.encoding}"
        )
    return join_quoted_lines(lines_df.drop("encoding"))


def infer_schema(lines_df: DataFrame) -> StructType:
    """Infer the schema, taking column names from the shared header and types from all records."""
    headers_df = lines_df.filter("line_no = 1").select(header_text().alias("line_text"))
    distinct_headers = with_fields(headers_df).select("_fields").distinct().take(2)
    column_names = distinct_headers[0][0] if len(distinct_headers) == 1 else None
    if (
        not column_names
        or None in column_names
        or len(set(column_names)) < len(column_names)
    ):
        raise UnreadableInputError(
            "All files must share one header of distinct, non-empty names"
        )
    columns = sorted(infer_types(lines_df, column_names).collect())
    ddl_fields = (
        f"{quoted(column.column_name)} {column.inferred_type}" for column in columns
    )
    return StructType.fromDDL(", ".join(ddl_fields))
