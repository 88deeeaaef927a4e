"""Ingest, validate, merge and export cohort records as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.columns import pack_numeric_features
from wardcast.operators.splitting import Sites
from wardcast.plans import cohort
from wardcast.runtime import output_folder
from wardcast.sources import deliveries
from wardcast.sources.csv_files import read_lines, split_files
from wardcast.sources.tables import ADMISSIONS_SCHEMA, read_table


def csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Load ``export_lines``, or CSV ``files`` if given, into a typed table; quarantine bad rows."""
    if files:
        lines_df = read_lines(spark, files, encoding)
    else:
        lines_df = read_table(spark, data_dir, "export_lines")
    return pack_numeric_features(cohort.ingest(lines_df, output_folder(spark, output)))


def load_delivery_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Load whole CSV files, each with its own column order, into one typed table.

    Reads ``delivery_files`` by default, where each row is a file with its own encoding. If given,
    the ``files`` path is read instead, and ``file_id`` is the global ID of each file's first line.
    Quoted fields may span lines, and invalid records are quarantined.
    """
    if files:
        lines_df = read_lines(spark, files, encoding).selectExpr(
            "line_id - line_no + 1 AS file_id",
            "file_name",
            "int(line_no) AS line_no",
            "line_text",
        )
    else:
        lines_df = split_files(read_table(spark, data_dir, "delivery_files"))
    records_df = cohort.ingest_by_header(lines_df, output_folder(spark, output))
    return pack_numeric_features(records_df.drop("file_name"))


def csv_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and count its lines by validation status."""
    return deliveries.check_files(
        read_table(spark, data_dir, "export_lines"), ADMISSIONS_SCHEMA
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered column's type, with counts that explain any fallback to string."""
    return deliveries.infer_types(
        read_table(spark, data_dir, "export_lines"), ADMISSIONS_SCHEMA.names
    )


def csv_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sites: Sites = Sites(),
) -> DataFrame:
    """Write the study sites' admissions as CSV and return the records read back from the files."""
    admissions_df = read_table(spark, data_dir, "admissions")
    return pack_numeric_features(
        cohort.export(admissions_df, output_folder(spark, output), sites)
    )


def csv_handover(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoding: str = "UTF-16LE",
) -> DataFrame:
    """Round-trip the study's admissions through CSV export and ingest in a partner's encoding."""
    output_dir = output_folder(spark, output)
    cohort.export(
        read_table(spark, data_dir, "admissions"), output_dir, encoding=encoding
    )
    return csv_ingest(
        spark, data_dir, output_dir, f"{output_dir}/cohort", encoding
    ).drop("line_id")


def merge_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert deliveries into admissions; a late-arriving file never overwrites a newer one."""
    admissions_df = read_table(spark, data_dir, "admissions")
    lines_df = read_table(spark, data_dir, "export_lines")
    return pack_numeric_features(
        cohort.merge(admissions_df, lines_df, output_folder(spark, output))
    )
