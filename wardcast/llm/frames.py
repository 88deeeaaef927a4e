"""DataFrame helpers and Spark settings shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from wardcast.runtime import broadcast_if_small, checkpoint_to_parquet, ship_package
from wardcast.sources.storage import is_complete, is_directory

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure_session(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size unless one is configured."""
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "8m")


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty(name))


def select_id_and_text(documents: DataFrame, text: Column | None = None) -> DataFrame:
    """Configure the session and select ``doc_id`` and ``text`` (``text_or_empty`` by default)."""
    configure_session(documents.sparkSession)
    text = text_or_empty() if text is None else text
    return documents.select(col("doc_id").cast("long"), text.alias("text"))


@contextmanager
def _use_staging_settings(spark: SparkSession) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name) for name in STAGING_SETTINGS}
    try:
        for name, value in STAGING_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def staged(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and let Spark clean up upstream shuffle files.

    A multi-step job then only needs disk space for its largest step, and losing an executor
    recomputes at most the current step.
    """
    with _use_staging_settings(df.sparkSession):
        return checkpoint_to_parquet(df)


def load_or_build_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table a previous run completed under ``path``, or create it with ``build``.

    Each attempt writes to its own directory (``attempt-1`` and so on), so nothing is overwritten.
    """
    for attempt_dir in (f"{path}/attempt-{attempt}" for attempt in count(1)):
        if is_complete(spark, attempt_dir):
            break
        if not is_directory(spark, attempt_dir):
            df = build()
            with _use_staging_settings(spark):
                df.write.parquet(attempt_dir)
            break
    return spark.read.parquet(attempt_dir)


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``rejected``, using a null-safe anti join."""
    rejected_ids = staged(
        rejected.select(col("doc_id").alias("rejected_id")).distinct()
    )
    join_condition = documents["doc_id"].eqNullSafe(rejected_ids["rejected_id"])
    return documents.join(broadcast_if_small(rejected_ids), join_condition, "left_anti")


def make_group_udf(
    function: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Bind arguments like ``partial``, with the hints ``applyInArrow`` uses to infer UDF type."""

    def apply(group: pa.Table) -> pa.Table:
        return function(*args, group)

    return apply


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file, resolving relative paths against ``TOKENIZER_DIR``."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
