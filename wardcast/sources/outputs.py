"""Write Parquet tables, lossless CSV and reports tagged with a run id.

Each writer takes a directory and an output name, and overwrites only that output.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardcast.functions.columns import quoted, union_all
from wardcast.runtime import checkpoint, map_concurrently, output_folder
from wardcast.sources.storage import is_complete

# RFC 4180 quoting, with whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def child_path(parent_dir: str, name: str) -> str:
    """Build an output path, rejecting names that could resolve to ``parent_dir`` or outside it."""
    if not re.fullmatch(r"[^\W_][\w .-]*", name):
        raise ValueError(
            f"{name!r} cannot name an output; use letters, digits and ' ._-'"
        )
    return f"{parent_dir}/{name}"


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    path = child_path(output_dir, name)
    df.write.mode("overwrite").parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(
    df: DataFrame,
    output_dir: str,
    name: str,
    keep_empty_strings: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Write CSV with a header, one file per task, and return a DataFrame that reads it back.

    Nulls are written as empty fields. Empty strings are written as a pair of quotes, or as nulls
    if ``keep_empty_strings`` is false.
    """
    path = child_path(output_dir, name)
    empty_value = '""' if keep_empty_strings else ""
    options = CSV_OPTIONS | {"encoding": encoding}
    df.write.mode("overwrite").options(**options, emptyValue=empty_value).csv(path)
    # The reader treats any string equal to nullValue as null, so use a unique sentinel.
    reader = df.sparkSession.read.schema(df.schema).option(
        "nullValue", uuid.uuid4().hex
    )
    return reader.options(**options, multiLine=True).csv(path)


def write_summary_csv(report_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a small summary (a few rows per model, site or feature) as a single sorted CSV file."""
    sorted_df = report_df.repartition(1).sortWithinPartitions(
        *map(quoted, report_df.columns)
    )
    return write_csv(sorted_df, output_dir, name)


@dataclass(frozen=True)
class Run:
    """Write a run's outputs to a directory named by its run id, adding a ``run_id`` column to each.

    Other runs are unaffected. Rerunning with the same run id overwrites each output in full.
    """

    spark: SparkSession
    folder: str
    run_id: str

    @classmethod
    def start(
        cls, spark: SparkSession, output: str | None, run_id: str | None = None
    ) -> Run:
        """Start a run with a generated id, or resume the run identified by ``run_id``."""
        run_id = (
            run_id
            or f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}"
        )
        return cls(spark, child_path(output_folder(spark, output), run_id), run_id)

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("run_id", lit(self.run_id))

    def report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Write a summary as CSV and return a DataFrame that reads it back."""
        return write_summary_csv(self._stamped(report_df), self.folder, name).drop(
            "run_id"
        )

    def report_per_split(self, name: str, report_df: DataFrame) -> DataFrame:
        """Write a summary as one CSV report per ``split``, named ``<name>_<split>``."""
        report_df = checkpoint(report_df)

        def write_split(split: str) -> DataFrame:
            suffix = re.sub(r"[^a-z0-9]", lambda match: f"-{ord(match[0]):x}-", split)
            return self.report(
                f"{name}_{suffix}", report_df.filter(col("split") == split)
            )

        splits = [row.split for row in report_df.select("split").distinct().collect()]
        return (
            union_all(map_concurrently(self.spark, write_split, splits))
            if splits
            else report_df
        )

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        return write_table(self._stamped(df), self.folder, name, partition_by).drop(
            "run_id"
        )

    def read(self, name: str) -> DataFrame:
        """Read a table written by this run."""
        return self.spark.read.parquet(child_path(self.folder, name)).drop("run_id")

    def has(self, name: str) -> bool:
        """Return whether this run has finished writing the named table."""
        return is_complete(self.spark, child_path(self.folder, name))

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and write a table, or reuse it if an earlier attempt of this run completed it."""
        return self.read(name) if self.has(name) else self.table(name, build())
