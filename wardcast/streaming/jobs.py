"""Resumable streaming jobs. Each stores its output table and checkpoint under one directory.

No job uses a watermark: records arrive months late, and each must still count in its own period.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, max_by, struct, to_date, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wardcast.functions import confusion
from wardcast.models.base import CompactModel, score_all
from wardcast.operators.splitting import Sites
from wardcast.runtime import SESSION_DEFAULTS, STATE_STORE
from wardcast.sources import deliveries
from wardcast.sources.outputs import write_table
from wardcast.sources.tables import ADMISSIONS_SCHEMA
from wardcast.streaming.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``read`` callable that returns its output table."""

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 minute"``."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def _build_upsert_job(
    agg_df: DataFrame, keys: Sequence[str], job_dir: str, name: str
) -> StreamJob:
    """Build a job that upserts a streaming aggregation, keeping the latest row for each key.

    State is kept on disk unless the session configures a different state store.
    """
    conf = agg_df.sparkSession.conf
    conf.set(STATE_STORE, conf.get(STATE_STORE, SESSION_DEFAULTS[STATE_STORE]))
    value_struct = struct(*agg_df.drop(*keys).columns, "batch_id")

    def get_latest_per_key(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*keys).agg(
            max_by(value_struct, "batch_id").alias("newest")
        )
        return latest_df.select(*keys, "newest.*")

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("long"))

    schema = add_batch_id(agg_df, 0).schema
    table = KeyedTable(
        agg_df.sparkSession, f"{job_dir}/{name}", schema, get_latest_per_key
    )
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(
            add_batch_id(batch_df, batch_id), batch_id
        )
    )
    return StreamJob(writer, job_dir, lambda: table.read().drop("batch_id"))


def monthly_rates(
    admissions_df: DataFrame, job_dir: str, sites: Sites = Sites()
) -> StreamJob:
    """Maintain the outcome rate per study site and month, with one state row per group."""
    month = expr(
        "coalesce(date_format(admitted_on, 'yyyy-MM'), 'unknown') AS admission_month"
    )
    rates_df = (
        admissions_df.filter(sites.in_study())
        .groupBy(sites.column, month)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(label = 1) AS n_positive"),
            expr("count_if(label IS NULL) AS n_unlabelled"),
        )
        .withColumn("positive_rate", expr("n_positive / n_rows"))
    )
    return _build_upsert_job(
        rates_df, [sites.column, "admission_month"], job_dir, "monthly_rates"
    )


def daily_metrics(scores_df: DataFrame, job_dir: str) -> StreamJob:
    """Maintain daily accuracy and calibration metrics per model, deduplicating on ``score_id``.

    Duplicates can arrive at any time, so the state retains every ID seen. Use the RocksDB state
    store, as ``build_session`` does, to keep that state off the heap.
    """
    is_valid = confusion.has_score() & confusion.has_prediction()
    entries_df = scores_df.select(
        "score_id",
        "model",
        to_date("scored_at").alias("scored_on"),
        *(
            when(is_valid, col(name)).alias(name)
            for name in ("label", "score", "prediction")
        ),
    )
    metrics_df = (
        entries_df.dropDuplicates(["score_id"])
        .groupBy("model", "scored_on")
        .agg(
            expr("count(*) AS n_entries"),
            *confusion.confusion_counts(),
            expr("avg(int(label = prediction)) AS accuracy"),
            expr("avg(score) AS mean_score"),
            expr("avg(label) AS observed_rate"),
            avg(confusion.squared_error()).alias("brier"),
        )
    )
    return _build_upsert_job(
        metrics_df, ["model", "scored_on"], job_dir, "daily_metrics"
    )


def upsert_records(
    lines_df: DataFrame, job_dir: str, schema: StructType = ADMISSIONS_SCHEMA
) -> StreamJob:
    """Upsert the latest version of each delivered record and write each batch's ``rejected_lines``.

    Versions are merged in the output table, so the stream is stateless.
    """

    def get_valid_records(parsed_df: DataFrame) -> DataFrame:
        valid_df = deliveries.valid_records(parsed_df, "line_id", "exported_at")
        return valid_df.withColumn("n_versions", expr("1L"))

    parsed_df = deliveries.parse_lines(lines_df, schema)
    table = KeyedTable(
        lines_df.sparkSession,
        f"{job_dir}/records",
        get_valid_records(parsed_df).schema,
        deliveries.newest_versions,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = deliveries.parse_lines(batch_df, schema).persist()
        try:
            rejected_df = deliveries.rejected_lines(parsed_df)
            write_table(rejected_df, f"{job_dir}/rejected_lines", f"{batch_id:012d}")
            table.upsert(get_valid_records(parsed_df), batch_id)
        finally:
            parsed_df.unpersist()

    return StreamJob(
        lines_df.writeStream.foreachBatch(write_batch), job_dir, table.read
    )


def append_scores(
    df: DataFrame, models: Mapping[str, CompactModel], job_dir: str
) -> StreamJob:
    """Score incoming rows with every model and append the results to an exactly-once file sink."""
    scores_df = score_all(models, df)
    path = f"{job_dir}/scores"
    writer = scores_df.writeStream.format("parquet").option("path", path)
    reader = df.sparkSession.read.schema(scores_df.schema)
    return StreamJob(writer, job_dir, lambda: reader.parquet(path))
