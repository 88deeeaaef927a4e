"""Cross join two tables in bounded-size blocks, without shuffling the resulting pairs."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from wardcast.runtime import create_local_dataframe

# Maximum number of streamed-side partitions read by one task.
RUN_PARTITIONS = 32


def repartition_round_robin(
    df: DataFrame, key: str, counts: dict[int, int], partition_col: str
) -> DataFrame:
    """Hash key ``k``'s rows into ``counts[k]`` partitions; ``partition_col`` IDs follow key order."""
    ranges = zip(counts, counts.values(), accumulate(counts.values(), initial=0))
    ranges_df = create_local_dataframe(
        df.sparkSession, ranges, f"{key} long, _count long, _first long"
    )
    partition_id = col("_first") + pmod(
        xxhash64(lit(partition_col), "row_id"), "_count"
    )
    assigned_df = df.join(broadcast(ranges_df), key).withColumn(
        partition_col, partition_id.cast("int")
    )
    return assigned_df.drop("_count", "_first").repartitionById(
        sum(counts.values()), partition_col
    )


def partition_as_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a ``repartition_round_robin`` partition as one Arrow table, or nothing if empty."""
    if non_empty_batches := list(filter(len, batches)):
        yield pa.Table.from_batches(non_empty_batches)


def serialize_row(**fields) -> pa.RecordBatch:
    """Build a single-row record batch, pickling every non-integer field."""
    return pa.record_batch(
        {
            name: [value if isinstance(value, int) else pickle.dumps(value)]
            for name, value in fields.items()
        }
    )


def deserialize_field(field: pa.BinaryScalar):
    """Deserialize a field pickled by ``serialize_row``."""
    return pickle.loads(field.as_buffer())


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Yield each row as a dict of Arrow scalars, without copying the field data."""
    for batch in batches:
        yield from (dict(zip(batch.schema.names, row)) for row in zip(*batch.columns))


def tiles(streamed_df: DataFrame, buffered_df: DataFrame) -> DataFrame:
    """Cross join two checkpointed tables, reading their stored partitions without a shuffle.

    Each task buffers one ``buffered_df`` partition and scans a group of ``streamed_df`` partitions.
    """
    n_partitions = max(ceil(streamed_df.rdd.getNumPartitions() / RUN_PARTITIONS), 1)
    return streamed_df.coalesce(n_partitions).crossJoin(
        buffered_df.hint("shuffle_replicate_nl")
    )
