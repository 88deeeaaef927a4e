"""Exact deduplication using counting quotient filters and byte comparison.

Each partition counts short text fingerprints in one filter per fingerprint range, and the filters
are then merged by range. A text whose fingerprint occurs once is unique. The remaining candidates
are grouped by their bytes, so a hash collision adds a comparison but never drops a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wardcast.functions.columns import quoted, union_all
from wardcast.llm.frames import make_group_udf, staged, text_or_empty
from wardcast.llm.quotient_filter import FILTER_SCHEMA, QuotientFilter
from wardcast.operators.lookups import join_lookup
from wardcast.runtime import ship_package, shuffle_partitions, task_slots

SPARE_BITS = 12
FINGERPRINTS_PER_RANGE = 1 << 20
BATCHES_PER_FILTER = 100
SKEWED_GROUP_THRESHOLD = 256
ROWS_PER_SALT = 32


def _count_partition(range_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator:
    while chunk := list(islice(batches, BATCHES_PER_FILTER)):
        all_fingerprints = np.concatenate(
            [batch["fingerprint"].to_numpy() for batch in chunk]
        )
        fingerprints, counts = np.unique(all_fingerprints, return_counts=True)
        range_ids, suffixes = np.divmod(fingerprints, 1 << range_bits)
        boundaries = np.flatnonzero(np.diff(range_ids, prepend=-1, append=-1))
        filters = [
            {"range": range_ids[start]}
            | QuotientFilter.build(
                suffixes[start:end], counts[start:end], range_bits
            )._asdict()
            for start, end in pairwise(boundaries)
        ]
        yield pa.RecordBatch.from_pylist(filters)


def _find_duplicate_fingerprints(range_bits: int, filters: pa.Table) -> pa.Table:
    partial_filters = [
        QuotientFilter(**row) for row in filters.drop_columns("range").to_pylist()
    ]
    suffixes, counts = QuotientFilter.merge(partial_filters).items()
    fingerprints = filters["range"][0].as_py() << range_bits | suffixes
    return pa.table(
        {"fingerprint": fingerprints[counts > 1], "copies": counts[counts > 1]}
    )


def _fingerprint_rows(df: DataFrame, spare_bits: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``fingerprint``, and the count (``copies``) of each duplicate one."""
    row_count = df.count()
    range_count = max(task_slots(df.sparkSession), row_count // FINGERPRINTS_PER_RANGE)
    prefix_bits = (range_count - 1).bit_length()
    total_bits = min(max(row_count.bit_length() + spare_bits, prefix_bits + 2), 62)
    range_bits = total_bits - prefix_bits
    df = df.withColumn(
        "fingerprint", shiftrightunsigned(xxhash64(text_or_empty()), 64 - total_bits)
    )
    duplicate_counts = (
        df.select("fingerprint")
        .mapInArrow(
            partial(_count_partition, range_bits), f"range long, {FILTER_SCHEMA}"
        )
        .groupBy("range")
        .applyInArrow(
            make_group_udf(_find_duplicate_fingerprints, range_bits),
            "fingerprint long, copies long",
        )
    )
    return df, staged(duplicate_counts)


def _verify_duplicates(candidates: DataFrame) -> DataFrame:
    """Confirm duplicates in small fingerprint groups by comparing their text bytes."""
    window = Window.partitionBy("fingerprint", text_or_empty().cast("binary")).orderBy(
        desc("doc_id")
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_columns = {
        "keep_id": F.max("doc_id").over(full_window),
        "group_size": count("*").over(full_window),
    }
    return candidates.withColumns(
        group_columns | {"kept": row_number().over(window) == 1}
    )


def _verify_duplicates_salted(candidates: DataFrame) -> DataFrame:
    """Confirm duplicates in skewed groups using map-side aggregation and a salted join."""
    num_salts = least(
        ceil(col("copies") / ROWS_PER_SALT),
        lit(shuffle_partitions(candidates.sparkSession)),
    )
    content = text_or_empty().cast("binary")
    groups = (
        candidates.groupBy("fingerprint", "copies", content.alias("content"))
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .withColumn("group_salt", explode(sequence(lit(0), num_salts - 1)))
        .drop("fingerprint", "copies")
    )
    # Salt by doc_id so that all rows tied for keep_id land in the same window partition.
    salted = candidates.withColumn("salt", pmod(xxhash64("doc_id"), num_salts))
    join_condition = (col("salt") == col("group_salt")) & (content == col("content"))
    window = Window.partitionBy("group_salt", "content").orderBy(desc("doc_id"))
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (
        row_number().over(window) == 1
    )
    return salted.join(groups.hint("merge"), join_condition).withColumn("kept", is_kept)


def _flag_duplicates(documents: DataFrame, spare_bits: int) -> DataFrame:
    """Return ``doc_id``, ``text``, the dedup columns and a struct of non-text columns, ``others``."""
    ship_package(documents.sparkSession)
    other_columns = struct(
        *(quoted(name) for name in documents.columns if name != "text")
    )
    df = documents.select("doc_id", "text", other_columns.alias("others"))
    fingerprinted, duplicate_counts = _fingerprint_rows(df, spare_bits)
    is_skewed = col("copies") > SKEWED_GROUP_THRESHOLD
    with_counts = join_lookup(
        fingerprinted, duplicate_counts, ["fingerprint"], "copies", "left"
    )
    skewed = join_lookup(
        fingerprinted, duplicate_counts.filter(is_skewed), ["fingerprint"], "copies"
    )

    unique_defaults = {
        "keep_id": col("doc_id"),
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    unique = with_counts.filter(col("copies").isNull()).withColumns(unique_defaults)
    parts = (
        unique,
        _verify_duplicates(with_counts.filter(~is_skewed)),
        _verify_duplicates_salted(skewed),
    )
    return union_all(part.select(*df.columns, *unique_defaults) for part in parts)


def mark_copies(documents: DataFrame, spare_bits: int = SPARE_BITS) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with ``keep_id``, ``group_size`` and ``kept``.

    Texts of any length are compared byte for byte, and null equals the empty string. Exactly one
    row per duplicate group is kept, one with the largest ``doc_id``; null ids sort lowest. Fully
    identical rows count as duplicates too. Empty input produces empty output. About one unique text
    in ``2 ** spare_bits`` is a false positive that needs a byte comparison. Other columns are
    ignored regardless of their names.
    """
    return _flag_duplicates(documents, spare_bits).drop("others")


def drop_copies(documents: DataFrame, spare_bits: int = SPARE_BITS) -> DataFrame:
    """Deduplicate by text, returning the rows ``mark_copies`` keeps with all columns unchanged."""
    columns = [
        col(name) if name == "text" else col("others")[name].alias(name)
        for name in documents.columns
    ]
    return _flag_duplicates(documents, spare_bits).filter("kept").select(*columns)
