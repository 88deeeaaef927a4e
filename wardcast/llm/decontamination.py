"""Detect benchmark contamination in training documents using the inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from wardcast.llm.frames import text_or_empty, exclude_documents
from wardcast.llm.inverted_index import InvertedIndex, extract_terms

WINDOW_WORDS = 10


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Build a phrase query per word n-gram; an item shorter than ``ngram_size`` is one query."""
    items = benchmark.select("item_id", extract_terms(text_or_empty()).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, ngram_size))
    return items.select(
        col("item_id").alias("query_id"), explode(ngrams).alias("terms")
    )


def measure_contamination(
    index: InvertedIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed row's n-gram overlap with a benchmark of ``item_id`` and ``text``.

    Returns one row per indexed row, including duplicates and null ids, with ``doc_id``,
    ``n_words``, ``n_hit`` (words covered by any n-gram match), ``item_ids`` (sorted strings) and
    ``contaminated``. Null and empty texts on either side have no words, and texts are not
    truncated. Items sharing an id count once, and items with a null id contribute to ``n_hit`` but
    not ``item_ids``. An empty benchmark matches nothing, and an empty index returns no rows. Other
    columns are ignored, regardless of name.
    """
    matches = index.search(build_benchmark_ngrams(benchmark, ngram_size), slop)
    entry_window = Window.partitionBy("entry").orderBy("start")
    preceding_rows = entry_window.rowsBetween(Window.unboundedPreceding, -1)
    newly_covered = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_rows)), lit(0)
    )
    hits = (
        matches.withColumn("newly_hit", newly_covered)
        .groupBy("entry")
        .agg(
            F.sum("newly_hit").alias("n_hit"), collect_set("query_id").alias("item_ids")
        )
    )
    return (
        index.entries()
        .join(hits, "entry", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce(sort_array("item_ids"), array()).alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents matching any benchmark n-gram, including all rows sharing their ``doc_id``."""
    index = InvertedIndex.build(documents)
    return exclude_documents(
        documents, index.search(build_benchmark_ngrams(benchmark, ngram_size), slop)
    )
