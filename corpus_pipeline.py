"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the remaining documents and the corpus table directory.
All stages except the last are filters that leave every column unchanged. Null text is treated as
empty, text is never truncated, and empty input produces empty output. Exact deduplication keeps
one of each set of duplicate rows. The first two stages filter individual rows; the next two keep
or drop all rows that share a ``doc_id``, including a null one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardcast.llm.bpe import ByteBpe
from wardcast.llm.decontamination import drop_contaminated
from wardcast.llm.exact_duplicates import drop_copies
from wardcast.llm.frames import staged, load_or_build_table, resolve_tokenizer_path
from wardcast.llm.near_duplicates import drop_near_copies
from wardcast.llm.queries import BPE_FILE, token_digests, trained_tagger
from wardcast.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return trained_tagger(spark, sf_dir).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ``doc_id``."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (5-gram Jaccard similarity >= 0.8)."""
    return drop_near_copies(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and encode/decode round-trip digests."""
    bpe = ByteBpe.load(spark, resolve_tokenizer_path(BPE_FILE))
    return token_digests(bpe.round_trip(docs), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding_and_decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each result as Parquet.

    If ``output`` is set, each result is saved there under the stage name, and rerunning an
    interrupted job resumes after the last completed stage. Use a new ``output`` for new input.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        build = partial(stage, spark, docs, sf_dir)
        docs = (
            load_or_build_table(spark, f"{output}/{name}", build)
            if output
            else staged(build())
        )
    return docs
