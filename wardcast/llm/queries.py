"""Predefined jobs that apply each text operator to a directory of corpus tables.

The tables are ``documents``, ``labels``, ``benchmark`` and ``pages``, all stored as Parquet. When
an operator returns texts or ids, the job reports their digests so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    lit,
    log1p,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    trim,
)

from wardcast.llm.bpe import ByteBpe
from wardcast.llm.decontamination import measure_contamination
from wardcast.llm.exact_duplicates import mark_copies
from wardcast.llm.frames import resolve_tokenizer_path, text_or_empty
from wardcast.llm.html_text import extract_text
from wardcast.llm.inverted_index import InvertedIndex
from wardcast.llm.near_duplicates import cluster_near_duplicates
from wardcast.llm.repeated_passages import RepeatedPassages
from wardcast.llm.sharding import KdTree
from wardcast.llm.token_counts import UnigramVocabulary, count_tokens
from wardcast.llm.toxicity import TOXICITY_THRESHOLD, ToxicityTagger
from wardcast.sources.tables import read_table

BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
DEFAULT_NUM_SHARDS = 24


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def trained_tagger(spark: SparkSession, data_dir: str) -> ToxicityTagger:
    """Train a toxicity tagger on three quarters of the labels, holding out the rest."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return ToxicityTagger.fit(read_table(spark, data_dir, "documents"), labels)


def token_digests(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the token count and digests of the ids and text for each ``ByteBpe.decode`` row."""
    return decoded.select(
        "doc_id",
        expr("octet_length(ids) DIV 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and report the toxic spans."""
    tagged = trained_tagger(spark, data_dir).tag(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return tagged.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "spans"
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Partition documents into equal-sized shards by language, length and line count."""
    documents = read_table(spark, data_dir, "documents")
    size = octet_length(text_or_empty())
    line_breaks = size - octet_length(replace(text_or_empty(), lit("\n")))
    tree = KdTree.fit(
        documents, ["lang", log1p(size), log1p(line_breaks)], shards=num_shards
    )
    manifest = tree.manifest(
        documents, ["doc_id", crc32(text_or_empty()).alias("text_crc32")]
    )
    shard_exprs = ["'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"]
    return manifest.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page, preserving the text layout."""
    return extract_text(read_table(spark, data_dir, "pages"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of direct links."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model: str = SENTENCEPIECE_FILE
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(resolve_tokenizer_path(model))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = BPE_FILE
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning token counts and digests."""
    bpe = ByteBpe.load(spark, resolve_tokenizer_path(tokenizer))
    return token_digests(bpe.round_trip(read_table(spark, data_dir, "documents")))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which member of its exact-duplicate group is kept."""
    marked = mark_copies(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching items."""
    index = InvertedIndex.build(read_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    cleaned = RepeatedPassages.find(
        read_table(spark, data_dir, "documents")
    ).remove_repeats()
    normalized_text = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)
