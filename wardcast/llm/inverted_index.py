"""A positional inverted index stored as a Parquet table, with phrase and proximity search.

Each corpus partition is split locally into segments of a few megabytes, so building the index
needs no shuffle. A row holds the positions of one term in one segment, which bounds row size even
for the most frequent term. Each segment also has a row with a null term that lists its documents.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    xxhash64,
)

from wardcast.llm.frames import select_id_and_text, configure_session, staged
from wardcast.llm.words import (
    TokenizedTexts,
    build_byte_table,
    from_byte_arrays,
    to_byte_arrays,
    lengths_to_offsets,
    concat_ranges,
    chunk_by_size,
    slice_batches,
)
from wardcast.operators.lookups import join_lookup
from wardcast.runtime import broadcast_if_small, compute_partitions, ensure_parallelism

WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
SEGMENT_BYTES = 1 << 23
BLOCK_PHRASES = 100_000
CANDIDATES_PER_BATCH = 1 << 20
POSITION_BITS = 32
SENTINEL_POSITION = 1 << 31

_WORD_ALPHABET = build_byte_table(WORD_CHARACTER)
_INDEX_SCHEMA = (
    "segment long, term string, frequency long, gaps binary, "
    "doc_ids array<long>, lengths array<long>"
)


def extract_terms(text: Column) -> Column:
    """Tokenize a text column using the same normalization as the index."""
    lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(f"{WORD_CHARACTER}+"), 0)


def _build_index_batch(segment: int, count: int, **columns) -> pa.RecordBatch:
    int_list_type = pa.list_(pa.int64())
    column_types = {"term": pa.string(), "frequency": pa.int64(), "gaps": pa.binary()}
    column_types |= {"doc_ids": int_list_type, "lengths": int_list_type}
    null_columns = {
        name: pa.nulls(count, dtype) for name, dtype in column_types.items()
    }
    return pa.record_batch(
        {"segment": np.full(count, segment)} | null_columns | columns
    )


def _build_postings(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, limit=segment_bytes):
        tokens = TokenizedTexts(pc.ascii_lower(batch["text"]), _WORD_ALPHABET)
        segment = batch["entry"][0].as_py()
        doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
        yield _build_index_batch(
            segment, 1, doc_ids=doc_ids, lengths=pa.array([tokens.counts])
        )

        frequencies = np.bincount(tokens.codes)
        offsets = lengths_to_offsets(frequencies)
        postings = np.sort(
            tokens.codes.astype(np.int64) << POSITION_BITS | np.arange(len(tokens))
        )
        positions = postings.astype("<u4")
        gaps = np.diff(positions, prepend=np.uint32(0))
        gaps[offsets[:-1]] = positions[offsets[:-1]]
        posting_columns = {
            "frequency": frequencies,
            "gaps": from_byte_arrays(gaps, offsets),
        }
        yield _build_index_batch(
            segment, len(frequencies), term=tokens.vocabulary, **posting_columns
        )


class _PostingLists:
    """The posting lists of one segment. Unknown terms map to a trailing empty list."""

    def __init__(self, rows: pa.Table):
        self.terms = rows["term"].combine_chunks()
        self.frequencies = np.append(rows["frequency"].to_numpy(), 0)
        self.firsts = lengths_to_offsets(self.frequencies)[:-1]
        prefix_sums = lengths_to_offsets(to_byte_arrays(rows["gaps"])[0].view("<u4"))
        self.positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self.firsts], self.frequencies
        )
        term_ids = np.repeat(np.arange(len(self.firsts)), self.frequencies)
        self._keys = np.append(
            term_ids << POSITION_BITS | self.positions, np.iinfo(np.int64).max
        )

    def numbers(self, terms: pa.ChunkedArray) -> np.ndarray:
        """Return each term's id, which is the index of its posting list."""
        term_ids = pc.index_in(terms, self.terms).fill_null(len(self.terms))
        return term_ids.to_numpy().astype(np.int64)

    def seek(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or ``SENTINEL_POSITION``."""
        base = term_ids << POSITION_BITS
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base + positions)] - base,
            SENTINEL_POSITION,
        )


def _find_phrase_matches(
    postings: _PostingLists, phrases: pa.ChunkedArray, slop: int
) -> Iterator[tuple]:
    """Yield batches of matches as arrays of phrase indices, start positions and end positions."""
    lengths = pc.list_value_length(phrases).to_numpy()
    offsets = lengths_to_offsets(lengths)[:-1]
    term_ids = postings.numbers(pc.list_flatten(phrases))
    by_frequency = np.lexsort(
        (postings.frequencies[term_ids], np.repeat(offsets, lengths))
    )
    rarest_terms = term_ids[by_frequency[offsets]]
    for chunk in chunk_by_size(
        postings.frequencies[rarest_terms] * (slop + 1), CANDIDATES_PER_BATCH
    ):
        counts = postings.frequencies[rarest_terms[chunk]]
        phrase_idx = np.repeat(np.arange(chunk.start, chunk.stop), counts)
        start = postings.positions[
            concat_ranges(postings.firsts[rarest_terms[chunk]], counts)
        ]
        start = (
            start
            - (by_frequency[offsets] - offsets)[phrase_idx]
            - np.arange(slop + 1)[:, None]
        )
        candidates = np.unique((phrase_idx << POSITION_BITS | start)[start >= 0])
        phrase_idx, start = np.divmod(candidates, 1 << POSITION_BITS)

        max_length = lengths[chunk].max()
        for rank in range(1, max_length):
            term_idx = by_frequency[
                offsets[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
            ]
            min_position = start + term_idx - offsets[phrase_idx]
            within_slop = (
                postings.seek(term_ids[term_idx], min_position) <= min_position + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]

        # Each term is within slop of its expected position, but term order still needs checking.
        end = np.where(
            postings.seek(term_ids[offsets[phrase_idx]], start) == start,
            start + 1,
            SENTINEL_POSITION,
        )
        for term_offset in range(1, max_length):
            active = np.flatnonzero(lengths[phrase_idx] > term_offset)
            end[active] = (
                postings.seek(
                    term_ids[offsets[phrase_idx[active]] + term_offset], end[active]
                )
                + 1
            )
        is_match = end - start <= lengths[phrase_idx] + slop
        yield phrase_idx[is_match], start[is_match], end[is_match]


def _search_segment(slop: int, probes: pa.Table, rows: pa.Table) -> pa.Table:
    metadata = rows.filter(pc.is_null(rows["term"]))
    doc_offsets = lengths_to_offsets(pc.list_flatten(metadata["lengths"]).to_numpy())
    match_batches = [np.zeros((3, 0), np.int64)]
    if len(probes):
        match_batches += _find_phrase_matches(
            _PostingLists(rows.filter(pc.is_valid(rows["term"]))), probes["terms"], slop
        )
    matches = np.hstack(match_batches)
    doc_idx = np.searchsorted(doc_offsets, matches[1], "right") - 1
    within_doc = matches[2] <= doc_offsets[doc_idx + 1]
    (phrase_idx, start, end), doc_idx = matches[:, within_doc], doc_idx[within_doc]
    return pa.table(
        {
            "entry": metadata["segment"][0].as_py() + doc_idx,
            "doc_id": pc.list_flatten(metadata["doc_ids"]).take(doc_idx),
            "query_id": probes["query_id"].take(phrase_idx),
            "start": start - doc_offsets[doc_idx],
            "end": end - doc_offsets[doc_idx],
        }
    )


@dataclass(frozen=True)
class InvertedIndex:
    """The stored postings of a corpus. Each indexed row has a unique surrogate key, ``entry``."""

    table: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str | None = None) -> InvertedIndex:
        """Index every word of ``text`` into a new table at ``path`` (shared storage by default).

        Every row gets an entry, including duplicates and rows with no words or a null id.
        """
        texts = ensure_parallelism(select_id_and_text(documents))
        entries = texts.withColumn("entry", monotonically_increasing_id())
        rows = entries.mapInArrow(
            partial(_build_postings, SEGMENT_BYTES), _INDEX_SCHEMA
        )
        if path is None:
            return cls(staged(rows))
        rows.write.parquet(path, compression="zstd")
        return cls.load(documents.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> InvertedIndex:
        """Load an index written by ``build``."""
        configure_session(spark)
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    def entries(self) -> DataFrame:
        """Return ``entry``, ``doc_id`` and ``n_words`` for every indexed row."""
        exploded = self.table.select(
            "segment", posexplode(arrays_zip("doc_ids", "lengths"))
        )
        return exploded.selectExpr(
            "segment + pos AS entry", "col.doc_ids AS doc_id", "col.lengths AS n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of each phrase, given as ``query_id`` and ``terms`` columns.

        The terms must appear in order within one document, with at most ``slop`` other words
        between them in total. Each match has ``entry``, ``doc_id``, ``query_id`` as a string,
        ``start`` (the first term's word position) and the smallest exclusive ``end``. Phrases are
        deduplicated per query, and an empty phrase matches nothing.

        A phrase is routed only to segments containing its rarest term. There its posting lists are
        shifted by their offsets in the phrase and intersected, shortest first. Phrases are split
        into blocks, so a task holds one segment and one block at a time regardless of input size.
        """
        phrases = phrases.select(col("query_id").cast("string"), "terms").filter(
            "size(terms) > 0"
        )
        phrases = staged(phrases.distinct())
        num_blocks = phrases.count() // BLOCK_PHRASES + 1
        phrase_terms = phrases.select(
            "*",
            pmod(xxhash64("query_id", "terms"), lit(num_blocks)).alias("block"),
            explode(array_distinct("terms")).alias("term"),
        )
        query_terms = staged(
            phrase_terms.groupBy("block", "term").agg(F.count("*").alias("phrases"))
        )
        postings = staged(self.table.join(broadcast_if_small(query_terms), "term"))

        term_totals = postings.groupBy("block", "term", "phrases").agg(
            F.sum("frequency").alias("total")
        )
        rarest_terms = (
            join_lookup(
                phrase_terms, staged(term_totals), ["block", "term"], "phrases", "left"
            )
            .groupBy("block", "query_id", "terms")
            .agg(F.min(struct("total", "term"))["term"].alias("term"))
        )
        probes = rarest_terms.join(postings, ["block", "term"]).selectExpr(
            "segment AS segment", "block AS block", "query_id", "terms"
        )
        segment_metadata = self.table.filter(col("term").isNull()).withColumn(
            "block", explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))
        )
        rows = postings.drop("phrases").unionByName(segment_metadata)

        num_partitions = compute_partitions(phrases.sparkSession)
        keys = ["segment", "block"]
        probes, rows = (
            df.repartition(num_partitions, *keys).groupBy(*keys)
            for df in (probes, rows)
        )
        schema = "entry long, doc_id long, query_id string, start long, end long"
        return probes.cogroup(rows).applyInArrow(partial(_search_segment, slop), schema)
