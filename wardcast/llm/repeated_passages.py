"""Substring deduplication: confirm repeated passages, then locate them with sharded automata.

Scanning the corpus with every shard's automaton would cost O(shards * corpus size). Instead, each
window of words is partitioned by its anchor, the minimum hash of its n-grams (winnowing; Schleimer
et al., SIGMOD 2003). Identical windows have the same anchor, and consecutive windows usually do
too, so a document splits into overlapping segments (``stretches``) that each map to one shard.

1. Count anchors across all documents. A segment with a unique anchor cannot contain a duplicate.
2. Compare the remaining segments word by word to confirm the repeated passages.
3. Compile each shard's passages into an Aho-Corasick automaton, and scan every segment with the
   automaton of its shard to find all occurrences.

Hashes are only used to route the work. Duplicates are confirmed by exact word comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wardcast.llm.frames import select_id_and_text, make_group_udf, staged
from wardcast.llm.words import (
    TokenizedTexts,
    from_byte_arrays,
    lengths_to_offsets,
    concat_ranges,
    ngram_hashes,
    ngram_ids,
    slice_batches,
)
from wardcast.operators.lookups import join_lookup
from wardcast.runtime import compute_partitions, ensure_parallelism

WINDOW_WORDS = 20
ANCHOR_FRACTION = 0.4
SHARD_STRETCHES = 6_000
# Identical segments are pre-aggregated, so only distinct ones cause skew. An anchor is a hot key if
# its count exceeds this and its segments hit all KINDS hash buckets. It is then routed per window.
CROWDED_ANCHOR = 2_000
KINDS = 64
MAX_RANK = 2**63 - 1
# Each word is encoded as two automaton symbols. A state searches its transitions linearly, so the
# first symbol is limited to this many values.
PREFIX_SYMBOLS = 32
OCCURRENCE_SCHEMA = "rank long, variant long, start long, end long, is_first boolean"


class _Windows:
    """Sliding word windows over a batch of texts, with their anchors and segment boundaries."""

    def __init__(self, texts: pa.Array, width: int):
        self.words = TokenizedTexts(texts)
        self.owners, self.places = self.words.windows(width)
        anchor_words = max(round(ANCHOR_FRACTION * width), 1)
        self._reach = width - anchor_words + 1
        hashes = self.words.vocabulary_hashes()[self.words.codes]
        self._grams = ngram_hashes(hashes, anchor_words).view(np.int64)

        min_hashes, span = self._grams, 1
        while step := min(span, self._reach - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        self.anchors = min_hashes[self.places]
        # A segment ends when its anchor slides out, so identical windows never share a segment.
        self.opens = np.ones(len(self.places), bool)
        self.opens[1:] = (
            (self.owners[1:] != self.owners[:-1])
            | (self.anchors[1:] != self.anchors[:-1])
            | (self._grams[self.places[:-1]] == self.anchors[:-1])
        )

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window index and the window count of each segment."""
        starts = np.flatnonzero(self.opens)
        return starts, np.diff(starts, append=len(self.opens))

    def fingerprints(self, starts: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        """Hash the words covered by each run of windows."""
        cumsum = lengths_to_offsets(self._grams)
        return (
            cumsum[self.places[starts] + counts + self._reach - 1]
            - cumsum[self.places[starts]]
        )


def _extract_anchors(
    width: int, kinds: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in slice_batches(batches):
        windows = _Windows(batch["text"], width)
        starts, counts = windows.stretches()
        bucket = (windows.fingerprints(starts, counts) % kinds).astype(np.int8)
        doc_key = batch["owner"].take(windows.owners[starts])
        yield pa.record_batch(
            {"owner": doc_key, "anchor": windows.anchors[starts], "kind": bucket}
        )


def _extract_segments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        windows = _Windows(batch["text"], width)
        starts, counts = windows.stretches()
        is_repeated, is_hot_key = (
            np.repeat(
                pc.is_in(windows.anchors[starts], pc.list_flatten(batch[name])), counts
            )
            for name in ("recurring", "crowded")
        )
        partition_keys = windows.anchors.copy()
        partition_keys[is_hot_key] = windows.fingerprints(np.flatnonzero(is_hot_key), 1)
        windows.opens |= is_hot_key

        starts, counts = windows.stretches()
        starts, counts = starts[is_repeated[starts]], counts[is_repeated[starts]]
        doc_indices = windows.owners[starts]
        offsets = windows.places[starts]
        yield pa.record_batch(
            {
                "rank": batch["rank"].take(doc_indices),
                "variant": batch["variant"].take(doc_indices),
                "start": offsets - windows.words.firsts[doc_indices],
                "route": partition_keys[starts],
                "text": windows.words.joined(offsets, counts + width - 1),
            }
        )


def _merge_windows_into_passages(
    width: int, words: TokenizedTexts, stretches: pa.Table
) -> tuple[np.ndarray, pa.Table]:
    """Count a shard's windows and merge adjacent ones that always co-occur into passages.

    ``words`` holds the tokenized distinct ``stretches``. Returns each repeated passage's start
    offset in ``words``, and the passage table.
    """
    segment_ids, offsets = words.windows(width)
    ids = ngram_ids(words.codes, offsets, width)
    copies = stretches["copies"].to_numpy()[segment_ids]
    counts = np.bincount(ids, copies)[ids]
    is_adjacent = segment_ids[1:] == segment_ids[:-1]
    pair_ids = np.unique(ids[:-1] << 32 | ids[1:], return_inverse=True)[1]
    pair_counts = np.bincount(pair_ids, copies[1:] * is_adjacent)[pair_ids]
    can_merge = is_adjacent & (pair_counts == counts[:-1]) & (pair_counts == counts[1:])

    run_starts = np.flatnonzero(np.append(True, ~can_merge))
    lengths = np.diff(run_starts, append=len(ids)) + width - 1
    ranks = stretches["rank"].to_numpy()[segment_ids[run_starts]]
    starts = (stretches["start"].to_numpy() - words.firsts[:-1])[
        segment_ids[run_starts]
    ] + offsets[run_starts]
    order = np.lexsort((starts, ranks, ids[run_starts]))
    earliest = order[
        (np.diff(ids[run_starts][order], prepend=-1) > 0)
        & (counts[run_starts][order] > 1)
    ]
    return offsets[run_starts[earliest]], pa.table(
        {
            "n_words": lengths[earliest],
            "occurrences": counts[run_starts[earliest]].astype(np.int64),
            "first_rank": ranks[earliest],
            "first_start": starts[earliest],
        }
    )


def _match_passages(
    words: TokenizedTexts,
    offsets: np.ndarray,
    passages: pa.Table,
    stretches: pa.Table,
    segment_text_ids: np.ndarray,
) -> pa.Table:
    """Build an automaton from the passages at ``offsets`` and scan each distinct text once.

    The distinct texts come first in ``words``; ``segment_text_ids`` maps each segment to its text.
    """
    suffixes, prefixes = np.divmod(words.codes, PREFIX_SYMBOLS)
    symbols = np.column_stack([1 + prefixes, 1 + PREFIX_SYMBOLS + suffixes]).astype(
        "<u4"
    )
    encoded = symbols.tobytes().decode("utf-32-le", "surrogatepass")
    lengths = passages["n_words"].to_numpy()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (offset, length) in enumerate(
        zip(offsets.tolist(), lengths.tolist())
    ):
        automaton.add_word(encoded[2 * offset : 2 * (offset + length)], passage_id)
    automaton.make_automaton()

    search_text = encoded[: 2 * words.firsts[segment_text_ids.max(initial=-1) + 1]]
    matches = automaton.iter(search_text) if len(passages) else ()
    match_ends, passage_ids = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    text_ids = np.searchsorted(words.firsts, match_ends // 2, "right") - 1
    starts = match_ends // 2 + 1 - lengths[passage_ids] - words.firsts[text_ids]
    # Drop matches that cross a text boundary.
    text_ids, passage_ids, starts = (
        values[starts >= 0] for values in (text_ids, passage_ids, starts)
    )

    counts = np.bincount(text_ids, minlength=len(words.counts))
    segment_ids = np.repeat(np.arange(len(stretches)), counts[segment_text_ids])
    match_ids = concat_ranges(
        lengths_to_offsets(counts)[segment_text_ids], counts[segment_text_ids]
    )
    passage_ids, starts = (
        passage_ids[match_ids],
        starts[match_ids] + stretches["start"].to_numpy()[segment_ids],
    )
    ranks = stretches["rank"].to_numpy()[segment_ids]
    is_first = (ranks == passages["first_rank"].to_numpy()[passage_ids]) & (
        starts == passages["first_start"].to_numpy()[passage_ids]
    )
    location = {
        "rank": ranks,
        "variant": stretches["variant"].take(segment_ids),
        "start": starts,
    }
    return pa.table(
        location | {"end": starts + lengths[passage_ids], "is_first": is_first}
    )


def _confirm_passages(width: int, stretches: pa.Table) -> pa.Table:
    """Return a shard's repeated passages, including their text, given its distinct segments."""
    words = TokenizedTexts(stretches["text"])
    offsets, passages = _merge_windows_into_passages(width, words, stretches)
    passage_texts = words.joined(offsets, passages["n_words"].to_numpy())
    shard = pa.repeat(stretches["shard"][0], len(passages))
    return passages.add_column(0, "shard", shard).add_column(
        1, "passage", passage_texts
    )


def _locate_passages(passages: pa.Table, stretches: pa.Table) -> pa.Table:
    """Find confirmed passages, each given as its first occurrence, in one salted partition."""
    texts = stretches["text"].combine_chunks().dictionary_encode()
    words = TokenizedTexts(
        pa.chunked_array([texts.dictionary, *passages["text"].chunks])
    )
    offsets = words.firsts[len(texts.dictionary) : -1]
    columns = [
        words.counts[len(texts.dictionary) :],
        passages["rank"],
        passages["start"],
    ]
    passages = pa.table(columns, ["n_words", "first_rank", "first_start"])
    return _match_passages(
        words, offsets, passages, stretches, texts.indices.to_numpy()
    )


def _confirm_and_locate_passages(width: int, stretches: pa.Table) -> pa.Table:
    """Confirm and locate the passages of a shard whose segments fit in one task."""
    texts = stretches["text"].combine_chunks().dictionary_encode()
    words = TokenizedTexts(texts.dictionary)
    text_ids = texts.indices.to_numpy()
    order = np.lexsort(
        (stretches["start"].to_numpy(), stretches["rank"].to_numpy(), text_ids)
    )
    copies = np.bincount(text_ids)
    earliest = stretches.select(["rank", "start"]).take(
        order[lengths_to_offsets(copies)[:-1]]
    )
    offsets, passages = _merge_windows_into_passages(
        width, words, earliest.append_column("copies", [copies])
    )
    return _match_passages(words, offsets, passages, stretches, text_ids)


def _search_salted_partition(width: int, rows: pa.Table) -> pa.Table:
    """Find occurrences in a salted partition. Rows with a null ``variant`` are confirmed passages.

    A partition without such rows is either a whole shard or part of a shard with no duplicates.
    """
    if not rows["variant"].null_count:
        return _confirm_and_locate_passages(width, rows)
    return _locate_passages(
        rows.filter(rows["variant"].is_null()), rows.filter(rows["variant"].is_valid())
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, spans = TokenizedTexts(batch["text"]), pc.list_flatten(batch["spans"])
        span_counts = pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
        doc_offsets = np.repeat(words.firsts[:-1], span_counts)
        start_counts, end_counts = (
            np.bincount(
                doc_offsets + spans.field(name).to_numpy(), minlength=len(words) + 1
            )
            for name in ("start", "end")
        )
        removed_words = np.flatnonzero(np.cumsum(start_counts - end_counts))
        doc_indices = np.searchsorted(words.firsts, removed_words, "right") - 1

        # Delete each removed word with its trailing whitespace, and the space appended to each text.
        text_ends = words.text_starts[1:] - 1
        next_starts = np.append(words.starts, len(words.data))[removed_words + 1]
        sizes = (
            np.minimum(next_starts, text_ends[doc_indices])
            - words.starts[removed_words]
        )
        output_bytes = np.delete(
            words.data,
            np.append(concat_ranges(words.starts[removed_words], sizes), text_ends),
        )
        lengths = (
            np.diff(words.text_starts)
            - 1
            - np.bincount(doc_indices, sizes, len(batch)).astype(int)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(doc_indices, minlength=len(batch)),
                "text": from_byte_arrays(
                    output_bytes, lengths_to_offsets(lengths)
                ).view(pa.string()),
            }
        )


def _find_candidate_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once in the corpus."""
    texts = texts.withColumn("owner", coalesce("doc_id", "variant")).drop("doc_id")
    anchors = ensure_parallelism(texts.select("owner", "text")).mapInArrow(
        partial(_extract_anchors, width, KINDS), "owner long, anchor long, kind tinyint"
    )
    anchors = staged(anchors)
    is_hot_key = f"count(*) > {CROWDED_ANCHOR} AND bit_count(bit_or(shiftleft(1L, kind))) = {KINDS}"
    anchor_counts = anchors.groupBy("anchor").agg(
        count("*").alias("uses"), expr(is_hot_key).alias("crowded")
    )
    # A document's anchors are spread across partitions, so map-side aggregation would not help.
    anchors_by_doc = (
        join_lookup(
            anchors.drop("kind"),
            staged(anchor_counts.filter("uses > 1")),
            ["anchor"],
            "uses",
        )
        .repartition("owner")
        .groupBy("owner")
        .agg(
            collect_set("anchor").alias("recurring"),
            collect_set(when(col("crowded"), col("anchor"))).alias("crowded"),
        )
    )
    schema = "rank long, variant long, start long, route long, text string"
    return texts.join(staged(anchors_by_doc), "owner").mapInArrow(
        partial(_extract_segments, width), schema
    )


def _build_confirmed_passages(stretches: DataFrame, width: int) -> DataFrame:
    """Confirm each shard's passages, pre-aggregating duplicate segments to handle skewed shards."""
    return (
        stretches.groupBy("shard", "text")
        .agg(
            count("*").alias("copies"), F.min(struct("rank", "start")).alias("earliest")
        )
        .select("shard", "text", "copies", "earliest.*")
        .groupBy("shard")
        .applyInArrow(
            make_group_udf(_confirm_passages, width),
            "shard long, passage string, n_words long, occurrences long, "
            "first_rank long, first_start long",
        )
    )


def _replicate_passages_by_salt(
    stretches: DataFrame, shard_sizes: DataFrame, width: int
) -> DataFrame:
    """Replicate the passages of each shard in ``shard_sizes`` per ``salt``, using segment columns."""
    passages = staged(
        _build_confirmed_passages(
            join_lookup(stretches, shard_sizes, ["shard"], "load"), width
        )
    )
    return join_lookup(passages, shard_sizes, ["shard"], "load").selectExpr(
        "shard",
        "explode(sequence(0, salts - 1)) AS salt",
        "passage AS text",
        "first_rank AS rank",
        "first_start AS start",
    )


@dataclass(frozen=True)
class RepeatedPassages:
    """The repeated passages in a corpus, and the candidate segments that may contain them.

    A window is ``width`` consecutive words of one text, split on ASCII whitespace. Every repeated
    window belongs to exactly one of the ``passages`` and occurs only as part of it. A text is
    keyed by ``rank`` (its ``doc_id``, or ``MAX_RANK`` if that is null) and ``variant`` (a hash of
    the text).
    """

    texts: DataFrame
    stretches: DataFrame
    width: int

    @classmethod
    def find(cls, documents: DataFrame, width: int = WINDOW_WORDS) -> RepeatedPassages:
        """Split the full ``text`` of each row into segments and shard the duplicate candidates."""
        texts = select_id_and_text(documents).withColumns(
            {"rank": coalesce("doc_id", lit(MAX_RANK)), "variant": xxhash64("text")}
        )
        segments = staged(_find_candidate_segments(texts, width))
        num_partitions = compute_partitions(documents.sparkSession)
        num_shards = max(segments.count() // SHARD_STRETCHES, num_partitions)
        segments = segments.withColumn(
            "shard", pmod(xxhash64("route"), lit(num_shards))
        )
        return cls(texts, segments.drop("route"), width)

    @cached_property
    def passages(self) -> DataFrame:
        """Each repeated ``passage`` with its ``occurrences`` count and first location."""
        return staged(_build_confirmed_passages(self.stretches, self.width))

    def occurrences(self) -> DataFrame:
        """Return the text key, ``start``, ``end`` and ``is_first`` of every passage occurrence.

        Positions are word offsets, and ``end`` is exclusive. A shard's passages are confirmed and
        located in one task, after one shuffle. Only shards skewed by a very common passage are
        salted, with a copy of the automaton for each salted partition.
        """
        num_salts = ceil(count("*") / (2 * SHARD_STRETCHES)).alias("salts")
        shard_sizes = staged(
            self.stretches.groupBy("shard").agg(count("*").alias("load"), num_salts)
        )
        salted = (
            join_lookup(self.stretches, shard_sizes, ["shard"], "load")
            .withColumn("salt", pmod(xxhash64("rank", "variant", "start"), "salts"))
            .drop("load", "salts")
        )
        if not (skewed_shards := shard_sizes.filter("salts > 1")).isEmpty():
            passages = _replicate_passages_by_salt(
                self.stretches, skewed_shards, self.width
            )
            salted = salted.unionByName(passages, allowMissingColumns=True)
        search_udf = make_group_udf(_search_salted_partition, self.width)
        return salted.groupBy("shard", "salt").applyInArrow(
            search_udf, OCCURRENCE_SCHEMA
        )

    def remove_repeats(self) -> DataFrame:
        """Remove every word covered by a window that duplicates an earlier window.

        Windows are ordered by ``doc_id``, then by position. Returns ``doc_id``, ``n_words``,
        ``n_removed`` and the remaining ``text``, with its original whitespace, for every row. Null
        and empty texts have no words. Null ids sort last, and rows with the same id tie, so
        duplicate rows are not deduplicated against each other. Other columns are ignored, and
        empty input returns an empty DataFrame.
        """
        spans = (
            self.occurrences()
            .filter("NOT is_first")
            .repartition("rank", "variant")
            .groupBy("rank", "variant")
            .agg(collect_set(struct("start", "end")).alias("spans"))
        )
        texts_with_spans = self.texts.join(staged(spans), ["rank", "variant"], "left")
        return texts_with_spans.select("doc_id", "text", "spans").mapInArrow(
            _remove_spans, "doc_id long, n_words long, n_removed long, text string"
        )
