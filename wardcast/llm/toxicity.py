"""Toxic span tagging and document scoring with a word-level conditional random field (CRF).

The CRF is trained on token labels. A token is positive if it overlaps an annotated span or, with
document-level labels only, if it is in a toxic document and its word or stem is far more frequent
in toxic documents than in non-toxic ones. Spans are extracted from the forward-backward marginals.
The document score is a logistic regression on their max, sum and density, fitted out of fold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    octet_length,
)

from wardcast.functions.arrays import logistic, to_ragged_list_array, steady_product
from wardcast.functions.columns import random_bits, union_all
from wardcast.llm.crf import MAX_SCORE, TokenSequences, CrfModel, lbfgs
from wardcast.llm.frames import (
    select_id_and_text,
    configure_session,
    valid_utf8_text,
    staged,
)
from wardcast.llm.words import (
    TokenizedTexts,
    build_byte_table,
    lengths_to_offsets,
    concat_ranges,
    chunk_by_size,
    ngram_hashes,
    slice_batches,
)
from wardcast.runtime import SEED, ensure_parallelism

TOXICITY_THRESHOLD = 0.3
SPAN_PROBABILITY_THRESHOLD = 0.5
SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 16_000_000

STEM_LENGTHS = (4, 5, 6, 7)
# A cue feature is at least this many times as frequent in toxic documents as in non-toxic ones.
CUE_MIN_RATIO = 6.0
MAX_OCCURRENCES_PER_DOCUMENT = 2
SEQUENCE_WORDS = 8
NON_TOXIC_SEQUENCE_STRIDE = 64
CRF_PENALTY = 0.3
FOLDS = 3
SLICE_WORDS = 1 << 17
# Prior weights for the document features: intercept, max, sum and density.
PRIOR_WEIGHTS = np.array([-4.0, 1.0, 2.0, 2.0])
SCORE_PENALTY = 0.2

_WORD_BYTES = build_byte_table(r"[0-9a-z\x80-\xff]")
# Latin-1, general and CJK punctuation.
_UNICODE_PUNCTUATION = "[\u00a0-\u00bf\u2000-\u206f\u3000-\u3003\uff01\uff0c\uff1f]"


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words. Replacements are one-to-one, preserving character offsets."""
    return TokenizedTexts(
        pc.utf8_lower(pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")),
        _WORD_BYTES,
    )


def _feature_strings(vocabulary: pa.Array) -> pa.Array:
    """Return a vocabulary's feature strings: all whole words, then all stems of each length."""
    terminated_words = pc.binary_join_element_wise(vocabulary, "", " ")
    stems = [
        pc.utf8_slice_codeunits(terminated_words, 0, length) for length in STEM_LENGTHS
    ]
    return pa.concat_arrays([terminated_words, *stems])


def _reshape_by_template(feature_ids: pa.Array) -> np.ndarray:
    return feature_ids.to_numpy().reshape(1 + len(STEM_LENGTHS), -1)


def _first_occurrence_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each key. Sorts ``keys`` in place."""
    order = np.argsort(keys, kind="stable")
    is_first = np.ones(len(keys), bool)
    keys.sort()
    is_first[order[1:]] = keys[1:] != keys[:-1]
    return is_first


def _build_chains(
    features: np.ndarray, codes: np.ndarray, text_indices: np.ndarray
) -> TokenSequences:
    return TokenSequences(features, codes, np.diff(text_indices, prepend=-1) == 0)


def _to_char_offsets(words: TokenizedTexts, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(words.data >> 6 == 2), byte_offsets
    )


def _span_overlap_mask(words: TokenizedTexts, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words that overlap a span in their text."""
    text_indices = pc.list_parent_indices(spans).to_numpy()
    flat_spans = pc.list_flatten(spans)
    text_starts = _to_char_offsets(words, words.text_starts)[text_indices]
    start, end = (
        text_starts + flat_spans.field(name).fill_null(0).to_numpy()
        for name in ("start", "end")
    )
    start_token = _to_char_offsets(words, words.ends).searchsorted(
        np.maximum(start, text_starts), "right"
    )
    end_token = (
        _to_char_offsets(words, words.starts)
        .searchsorted(end)
        .clip(max=words.firsts[text_indices + 1])
    )
    return (
        np.bincount(
            concat_ranges(start_token, np.maximum(end_token - start_token, 0)),
            minlength=len(words),
        )
        > 0
    )


def _document_features(counts: np.ndarray, marginals: np.ndarray) -> np.ndarray:
    """Compute each text's features: an intercept and the max, sum and density of its marginals."""
    maxima = np.zeros(len(counts))
    sums = np.zeros(len(counts))
    non_empty = counts > 0
    starts = (np.cumsum(counts) - counts)[non_empty]
    maxima[non_empty] = np.maximum.reduceat(marginals, starts)
    # Square the marginals so that small values do not accumulate over a long non-toxic text.
    sums[non_empty] = np.add.reduceat(marginals**2, starts)
    density = np.tanh(50 * sums / (counts + 50))
    return np.column_stack([np.ones(len(counts)), maxima, np.log1p(sums), density])


class _TrainingSample:
    """Labelled texts as dictionary-encoded words, with a sample weight for each text.

    The rows contain ``text`` and optionally ``spans``. They are read in slices to bound memory use.
    """

    def __init__(self, rows: pa.Table, toxic: np.ndarray, sample_weights: np.ndarray):
        self.toxic, self.emphasis = toxic, sample_weights
        encoded = []
        counts = [np.zeros(0, int)]
        span_masks = []
        for batch in slice_batches(rows.to_batches()):
            words = _tokenize(batch["text"])
            encoded.append(
                pa.DictionaryArray.from_arrays(words.codes, words.vocabulary)
            )
            counts.append(words.counts)
            if "spans" in batch.column_names:
                span_masks.append(_span_overlap_mask(words, batch["spans"]))
        self._annotated = np.concatenate(span_masks) if span_masks else None
        encoded = pa.chunked_array(
            encoded, pa.dictionary(pa.int32(), pa.string())
        ).combine_chunks()
        self.codes = encoded.indices.to_numpy()
        self.counts = np.concatenate(counts)
        self.firsts = lengths_to_offsets(self.counts)
        self.owners = np.repeat(np.arange(len(rows), dtype=np.int32), self.counts)

        self._new_in_text = _first_occurrence_mask(
            self.owners.astype(np.int64) << 32 | self.codes
        )
        word_label_keys = (2 * self.codes + toxic[self.owners]).view(np.uint32)
        self._new_context = _first_occurrence_mask(
            ngram_hashes(np.pad(word_label_keys, 1), 3)
        )
        encoded_features = _feature_strings(encoded.dictionary).dictionary_encode()
        self.names = encoded_features.dictionary
        self.features = _reshape_by_template(encoded_features.indices)

    def _uses(self, token_mask: np.ndarray) -> np.ndarray:
        """Count feature occurrences, deduplicating copied passages and capping repeats per text."""
        context_counts, text_counts = (
            np.bincount(
                self.codes[token_mask & is_first], minlength=self.features.shape[1]
            )
            for is_first in (self._new_context, self._new_in_text)
        )
        word_counts = np.minimum(
            np.maximum(context_counts, text_counts > 0),
            MAX_OCCURRENCES_PER_DOCUMENT * text_counts,
        )
        # A short word equals its own stem at several lengths, so count it only once.
        is_duplicate = (self.features == self.features[0]) & (
            np.arange(len(self.features)) > 0
        )[:, None]
        return np.bincount(
            self.features.ravel(),
            (word_counts * ~is_duplicate).ravel(),
            len(self.names),
        )

    def _cue_words(self, train_mask: np.ndarray) -> np.ndarray:
        """Flag the words with a feature significantly overrepresented in toxic texts (G-test)."""
        text_indices = self.owners
        toxic_counts, non_toxic_counts = (
            self._uses((train_mask & class_mask)[text_indices])
            for class_mask in (self.toxic, ~self.toxic)
        )
        toxic_fraction = (toxic_counts.sum() + 1) / (
            toxic_counts.sum() + non_toxic_counts.sum() + 2
        )
        total_counts = toxic_counts + non_toxic_counts
        log_likelihood_ratio = sum(
            observed
            * np.log(np.maximum(observed, 1) / (np.maximum(total_counts, 1) * fraction))
            for observed, fraction in (
                (toxic_counts, toxic_fraction),
                (non_toxic_counts, 1 - toxic_fraction),
            )
        )
        is_enriched = (
            toxic_counts * (1 - toxic_fraction)
            >= CUE_MIN_RATIO * (non_toxic_counts + 0.5) * toxic_fraction
        )
        is_cue = is_enriched & (
            log_likelihood_ratio >= np.log(np.count_nonzero(total_counts > 3) + 20)
        )
        return is_cue[self.features].any(axis=0)

    def _token_labels(self, train_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the toxic tokens and of the distinct cue words, given the training texts."""
        codes, text_indices = self.codes, self.owners
        if self._annotated is None:
            is_cue = self._cue_words(train_mask)
            return is_cue[codes] & self.toxic[text_indices], is_cue
        annotated_codes = codes[self._annotated & train_mask[text_indices]]
        return self._annotated, np.isin(
            self.features, self.features[:, annotated_codes]
        ).any(axis=0)

    def train(self, train_mask: np.ndarray) -> tuple[pa.Array, np.ndarray, CrfModel]:
        """Label the tokens of the texts in ``train_mask`` and fit a CRF on short token sequences.

        Sequences without a cue are all alike, so they are downsampled and upweighted. Returns the
        CRF's feature strings, the feature ids of every word in the sample, and the fitted CRF.
        """
        tags, is_cue = self._token_labels(train_mask)
        cue_features = np.unique(self.features[:, is_cue])
        feature_ids = np.zeros(len(self.names), np.int64)
        feature_ids[cue_features] = np.arange(1, len(cue_features) + 1)
        features = feature_ids[self.features]
        if not len(cue_features):
            return self.names[:0], features, CrfModel(np.zeros(1), -MAX_SCORE, 0.0)

        sequence_counts = np.where(train_mask, -(-self.counts // SEQUENCE_WORDS), 0)
        text_indices = np.repeat(np.arange(len(sequence_counts)), sequence_counts)
        starts = self.firsts[text_indices] + SEQUENCE_WORDS * concat_ranges(
            np.zeros_like(sequence_counts), sequence_counts
        )
        ends = np.minimum(starts + SEQUENCE_WORDS, self.firsts[text_indices + 1])
        cue_positions = np.flatnonzero(is_cue[self.codes])
        has_cue = np.searchsorted(cue_positions, ends) > np.searchsorted(
            cue_positions, starts
        )
        is_sampled = has_cue | (np.arange(len(starts)) % NON_TOXIC_SEQUENCE_STRIDE == 0)
        sample_weights = (
            self.emphasis[text_indices]
            * np.where(has_cue, 1, NON_TOXIC_SEQUENCE_STRIDE)
        )[is_sampled]

        lengths = (ends - starts)[is_sampled]
        token_indices = concat_ranges(starts[is_sampled], lengths)
        unique_codes, local_codes = np.unique(
            self.codes[token_indices], return_inverse=True
        )
        sequences = TokenSequences(
            features[:, unique_codes],
            local_codes,
            token_indices != np.repeat(starts[is_sampled], lengths),
        )
        sample_weights = np.repeat(sample_weights, lengths)
        crf = CrfModel.fit(
            sequences,
            tags[token_indices],
            sample_weights,
            len(cue_features) + 1,
            CRF_PENALTY,
        )
        return self.names.take(cue_features), features, crf

    def score_weights(self) -> np.ndarray:
        """Fit a logistic regression of the document labels on out-of-fold CRF features."""
        folds = np.arange(len(self.toxic)) % FOLDS
        doc_features = np.zeros((len(folds), len(PRIOR_WEIGHTS)))
        for fold in range(FOLDS):
            _, features, crf = self.train(folds != fold)
            held_out = np.flatnonzero(folds == fold)
            for text_indices in (
                held_out[chunk]
                for chunk in chunk_by_size(self.counts[held_out], SLICE_WORDS)
            ):
                token_indices = concat_ranges(
                    self.firsts[text_indices], self.counts[text_indices]
                )
                sequences = _build_chains(
                    features, self.codes[token_indices], self.owners[token_indices]
                )
                doc_features[text_indices] = _document_features(
                    self.counts[text_indices], crf.marginals(sequences)
                )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            margins = doc_features @ weights
            prior_delta = weights - PRIOR_WEIGHTS
            loss = self.emphasis @ (np.logaddexp(0, margins) - self.toxic * margins)
            gradient = (self.emphasis * (logistic(margins) - self.toxic)) @ doc_features
            return (
                loss + SCORE_PENALTY * (prior_delta @ prior_delta) / 2,
                gradient + SCORE_PENALTY * prior_delta,
            )

        return lbfgs(objective, PRIOR_WEIGHTS)


def _document_labels(labels: DataFrame, spans: str | None) -> DataFrame:
    """Aggregate the valid labels to one row per document."""
    aggregations = [(F.max(col("toxic").cast("int")) == 1).alias("toxic")]
    if spans:
        aggregations.append(flatten(collect_set(spans)).alias("spans"))
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(*aggregations)


def _collect_balanced_sample(
    texts: DataFrame, labels: DataFrame, rows: int, max_bytes: int, seed: int
) -> _TrainingSample:
    """Collect up to half the row and byte limits per class, reweighted to the true class balance."""
    labels = staged(labels.withColumn("draw", random_bits("doc_id", "toxicity", seed)))
    class_dfs = labels.filter("toxic"), labels.filter("NOT toxic")
    sampled_labels = union_all(
        class_df.orderBy("draw").limit(rows // 2) for class_df in class_dfs
    )
    candidates = texts.join(broadcast(sampled_labels), "doc_id")
    candidates = staged(candidates.withColumn("size", octet_length("text")))

    sizes = candidates.groupBy("toxic", "draw").agg(
        F.sum(col("size") + 1).alias("size")
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    within_limit_df = sizes.filter(col("size") <= max_bytes / 2).withColumn(
        "spent", cumulative_bytes
    )
    within_limit_df = within_limit_df.filter(col("spent") <= max_bytes / 2).select(
        "draw"
    )
    sample = candidates.join(broadcast(within_limit_df), "draw").toArrow()
    sample = sample.sort_by([(name, "ascending") for name in ("toxic", "draw", "text")])

    toxic = sample["toxic"].to_numpy().astype(bool)
    total, positives = labels.agg(count("*"), count_if("toxic")).first()
    class_priors = np.array([total - positives, positives]) / max(total, 1)
    class_weights = (
        class_priors * len(toxic) / np.maximum(np.bincount(toxic, minlength=2), 1)
    )
    return _TrainingSample(sample, toxic, class_weights[toxic.astype(int)])


def _extract_toxic_spans(words: TokenizedTexts, marginals: np.ndarray) -> pa.Array:
    """Merge each text's consecutive predicted-toxic words into spans with character offsets."""
    toxic_tokens = np.flatnonzero(marginals >= SPAN_PROBABILITY_THRESHOLD)
    run_starts = np.flatnonzero(
        np.diff(toxic_tokens + words.owners[toxic_tokens], prepend=-2) > 1
    )
    first_token = toxic_tokens[run_starts]
    last_token = toxic_tokens[np.append(run_starts, len(toxic_tokens))[1:] - 1]
    text_indices = words.owners[first_token]
    byte_offsets = np.array(
        [
            words.text_starts[text_indices],
            words.starts[first_token],
            words.ends[last_token],
        ]
    )
    text_start, start, end = _to_char_offsets(words, byte_offsets)
    max_probabilities = np.maximum.reduceat(marginals[toxic_tokens], run_starts)
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start, max_probabilities],
        ["start", "end", "probability"],
    )
    return to_ragged_list_array(
        spans, np.bincount(text_indices, minlength=len(words.counts))
    )


def _tag_batches(tagger: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in slice_batches(batches):
        scores, spans = tagger.value.tag_texts(batch["text"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": scores, "spans": spans}
        )


@dataclass(frozen=True)
class ToxicityTagger:
    """A fitted CRF, its feature strings, and the weights that map marginals to document scores."""

    features: pa.Array
    field: CrfModel
    score_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
        seed: int = SEED,
        spans: str | None = None,
    ) -> ToxicityTagger:
        """Fit a tagger on the ``text`` of documents whose ``doc_id`` has a 0/1 ``toxic`` label.

        Training uses a deterministic sample of whole texts, bounded by ``sample_rows`` and
        ``sample_bytes``. Null ids and other label values are ignored, and conflicting labels
        resolve to toxic. Without toxic examples every score is near 0. ``spans`` optionally names
        a column of ``labels`` with annotated spans, in the format that ``tag`` returns.
        """
        texts = select_id_and_text(documents, valid_utf8_text())
        sample = _collect_balanced_sample(
            texts, _document_labels(labels, spans), sample_rows, sample_bytes, seed
        )
        pa.default_memory_pool().release_unused()
        features, _, crf = sample.train(np.ones(len(sample.toxic), bool))
        return cls(features, crf, sample.score_weights())

    def tag_texts(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the score and the toxic spans of each text."""
        words = _tokenize(texts)
        feature_indices = pc.index_in(
            _feature_strings(words.vocabulary), self.features
        ).fill_null(-1)
        sequences = _build_chains(
            _reshape_by_template(feature_indices) + 1, words.codes, words.owners
        )
        marginals = self.field.marginals(sequences)
        margins = steady_product(
            _document_features(words.counts, marginals), self.score_weights
        )
        # Round off floating-point noise, which varies with a text's position in its batch.
        return logistic(margins).round(9), _extract_toxic_spans(words, marginals)

    def tag(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``spans`` for each row's full ``text`` in one map pass.

        The score is the probability of a toxic label, based on the text alone. Each span has code
        point offsets ``start`` and ``end`` (exclusive) and its maximum token ``probability``.
        Null and empty texts get no spans and the score of a text with no toxic content. Duplicate
        rows and null ids pass through, and empty input gives empty output. Other columns are
        ignored, regardless of their names.
        """
        broadcast_tagger = documents.sparkSession.sparkContext.broadcast(self)
        span_type = "struct<start: long, end: long, probability: double>"
        return ensure_parallelism(
            select_id_and_text(documents, valid_utf8_text())
        ).mapInArrow(
            partial(_tag_batches, broadcast_tagger),
            f"doc_id long, score double, spans array<{span_type}>",
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Keep the rows that score below the threshold, with all their columns, in one map pass."""
        configure_session(documents.sparkSession)
        broadcast_tagger = documents.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.hstack(
                    [
                        broadcast_tagger.value.tag_texts(batch["text"])[0]
                        for batch in batches
                    ]
                )
            )

        return documents.filter(score(valid_utf8_text()) < threshold)
