"""Count tokens under a unigram vocabulary without materialising the tokens.

An Aho-Corasick automaton finds all pieces in a word, ordered by end position. The Viterbi pass
tracks the score and piece count of the best path at each position, so no backtracking is needed.
Counts match the ``tokenizers`` library's Unigram model with its Metaspace pre-tokenizer.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wardcast.llm.frames import select_id_and_text, valid_utf8_text
from wardcast.llm.words import lengths_to_offsets, slice_batches
from wardcast.runtime import ensure_parallelism

SPACE_MARKER = "▁"
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0
WORD_CACHE_SIZE = 1 << 18
MAX_CACHED_WORD_LENGTH = 64
SLICE_BYTES = 1 << 22


@dataclass(frozen=True)
class UnigramVocabulary:
    """Subword pieces and their scores.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Without it,
    consecutive unknown characters count as a single token.
    """

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the non-special pieces and their log-probabilities from a SentencePiece model.

        A BPE model stores merge ranks instead, which are converted to probabilities using Zipf's
        law. Counts from the resulting unigram vocabulary only approximate the BPE counts.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (i for i in ids if not any(check(i) for check in special_checks))
        pieces = tuple((model.id_to_piece(i), model.get_score(i)) for i in normal_ids)
        if all(score.is_integer() for _, score in pieces):
            harmonic = sum(1 / rank for rank in range(1, len(pieces) + 1))
            pieces = tuple(
                (piece, -math.log(harmonic * (1 - score))) for piece, score in pieces
            )
        return cls(pieces, any(map(model.is_byte, ids)))


class PieceCounter:
    """Counts the pieces in the best segmentation, with an LRU cache of per-word counts."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._letters = {piece for piece, _ in vocabulary.pieces if len(piece) == 1}
        self._unknown_score = (
            min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        )
        self._byte_fallback = vocabulary.byte_fallback
        self._remembered = lru_cache(WORD_CACHE_SIZE)(self._viterbi)

    def _matches(self, word: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Return ``(end, (length, score, num_tokens))`` matches, by end and then longest first.

        ``end`` is inclusive. Zero tokens marks an unknown character that merges with adjacent ones.
        """
        known_matches = self._automaton.iter(word)
        if self._letters.issuperset(word):
            return known_matches
        unknown_matches = (
            (
                i,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self._byte_fallback else 0,
                ),
            )
            for i, char in enumerate(word)
            if char not in self._letters
        )
        return heapq.merge(known_matches, unknown_matches, key=itemgetter(0))

    def _viterbi(self, word: str) -> int:
        word = SPACE_MARKER + word
        # Entry i describes the best path ending at position i; entry -1 is the empty path.
        scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(scores)
        in_unknown_run = [False] * len(scores)
        for end, (length, score, num_tokens) in self._matches(word):
            prev_end = end - length
            score += scores[prev_end]
            # The comparison is strict, so ties go to the path with the longest final piece.
            if score > scores[end]:
                scores[end] = score
                counts[end] = counts[prev_end] + (
                    num_tokens or not in_unknown_run[prev_end]
                )
                in_unknown_run[end] = not num_tokens
        return counts[-2]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        word_lists = pc.split_pattern(
            pc.replace_substring(texts, SPACE_MARKER, " "), " "
        )
        words = pc.list_flatten(word_lists)
        encoded = words.dictionary_encode()
        dictionary_counts = [
            (
                self._remembered(word)
                if len(word) <= MAX_CACHED_WORD_LENGTH
                else self._viterbi(word)
            )
            for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        counts = np.array(dictionary_counts, np.int64)[encoded.indices.to_numpy()]
        text_offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())[
            :-1
        ]
        # A space marker is prepended unless the text is empty or starts with a space.
        counts[text_offsets] *= (
            pc.binary_length(words.take(text_offsets)).to_numpy() > 0
        )
        return np.add.reduceat(counts, text_offsets)


_get_cached_counter = lru_cache(1)(PieceCounter)


def _count_batches(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    counter = _get_cached_counter(vocabulary.value)
    for batch in slice_batches(batches, limit=SLICE_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": counter.count(batch["text"])}
        )


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for the full ``text`` of each row, in one map pass.

    Texts are not normalised, and null or empty texts have zero tokens. At every position, score
    ties go to the segmentation with the longest final piece. Duplicate rows and null ids are
    preserved, and empty input returns an empty DataFrame. Other columns are ignored regardless of
    name.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)
    texts = ensure_parallelism(select_id_and_text(documents, valid_utf8_text()))
    return texts.mapInArrow(
        partial(_count_batches, broadcast_vocab), "doc_id long, n_tokens long"
    )
