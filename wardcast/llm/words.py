"""Words and word sequences of Arrow text columns as NumPy arrays, for use inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from wardcast.functions.arrays import to_ragged_list_array

SLICE_BYTES = 1 << 20
# The odd number nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_table(character_class: str) -> bytes:
    """A table that marks the bytes of words; it must leave out the space."""
    return bytes(bool(re.match(character_class, chr(byte))) for byte in range(256))


NON_WHITESPACE = build_byte_table(r"[^\x20\x09-\x0D]")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cover items with slices whose sizes, but for the last item's, sum to less than the limit."""
    changes = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*changes.tolist(), len(sizes)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text."""
    for batch in batches:
        for run in chunk_by_size(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[run]


def to_byte_arrays(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of a string or binary column, and the offsets between them."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_arrays(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``byte_arrays``; offsets count elements of ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(width):
        combined += hashes[shift : shift + count]
        combined *= HASH_MULTIPLIER
    return combined ^ (combined >> np.uint64(32))


def ngram_ids(codes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Number the ``width`` codes from each start so that only equal sequences share a number."""
    rows = np.ascontiguousarray(sliding_window_view(codes, width)[starts])
    kind = pa.binary(width * codes.itemsize)
    sequences = pa.Array.from_buffers(kind, len(starts), [None, pa.py_buffer(rows)])
    return sequences.dictionary_encode().indices.to_numpy().astype(np.int64)


class TokenizedTexts:
    """The words of some texts, numbered consecutively.

    ``data`` holds the UTF-8 bytes of the texts, each followed by a space and starting at its entry
    of ``text_starts``. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the
    ``counts[t]`` words from ``firsts[t]`` on.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, letters: bytes = NON_WHITESPACE
    ):
        spaced = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        self.data, self.text_starts = to_byte_arrays(spaced)
        inside = np.frombuffer(self.data.tobytes().translate(letters), bool)
        self._edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.firsts = np.searchsorted(self._edges, self.text_starts) // 2
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    def take(self, numbers: np.ndarray) -> pa.Array:
        """The words with the given numbers."""
        words_and_gaps = from_byte_arrays(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_gaps.take(2 * numbers).view(pa.string())

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Each range of words as one text, with single spaces."""
        return pc.binary_join(
            to_ragged_list_array(self.take(concat_ranges(starts, lengths)), lengths),
            " ",
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every ``width`` consecutive words of one text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.firsts[:-1], counts
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.take(np.arange(len(self))).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The place of each word in the vocabulary."""
        return self._encoded.indices.to_numpy()

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        spelled = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled)
        )
