"""Byte-level BPE encoding using a lookup table of the distinct words in the corpus.

Spark splits the texts into words, and each distinct word is encoded once. One row per occurrence
would shuffle several times the corpus size and skew on frequent words such as "the". Instead,
documents are packed into dictionary-encoded blocks, where each occurrence is an index (``slot``)
into the block's distinct words. Only the dictionaries are shuffled by word, so each word has at
most one row per block. The lookup table is built and joined within each partition. The token ids
are then joined back to their blocks and reassembled in document order.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format that
``numpy.frombuffer`` and training data loaders read.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    when,
)
from tokenizers import Tokenizer

from wardcast.functions.arrays import to_ragged_list_array
from wardcast.llm.frames import select_id_and_text
from wardcast.llm.words import (
    from_byte_arrays,
    to_byte_arrays,
    lengths_to_offsets,
    chunk_by_size,
    slice_batches,
)
from wardcast.runtime import compute_partitions, ship_package, ensure_parallelism

# The pre-tokenization regex used by byte-level BPE tokenizers.
WORD_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Splits only where whitespace starts, which is always a word boundary; the tokenizer does the rest.
COARSE_WORD_PATTERN = r"(?U)\s*+\S+|\s+"
# Bytes that map to their own code point in a vocabulary; the rest map to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100)
)

BLOCK_WORDS = 1 << 23
SLICE_WORDS = 1 << 18
BATCHES_PER_LOOKUP = 32
WORDS_PER_CALL = 4096


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from JSON with no truncation or padding, single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_byte_bpe(config: dict) -> bool:
    """Check whether a tokenizer splits on ``WORD_PATTERN`` and applies byte-level BPE per word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return not (
        (config["model"]["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in added_tokens
        )
    )


def piece_to_bytes(piece: str) -> bytes:
    """Convert a byte-level vocabulary entry to its raw bytes."""
    return piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _serialize_arrays(*arrays: pa.Array | np.ndarray) -> bytes:
    """Serialize arrays of arbitrary lengths into one compressed Arrow IPC stream."""
    columns = [to_ragged_list_array(pa.array(array), [len(array)]) for array in arrays]
    table = pa.table(columns, [str(i) for i in range(len(columns))])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(value: pa.BinaryScalar) -> list[pa.Array]:
    reader = pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return [column.values for column in reader.read_next_batch().columns]


def _build_block(chunks: list[tuple]) -> pa.RecordBatch:
    """Build a block from chunks of (document ids, lengths, dictionary-encoded words)."""
    doc_ids, lengths, encoded = zip(*chunks)
    merged = pa.concat_arrays(
        [chunk.dictionary for chunk in encoded]
    ).dictionary_encode()
    chunk_counts = [
        np.bincount(chunk.indices, minlength=len(chunk.dictionary)) for chunk in encoded
    ]
    total_counts = np.bincount(merged.indices, np.concatenate(chunk_counts))
    # Slots compress best when frequent words get low indices and are stored as byte planes.
    word_counts = pa.table({"count": total_counts, "word": merged.dictionary})
    order = pc.sort_indices(
        word_counts, [("count", "descending"), ("word", "ascending")]
    )
    slots = np.argsort(order.to_numpy()).astype("<u4")[merged.indices]
    byte_planes = (
        slots[offset:][chunk.indices].view(np.uint8).reshape(-1, 4).T
        for offset, chunk in zip(
            lengths_to_offsets([len(counts) for counts in chunk_counts]), encoded
        )
    )
    texts = [
        _serialize_arrays(ids, sizes, *planes)
        for ids, sizes, planes in zip(doc_ids, lengths, byte_planes)
    ]
    words = _serialize_arrays(merged.dictionary.take(order))
    block_id = xxhash.xxh3_64_intdigest(words) >> 1
    return pa.record_batch({"block": [block_id], "words": [words], "texts": [texts]})


def _pack_blocks(block_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator:
    chunks, block_size = [], 0
    for batch in batches:
        lengths = pc.list_value_length(batch["words"]).to_numpy()
        for row_slice in chunk_by_size(lengths, SLICE_WORDS):
            encoded = pc.list_flatten(batch["words"][row_slice]).dictionary_encode()
            # Copy the ids so the source batch can be freed.
            chunks.append(
                (
                    pa.concat_arrays([batch["doc_id"][row_slice]]),
                    lengths[row_slice],
                    encoded,
                )
            )
            block_size += len(encoded) + len(lengths[row_slice])
            if block_size >= block_words:
                yield _build_block(chunks)
                chunks, block_size = [], 0
    if chunks:
        yield _build_block(chunks)


def _explode_block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, (words,) in zip(
            batch["block"], map(_deserialize_arrays, batch["words"])
        ):
            block_ids = pa.repeat(block_id, len(words))
            slots = np.arange(len(words), dtype=np.int32)
            yield pa.record_batch({"block": block_ids, "slot": slots, "word": words})


def _build_word_table(tokenizer: Tokenizer, words: pa.Array) -> pa.Table:
    """Encode distinct words into a lookup table of ``word`` and ``ids``."""
    ids = [
        struct.pack(f"<{len(encoding)}I", *encoding.ids)
        for word_batch in batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            list(word_batch), add_special_tokens=False
        )
    ]
    return pa.table({"word": words, "ids": pa.array(ids, pa.binary())})


def _lookup_word_ids(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a partition's lookup table from requests sorted by word, and join them to it."""
    tokenizer = load_tokenizer(definition.value)
    word_table = _build_word_table(tokenizer, pa.array([], pa.string()))
    while buffered := list(islice(batches, BATCHES_PER_LOOKUP)):
        requests = pa.Table.from_batches(buffered).combine_chunks()
        last_entry = word_table[-1:]
        words = requests["word"].unique()
        new_words = words.filter(pc.invert(pc.is_in(words, last_entry["word"])))
        word_table = pa.concat_tables(
            [last_entry, _build_word_table(tokenizer, new_words)]
        )
        joined = requests.join(word_table, "word", use_threads=False)
        joined = joined.sort_by([("block", "ascending"), ("slot", "ascending")])

        block_ids = joined["block"].to_numpy()
        slots = joined["slot"].to_numpy()
        results = []
        for start, end in pairwise(
            np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
        ):
            ids, offsets = to_byte_arrays(joined["ids"][start:end])
            slot_deltas = np.diff(slots[start:end], prepend=np.int32(0))
            payload = _serialize_arrays(
                slot_deltas, np.diff(offsets).astype(np.int32), ids
            )
            results.append({"block": block_ids[start], "reply": payload})
        yield pa.RecordBatch.from_pylist(results)


def _gather_ids_by_slot(lookup_results: pa.Array | None, num_words: int) -> pa.Array:
    """Merge lookup results into the token ids of a block's distinct words, ordered by slot."""
    slots = [np.zeros(0, np.int64)]
    ids = [pa.array([], pa.binary())]
    for slot_deltas, sizes, data in map(_deserialize_arrays, lookup_results or []):
        slots.append(np.cumsum(slot_deltas))
        ids.append(from_byte_arrays(data.to_numpy(), lengths_to_offsets(sizes)))
    _, order = np.unique(np.concatenate(slots), return_index=True)
    if len(order) != num_words:
        raise RuntimeError(
            "The documents changed while being encoded; write them to a table first"
        )
    return pa.concat_arrays(ids).take(order)


def _assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Python workers are reused and would otherwise retain memory from earlier stages.
    pa.default_memory_pool().release_unused()
    for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
        word_ids = _gather_ids_by_slot(
            block["replies"].values, len(_deserialize_arrays(block["words"])[0])
        )
        for doc_ids, lengths, *byte_planes in map(
            _deserialize_arrays, block["texts"].values
        ):
            data, offsets = to_byte_arrays(
                word_ids.take(np.column_stack(byte_planes).view("<u4").ravel())
            )
            ids = from_byte_arrays(data, offsets[lengths_to_offsets(lengths)])
            yield pa.record_batch({"doc_id": doc_ids, "ids": ids})


def _decode_batches(
    pieces: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode token ids to bytes. The ids are dense, so they index directly into ``pieces``."""
    for batch in slice_batches(batches, "ids", 4 * SLICE_WORDS):
        data, offsets = to_byte_arrays(batch["ids"])
        if (offsets % 4).any():
            raise ValueError("Token ids must be whole 32-bit integers")
        matched = pieces.take(np.minimum(data.view("<u4"), len(pieces) - 1))
        text_bytes, piece_offsets = to_byte_arrays(matched)
        yield batch.append_column(
            "text", from_byte_arrays(text_bytes, piece_offsets[offsets // 4])
        )


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    definition: Broadcast
    vocabulary: dict[str, int]
    added_tokens: dict[str, int]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ByteBpe:
        """Load and broadcast a tokenizer, rejecting one that cannot encode words independently."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ship_package(spark)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls(
            spark.sparkContext.broadcast(definition),
            config["model"]["vocab"],
            added_tokens,
        )

    def split(self, text: Column) -> Column:
        """Split a text into words whose concatenated token ids equal those of the full text.

        Falls back to ``COARSE_WORD_PATTERN`` if the text contains an added token or a character
        newer than the JVM's Unicode tables.
        """
        needs_coarse_split = text.rlike(r"\p{Cn}")
        for token in self.added_tokens:
            needs_coarse_split |= text.contains(token)
        coarse_words = regexp_extract_all(text, lit(COARSE_WORD_PATTERN), 0)
        return when(needs_coarse_split, coarse_words).otherwise(
            regexp_extract_all(text, lit(WORD_PATTERN), 0)
        )

    def _answered_blocks(self, documents: DataFrame) -> DataFrame:
        """Pack documents into blocks and join each block to the token ids of its distinct words."""
        num_partitions = compute_partitions(documents.sparkSession)
        # Sorting keeps blocks deterministic across task retries. The block id is a hash of its
        # dictionary, so token ids cannot be joined to the wrong dictionary.
        blocks = (
            ensure_parallelism(select_id_and_text(documents))
            .sortWithinPartitions("doc_id", "text")
            .select("doc_id", self.split(col("text")).alias("words"))
            .mapInArrow(
                partial(_pack_blocks, BLOCK_WORDS),
                "block long, words binary, texts array<binary>",
            )
            .repartition(num_partitions, "block")
        )
        lookup_results = (
            blocks.mapInArrow(_explode_block_words, "block long, slot int, word string")
            .repartition("word")
            .sortWithinPartitions("word")
            .mapInArrow(
                partial(_lookup_word_ids, self.definition), "block long, reply binary"
            )
            .repartition(num_partitions, "block")
            .groupBy("block")
            .agg(collect_list("reply").alias("replies"))
        )
        return blocks.join(lookup_results.hint("merge"), "block", "left")

    def pieces(self) -> pa.Array:
        """Return each token's bytes indexed by id, with an empty last entry for unknown ids."""
        bytes_by_id = {
            token_id: piece_to_bytes(piece)
            for piece, token_id in self.vocabulary.items()
            if piece not in self.added_tokens
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.added_tokens.items()
        }
        return pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)]
        )

    def _decoded(
        self, df: DataFrame, read_ids: Callable[[Iterator], Iterator]
    ) -> DataFrame:
        pieces = df.sparkSession.sparkContext.broadcast(self.pieces())
        decoded = df.mapInArrow(
            lambda batches: _decode_batches(pieces.value, read_ids(batches)),
            "doc_id long, ids binary, text binary",
        )
        return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode ``text`` without truncating or adding special tokens; return ``doc_id`` and ``ids``.

        An added token that appears literally in a text is encoded as its id. Null and empty texts
        produce no ids. Duplicate rows and null document ids are preserved, and empty input returns
        an empty DataFrame. Other columns are ignored, regardless of name.
        """
        return self._answered_blocks(documents).mapInArrow(
            _assemble_token_ids, "doc_id long, ids binary"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

        Each task looks up its ids in a vocabulary-sized broadcast table. Null ``ids`` are treated
        as empty, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        ids = encoded.selectExpr("bigint(doc_id) AS doc_id", "nvl(ids, X'') AS ids")
        return self._decoded(ids, iter)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Run ``encode`` then ``decode``, using one Python worker per task instead of two."""
        return self._decoded(self._answered_blocks(documents), _assemble_token_ids)
