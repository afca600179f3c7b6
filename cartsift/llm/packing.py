"""Pack documents into training sequences, placing similar documents next to each other.

Each document's hashed word counts are projected to a few dimensions and mapped to a Hilbert curve
index. Documents are range-sorted by that index into a single token stream, which is split into
fixed-length sequences. Only the last sequence can be shorter.

A data mix repeats documents, and each copy has the same Hilbert index as its original. Packing them together would
teach a model to copy, so documents are laid out in passes over the curve, with the ``n``-th copies in pass ``n``.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.llm.frames import materialize, with_prefix_sum
from cartsift.llm.tasks import (
    bounds_of,
    to_list_array,
    to_struct_array,
    apply_arrow_udf,
)
from cartsift.llm.tokenizing import TOKEN_ID, broadcast_file, text_encoder
from cartsift.llm.words import Words

SEQUENCE_LENGTH = 2048
DIMENSIONS = 6
BITS_PER_DIMENSION = 10


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (the part of a document within one sequence).

    Each document is encoded as the token ids of its ``text`` followed by ``end_id``. Set ``by_word`` if the
    tokenizer splits on whitespace and discards it, so that each distinct word is encoded only once.

    Returns ``doc_id``, ``doc_tokens``, ``curve_key``, ``doc_position`` (of its first token in the global stream),
    ``start`` (within the document), ``length``, ``sequence_id``, ``offset`` (within the sequence) and ``ids``,
    encoded as little-endian unsigned 32-bit integers.

    A null or empty text encodes to just ``end_id``, and a long text spans multiple sequences. Every row is packed,
    even with a null or duplicate ``doc_id``. Rows with the same ``doc_id`` and text go into different passes and
    are distinguished by ``doc_position``. Ties on ``curve_key`` are broken by ``doc_id``, so the output is
    deterministic. Other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    encoded = materialize(
        _encode_documents(docs, tokenizer_path, end_id, by_word), "tokens"
    )
    # Sort only the narrow metadata rows. The tokens are shuffled once, in the join with their positions.
    sort_keys = ["curve_key", "doc_id", "checksum"]
    metadata = encoded.select(
        *sort_keys, "row_id", "doc_tokens", F.xxhash64(*sort_keys).alias("document")
    )
    numbered_copies = with_prefix_sum(
        metadata, "lap", F.lit(1), ["row_id"], by=["document"]
    ).drop("document")
    layout = with_prefix_sum(
        numbered_copies, "doc_position", F.col("doc_tokens"), ["lap", *sort_keys]
    )
    return _split_into_pieces(
        encoded.join(layout.select("row_id", "doc_position"), "row_id"), sequence_length
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate document pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``input_ids``, and the ``doc_ids`` and ``offsets`` of the pieces.
    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    length = F.col("n_tokens")
    padding = (
        F.when(F.bit_count(length) == 1, 0)
        .otherwise(sequence_length - length)
        .cast("int")
    )
    input_ids = F.concat(
        apply_arrow_udf(_unpack_token_ids, "array<int>", "parts.ids"),
        F.array_repeat(F.lit(pad_id), padding),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        input_ids.alias("input_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def curve_keys(words: Words) -> np.ndarray:
    """Return each text's Hilbert index. Texts with similar word frequencies tend to get nearby indices."""
    hashes, counts = words.hashes(), words.counts
    text_idx = np.repeat(np.arange(len(counts)), counts)
    # Each byte of a word's hash is one coordinate of that word's random projection vector.
    directions = hashes.astype("<u8").view(np.int8).reshape(-1, 8)[:, :DIMENSIONS] + 0.5
    points = np.stack(
        [np.bincount(text_idx, axis, len(counts)) for axis in directions.T], axis=1
    )
    unit_vectors = points / np.maximum(
        np.linalg.norm(points, axis=1, keepdims=True), 1e-9
    )
    cells = np.rint((unit_vectors + 1) / 2 * (2**BITS_PER_DIMENSION - 1)).astype(
        np.int64
    )
    return hilbert_index(cells, BITS_PER_DIMENSION)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell (one per row). Consecutive indices are adjacent cells.

    This follows Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        lower_bits = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level) & 1 == 1
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & lower_bits)
            axes[0] ^= np.where(reflect, lower_bits, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _encode_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, by_word: bool
) -> DataFrame:
    broadcast_tokenizer = broadcast_file(docs.sparkSession, tokenizer_path)
    end_bytes = np.array([end_id], TOKEN_ID).tobytes()

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoder = text_encoder(broadcast_tokenizer.value)
        words = Words.of(texts)
        ids, bounds = (
            encoder.encode_words(words) if by_word else encoder.encode_texts(texts)
        )
        documents = [part.tobytes() + end_bytes for part in np.split(ids, bounds[1:-1])]
        return to_struct_array(
            curve_key=curve_keys(words),
            doc_tokens=np.diff(bounds) + 1,
            checksum=np.fromiter(map(zlib.crc32, documents), np.int64),
            ids=pa.array(documents, pa.binary()),
        )

    encoding = apply_arrow_udf(
        encode_batch,
        "curve_key long, doc_tokens long, checksum long, ids binary",
        "text",
    )
    encoded = docs.select("doc_id", encoding.alias("encoding"))
    return encoded.select(
        "doc_id", "encoding.*", F.monotonically_increasing_id().alias("row_id")
    )


def _split_into_pieces(positioned_docs: DataFrame, sequence_length: int) -> DataFrame:
    doc_start = F.col("doc_position")
    doc_end = F.col("doc_position") + F.col("doc_tokens")

    def build_piece(sequence_id):
        sequence_start = sequence_id * sequence_length
        position = F.greatest(doc_start, sequence_start)
        start = position - doc_start
        length = F.least(doc_end, sequence_start + sequence_length) - position
        ids = F.substring(
            "ids",
            (start * TOKEN_ID.itemsize + 1).cast("int"),
            (length * TOKEN_ID.itemsize).cast("int"),
        )
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (position - sequence_start).alias("offset"),
            ids.alias("ids"),
        )

    sequence_ids = F.sequence(
        *(
            F.call_function("div", pos, F.lit(sequence_length))
            for pos in (doc_start, doc_end - 1)
        )
    )
    pieces = F.transform(sequence_ids, build_piece)
    return positioned_docs.select(
        "doc_id", "doc_tokens", "curve_key", "doc_position", F.inline(pieces)
    )


def _unpack_token_ids(sequences: pa.Array) -> pa.Array:
    buffers = [b"".join(parts) for parts in sequences.to_pylist()]
    ids = np.frombuffer(b"".join(buffers), TOKEN_ID).astype(np.int32)
    return to_list_array(
        ids, bounds_of([len(buffer) // TOKEN_ID.itemsize for buffer in buffers])
    )
