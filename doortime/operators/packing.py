"""Serialize batches of rows into compressed blobs that Spark can shuffle and cache without per-row overhead."""

from functools import lru_cache

import numpy as np
import pyarrow as pa


def packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize the output of ``packed`` into a record batch. The payload must contain at least one row."""
    reader = pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return pa.concat_batches(list(reader))


def pack_codes(codes: np.ndarray) -> bytes:
    """Bit-pack a ``[column, row]`` matrix of unsigned ``codes``; narrow columns share a word of the matrix's dtype."""
    n_bits = bytes(
        max_code.bit_length() for max_code in codes.max(axis=1, initial=1).tolist()
    )
    n_words, layout = _compute_bit_layout(n_bits, 8 * codes.itemsize)
    words = np.zeros((n_words, codes.shape[1]), codes.dtype)
    for column, (word, shift) in zip(codes, layout):
        words[word] |= column << shift
    return words.tobytes() + n_bits + codes.itemsize.to_bytes(2)


def unpack_codes(payload: bytes | pa.Buffer, n_columns: int) -> np.ndarray:
    """Decode the output of ``pack_codes`` into the original matrix."""
    payload = memoryview(payload)
    footer_start = -n_columns - 2
    n_bits = bytes(payload[footer_start:-2])
    word_bytes = int.from_bytes(bytes(payload[-2:]))
    n_words, layout = _compute_bit_layout(n_bits, 8 * word_bytes)
    words = np.frombuffer(payload[:footer_start], f"u{word_bytes}").reshape(n_words, -1)
    codes = np.empty((n_columns, words.shape[1]), words.dtype)
    for column, bits, (word, shift) in zip(codes, n_bits, layout):
        np.bitwise_and(
            words[word] >> shift if shift else words[word], 2**bits - 1, out=column
        )
    return codes


@lru_cache
def _compute_bit_layout(
    n_bits: bytes, word_bits: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the word count and each column's ``(word, shift)``, using first-fit decreasing bin packing."""
    used_bits = [0] * len(n_bits)
    layout = [(0, 0)] * len(n_bits)
    for column in sorted(range(len(n_bits)), key=n_bits.__getitem__, reverse=True):
        word = next(
            word
            for word, bits in enumerate(used_bits)
            if bits + n_bits[column] <= word_bits
        )
        layout[column] = word, used_bits[word]
        used_bits[word] += n_bits[column]
    return len(used_bits) - used_bits.count(0), layout
