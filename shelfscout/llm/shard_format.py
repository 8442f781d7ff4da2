"""Binary format for grammar-compressed shards of token ids. A file is a concatenation of shards.

All numbers are little-endian. The terminals are the token ids that occur in the shard, numbered in
ascending order. Symbols and lengths are each bit-packed at the width needed for the largest value.

========== ======================================================================
header     magic; the counts of possible ids, rules, symbols, ids and documents;
           and the bit width of a length
terminals  presence bitmap with one bit per possible id
rules      two symbols per rule
lengths    per rule, the number of ids it expands to
marks      seek points: one int64 token offset per ``SYMBOLS_PER_SEEK_POINT``
           symbols
sequence   the compressed symbol sequence
documents  per document: id (int64), null flag, end token offset
========== ======================================================================
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from shelfscout.llm import arrays
from shelfscout.llm.grammar import Grammar, compress

MAGIC = b"REPAIR02"
HEADER_FORMAT = "<8s6Q"
SYMBOLS_PER_SEEK_POINT = 1024
DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?"), ("end", "<i8")])


def _packed_size(count: int, bit_width: int) -> int:
    return -(-count * bit_width // 8)


def _pack_bits(values: np.ndarray, bit_width: int) -> np.ndarray:
    """Pack values into a byte array using ``bit_width`` bits per value."""
    bits = np.unpackbits(values.astype("<u4").ravel().view(np.uint8), bitorder="little")
    return np.packbits(bits.reshape(-1, 32)[:, :bit_width], bitorder="little")


def _unpack_bits(data: bytes, count: int, bit_width: int) -> np.ndarray:
    """Unpack ``count`` values from bytes produced by ``_pack_bits``."""
    words = np.ndarray(len(data) + 1, "<i8", data + bytes(8), strides=1)
    bit_offsets = np.arange(count) * bit_width
    return words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << bit_width) - 1


def encode_shard(
    doc_ids: pa.Array, token_ids: np.ndarray, end_offsets: np.ndarray
) -> bytes:
    """Encode a shard from concatenated ``token_ids`` and per-document ``end_offsets``."""
    is_present = np.bincount(token_ids) > 0
    grammar, sequence = compress((is_present.cumsum() - 1).take(token_ids))
    symbol_bits = (grammar.terminals + len(grammar.rules)).bit_length()
    length_bits = int(grammar.lengths.max(initial=1)).bit_length()
    documents = np.rec.fromarrays(
        [doc_ids.fill_null(0), doc_ids.is_null(), end_offsets], DOCUMENT_DTYPE
    )
    sections = (
        _pack_bits(is_present, 1),
        _pack_bits(grammar.rules, symbol_bits),
        _pack_bits(grammar.lengths, length_bits),
        arrays.lengths_to_offsets(grammar.sizes().take(sequence))[
            :-1:SYMBOLS_PER_SEEK_POINT
        ].astype("<i8"),
        _pack_bits(sequence, symbol_bits),
        documents,
    )
    counts = (
        len(is_present),
        len(grammar.rules),
        len(sequence),
        len(token_ids),
        len(documents),
        length_bits,
    )
    return struct.pack(HEADER_FORMAT, MAGIC, *counts) + b"".join(
        section.tobytes() for section in sections
    )


class ShardReader:
    """Reads the shard at ``offset`` in an open file, loading tokens and documents on demand."""

    def __init__(self, file: pa.NativeFile, offset: int) -> None:
        self._file = file
        file.seek(offset)
        magic, *counts = struct.unpack(
            HEADER_FORMAT, file.read(struct.calcsize(HEADER_FORMAT))
        )
        if magic != MAGIC:
            raise ValueError(f"There is no token shard at offset {offset}.")
        (
            n_possible_ids,
            n_rules,
            self._length,
            self.n_tokens,
            self._n_documents,
            length_bits,
        ) = counts
        self._ids = np.flatnonzero(self._read_packed(n_possible_ids, 1)).astype(
            np.uint32
        )
        self._bits = (len(self._ids) + n_rules).bit_length()
        rules = self._read_packed(2 * n_rules, self._bits).reshape(n_rules, 2)
        self._grammar = Grammar(
            len(self._ids), rules, self._read_packed(n_rules, length_bits)
        )
        self._marks = self._read("<i8", -(-self._length // SYMBOLS_PER_SEEK_POINT))
        self._sequence_offset = file.tell()

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and the offsets that delimit their tokens."""
        self._file.seek(self._sequence_offset + _packed_size(self._length, self._bits))
        table = self._read(DOCUMENT_DTYPE, self._n_documents)
        doc_ids = pa.array(table["id"].copy(), mask=table["is_null"].copy())
        return doc_ids, np.append(0, table["end"])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, relative to the shard."""
        if not 0 <= start < stop <= self.n_tokens:
            raise IndexError(
                f"The shard has {self.n_tokens} ids, not those of {start}:{stop}."
            )
        start_block, end_block = np.searchsorted(self._marks, [start + 1, stop]) - [
            1,
            0,
        ]
        symbol_offset = start_block * SYMBOLS_PER_SEEK_POINT
        token_offset = self._marks[start_block]
        self._file.seek(self._sequence_offset + _packed_size(symbol_offset, self._bits))
        symbols = self._read_packed(
            min(end_block * SYMBOLS_PER_SEEK_POINT, self._length) - symbol_offset,
            self._bits,
        )
        return self._ids.take(
            self._grammar.expand(symbols, start - token_offset, stop - token_offset)
        )

    def _read(self, dtype: np.dtype | str, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read(count * np.dtype(dtype).itemsize), dtype, count
        )

    def _read_packed(self, count: int, bit_width: int) -> np.ndarray:
        return _unpack_bits(
            self._file.read(_packed_size(count, bit_width)), count, bit_width
        )
