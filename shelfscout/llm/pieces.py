"""Tokenise a corpus by splitting it into pieces, so each worker encodes a distinct word once."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscout.llm import arrays

# Bytes of text per tokenisation batch, and the size at which a worker evicts half its piece cache.
BATCH_BYTES = 8 << 20
CACHE_BYTES = 64 << 20

ID_LIST_TYPE = pa.large_list(pa.uint32())

# Bytes that can start a word but cannot start whitespace or a special token.
_WORD_LEAD_BYTES = {
    *(string.ascii_letters + string.digits).encode(),
    *range(0xC3, 0xE1),
    *range(0xE4, 0xF5),
}

Encoder = Callable[[list[str]], list[list[int]] | pa.LargeListArray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _classify_bytes(data: np.ndarray, *byte_classes: Iterable[int]) -> np.ndarray:
    """Map each byte to the 1-based index of its class, or 0 if it belongs to none."""
    table = np.zeros(256, np.uint8)
    for class_id, members in enumerate(byte_classes, 1):
        table[list(members)] = class_id
    return np.frombuffer(data.tobytes().translate(table.tobytes()), np.uint8)


def split_into_pieces(texts: pa.Array) -> pa.LargeListArray:
    """Split texts before a word's leading space or newline and before its trailing period or comma.

    Common pre-tokenisation patterns always split at these positions, regardless of context.
    """
    data, offsets = arrays.byte_view(texts)
    # A pair of adjacent class 1 bytes marks a word start; a class 2 pair marks a word end.
    left_classes = _classify_bytes(data[:-1], b" \n", string.ascii_letters.encode())
    pair_classes = left_classes & _classify_bytes(data[1:], _WORD_LEAD_BYTES, b".,")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = pair_classes == 1
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= pair_classes == 2
    # In UTF-8, 0xC3 plus one byte is an accented letter, except for the times and division signs.
    lead_indices = np.flatnonzero(data[:-2] == 0xC3)
    is_accented = _classify_bytes(
        data[lead_indices + 1], set(range(0x80, 0xC0)) - {0x97, 0xB7}
    )
    is_word_end = is_accented & _classify_bytes(data[lead_indices + 2], b".,")
    is_boundary[lead_indices[is_word_end > 0] + 2] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(boundaries, offsets), pieces)


def _encode_with_cache(
    pieces: pa.Array, encode: Encoder, memory: dict
) -> pa.LargeListArray:
    """Return each piece's token ids, calling ``encode`` only for those not cached in ``memory``."""
    cached_pieces = memory.get("pieces", pa.array([], pieces.type))
    ids = memory.get("ids", pa.array([], ID_LIST_TYPE))
    # Build the hash table on the batch, which has far fewer pieces than the cache.
    dict_encoded = pieces.dictionary_encode()
    matches = pc.index_in(cached_pieces, dict_encoded.dictionary)
    cache_indices = np.full(len(dict_encoded.dictionary), -1)
    cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
    misses = dict_encoded.dictionary.filter(is_miss := cache_indices < 0)
    cache_indices[is_miss] = len(cached_pieces) + np.arange(len(misses))
    cached_pieces = pa.concat_arrays([cached_pieces, misses])
    chunks = (
        misses[start : start + 8192].to_pylist()
        for start in range(0, len(misses), 8192)
    )
    ids = pa.concat_arrays(
        [ids, *(pa.array(encode(chunk), ID_LIST_TYPE) for chunk in chunks)]
    )
    # Frequent words tend to appear early, so evict the newest entries first.
    n_retained = len(ids) // (1 + (cached_pieces.nbytes + ids.nbytes) // CACHE_BYTES)
    memory.update(pieces=cached_pieces[:n_retained], ids=ids[:n_retained])
    return ids.take(cache_indices[dict_encoded.indices])


def encode_by_piece(
    texts: pa.Array,
    encode: Encoder,
    memory: dict,
    fold: Callable[[pa.Array], pa.Array] | None = None,
) -> pa.LargeListArray:
    """Return the token ids of each text.

    ``memory`` caches encoded pieces across calls; in a broadcast variable, it lasts for the
    worker's lifetime. ``fold`` optionally normalises pieces with the same ids to a canonical form.
    """
    pieces = split_into_pieces(texts)
    dict_encoded = pieces.values.dictionary_encode()
    distinct_pieces = fold(dict_encoded.dictionary) if fold else dict_encoded.dictionary
    ids = _encode_with_cache(distinct_pieces, encode, memory).take(dict_encoded.indices)
    return pa.LargeListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between consecutive offsets into binary values of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * 4),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
