"""Byte-level BPE encoding and decoding of a corpus, without a shuffle.

The vocabulary is a ``tokenizer.json`` file, broadcast to the workers. Token ids are packed into
binary values as little-endian unsigned 32-bit integers, the format that trainers read.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import TypedDict

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from tokenizers.pre_tokenizers import ByteLevel

from shelfscout.llm import arrays, corpus, pieces

# Pre-tokenization pattern: merges never cross matches. {L} and {N} stand for letters and numbers.
WORD_PATTERN = (
    r"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in a vocabulary file. The rest map to code points from 256 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

ENCODED_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, token_ids BINARY"

_DECODE_BATCH_BYTES = 1 << 20

# Bytes of text encoded per batch. A worker needs about twenty times this much memory.
_ENCODE_BATCH_BYTES = 2 << 20
_TOMBSTONE = -1


class Vocabulary(TypedDict):
    """Tokenizer data in built-in types, so workers can deserialize it without this package."""

    tokens: list[bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special_ids: dict[str, int]
    word_pattern: str


@cache
def _build_word_pattern() -> str:
    """Build the pre-tokenization regex, excluding characters too new for the tokenizers library."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    unsupported = [
        ord(char)
        for char in regex.findall(
            r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode)))
        )
        if unicodedata.category(char) == "Cn"
        and len(pre_tokenizer.pre_tokenize_str(f"{char}!")) == 1
    ]
    starts = arrays.run_starts(np.array(unsupported) - np.arange(len(unsupported)))
    ranges = "".join(
        f"{chr(unsupported[start])}-{chr(unsupported[end - 1])}"
        for start, end in zip(starts, [*starts[1:], len(unsupported)])
    )
    exclusion = f"--[{ranges}]" if ranges else ""
    return WORD_PATTERN.format(
        L=rf"[a-z[\p{{L}}{exclusion}]]", N=rf"[\p{{N}}{exclusion}]"
    )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE file, rejecting unsupported options that would change the token ids."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or not all(regex.fullmatch(r"[<\[][^\s.,]+", token) for token in special_ids)
    ):
        raise ValueError(f"{path} is no plain byte-level BPE vocabulary.")

    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + index): byte for index, byte in enumerate(unprintable)}
    vocab = model["vocab"]
    tokens = [b""] * (max((vocab | special_ids).values()) + 1)
    for token, token_id in (vocab | special_ids).items():
        tokens[token_id] = (
            token.encode()
            if token in special_ids
            else bytes(map(char_to_byte.get, token))
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return Vocabulary(
        tokens=tokens,
        byte_ids=[vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
        merges={
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        },
        special_ids=special_ids,
        word_pattern=_build_word_pattern(),
    )


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply ``merges``, which map a pair to its rank and its id: lowest rank, then leftmost first.

    Symbols form a doubly linked list and candidate merges are held in a priority queue. Stale
    entries, whose symbols have since changed, are skipped, so n symbols take O(n log n) time.
    """
    queue = [
        (merge[0], pos, merge[1], pair)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if (merge := merges.get(pair))
    ]
    heapify(queue)
    # The trailing sentinel also precedes the first symbol (as index -1), and never merges.
    symbols = [*symbols, _TOMBSTONE]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    while queue:
        _, pos, merged_id, (left, right) = heappop(queue)
        right_pos = next_pos[pos]
        if symbols[pos] != left or symbols[right_pos] != right:
            continue
        symbols[pos], symbols[right_pos] = merged_id, _TOMBSTONE
        next_pos[pos] = successor = next_pos[right_pos]
        prev_pos[successor] = pos
        if merge := merges.get(pair := (symbols[prev_pos[pos]], merged_id)):
            heappush(queue, (merge[0], prev_pos[pos], merge[1], pair))
        if merge := merges.get(pair := (merged_id, symbols[successor])):
            heappush(queue, (merge[0], pos, merge[1], pair))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _build_piece_encoder(vocabulary: Vocabulary) -> pieces.Encoder:
    byte_ids = vocabulary["byte_ids"]
    merges = vocabulary["merges"]
    special_ids = vocabulary["special_ids"]
    pre_tokenize = regex.compile(vocabulary["word_pattern"]).findall
    special_patterns = sorted(map(regex.escape, special_ids), key=len, reverse=True)
    split_on_special_tokens = regex.compile(
        f"({'|'.join(special_patterns) or '(?!)'})"
    ).split

    def encode(piece: str) -> list[int]:
        if piece.removeprefix(" ").isalpha():
            return merge_symbols([byte_ids[byte] for byte in piece.encode()], merges)
        ids = []
        for part in split_on_special_tokens(piece):
            if part in special_ids:
                ids.append(special_ids[part])
                continue
            for word in pre_tokenize(part):
                ids += merge_symbols([byte_ids[byte] for byte in word.encode()], merges)
        return ids

    return lambda texts: list(map(encode, texts))


def _build_token_table(vocabulary: Vocabulary) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing empty entry for out-of-range ids."""
    return pa.array([*vocabulary["tokens"], b""], pa.large_binary())


def _decode_ids(packed_ids: pa.Array, token_table: pa.Array) -> pa.Array:
    data, offsets = arrays.byte_view(packed_ids)
    token_bytes, token_offsets = arrays.byte_view(
        token_table.take(np.minimum(data.view("<u4"), len(token_table) - 1))
    )
    texts = np.split(token_bytes, token_offsets[offsets[1:-1] // 4])
    return pa.array([str(text.data, "utf-8", "replace") for text in texts])


def _encode_batches(
    shared: Broadcast, round_trip: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary, piece_cache = shared.value
    encoder = _build_piece_encoder(vocabulary)
    token_table = _build_token_table(vocabulary)
    for batch in arrays.split_batches_by_size(batches, "text", _ENCODE_BATCH_BYTES):
        ids = pieces.encode_by_piece(batch["text"], encoder, piece_cache)
        encoded = pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": ids.value_lengths(),
                "token_ids": pieces.pack_ids(
                    ids.values.to_numpy(), ids.offsets.to_numpy()
                ),
            }
        )
        for chunk in arrays.split_batches_by_size(
            [encoded], "token_ids", _DECODE_BATCH_BYTES
        ):
            if round_trip:
                chunk = chunk.append_column(
                    "decoded", _decode_ids(chunk["token_ids"], token_table)
                )
            yield chunk
        # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def _decode_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_table = _build_token_table(shared.value[0])
    for batch in arrays.split_batches_by_size(
        batches, "token_ids", _DECODE_BATCH_BYTES
    ):
        yield batch.select(["doc_id"]).append_column(
            "text", _decode_ids(batch["token_ids"], token_table)
        )


class ByteLevelBpe:
    """Encodes and decodes DataFrames with one vocabulary file. Duplicate rows are preserved."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shared = spark.sparkContext.broadcast((load_vocabulary(path), {}))

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Tokenize each row and return its ``doc_id``, ``n_tokens`` and packed ``token_ids``.

        Special tokens in the text map to their ids. With ``round_trip``, the same pass also decodes
        the ids into a ``decoded`` column.
        """
        schema = f"{ENCODED_SCHEMA}, decoded STRING" if round_trip else ENCODED_SCHEMA
        texts = docs.select(corpus.doc_id(), corpus.sanitized_text())
        return texts.mapInArrow(
            partial(_encode_batches, self._shared, round_trip), schema
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's ``token_ids`` and return its ``doc_id`` and ``text``.

        Null ids decode to empty text, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        ids = coalesce("token_ids", lit(b"")).alias("token_ids")
        return encoded.select(corpus.doc_id(), ids).mapInArrow(
            partial(_decode_batches, self._shared), "doc_id BIGINT, text STRING"
        )
