"""Store a corpus as a single token id stream in grammar-compressed files, ordered by ``doc_id``.

The output folder contains ``data``, with one shard file per ``doc_id`` range, and the Parquet table
``manifest``, with one row per shard. See ``shard_format`` for the shard layout.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from shelfscout.llm import arrays, corpus, pieces
from shelfscout.llm.shard_format import ShardReader, encode_shard
from shelfscout.llm.shared_files import make_attempt_file_name, create_file, open_file
from shelfscout.llm.workspace import Workspace, materialize
from shelfscout.session import get_shuffle_partitions
from shelfscout.sources.files import AtomicFolder

SHARD_TOKENS = 1 << 19

SHARDS_SCHEMA = (
    "file STRING, offset BIGINT, n_documents BIGINT, n_tokens BIGINT, start BIGINT"
)
DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY"

# The two preprocessing configs whose fast paths are known to produce identical token ids: the
# standard byte-level pattern, and lowercased words with the whitespace between them removed.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_BYTE_LEVEL_STEPS = [{**_BYTE_LEVEL_CONFIG, "use_regex": True}]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL_CONFIG, "use_regex": False},
]

# Lowercase and any-case patterns for "simple" words: Latin-1 and basic Cyrillic letters only,
# which NFC normalization leaves unchanged.
_LOWERCASE_WORD_PATTERN = "^[a-zß-öø-ÿа-џ]+$"
_CASED_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+$"


def _normalize_words(parts: pa.Array) -> pa.Array:
    """Trim spaces and newlines around purely alphabetic pieces, and lowercase simple words."""
    words = pc.ascii_trim(parts, " \n")
    lowered = pc.if_else(
        pc.match_substring_regex(words, _CASED_WORD_PATTERN),
        pc.utf8_lower(words),
        words,
    )
    return pc.if_else(pc.utf8_is_alpha(words), lowered, parts)


def _build_word_encoder(tokenizer: Tokenizer, encode: pieces.Encoder) -> pieces.Encoder:
    """Wrap ``encode`` with a fast path if the vocabulary has an end-of-word suffix.

    The fast path passes all simple words to the model as a single text, bypassing the normalizer
    and regex pre-tokenization.
    """
    if not (suffix := getattr(tokenizer.model, "end_of_word_suffix", None)):
        return encode
    word_end_ids = [
        idx for token, idx in tokenizer.get_vocab().items() if token.endswith(suffix)
    ]
    byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
    # One- and two-byte UTF-8 characters cover every byte value that can occur in a simple word.
    alphabet = "".join(map(chr, range(0x800)))
    [(mapped_alphabet, _)] = byte_level.pre_tokenize_str(alphabet)
    byte_to_char = np.zeros(256, "<u4")
    byte_to_char[list(alphabet.encode())] = arrays.code_points(mapped_alphabet)
    model = Tokenizer(tokenizer.model)
    model.pre_tokenizer = CharDelimiterSplit(chr(byte_to_char[ord(" ")]))
    is_word_end = np.isin(np.arange(tokenizer.get_vocab_size()), word_end_ids)

    def encode_words(texts: list[str]) -> pa.LargeListArray:
        is_simple = np.asarray(
            pc.match_substring_regex(pa.array(texts), _LOWERCASE_WORD_PATTERN)
        )
        joined = np.frombuffer(" ".join(compress(texts, is_simple)).encode(), np.uint8)
        [encoding] = model.encode_batch_fast(
            [byte_to_char[joined].tobytes().decode("utf-32-le")]
        )
        ids = np.array(encoding.ids, np.uint32)
        simple_ids = pa.LargeListArray.from_arrays(
            np.r_[0, is_word_end[ids].nonzero()[0] + 1], ids
        )
        if len(simple_ids) != is_simple.sum():
            return pa.array(encode(texts), pieces.ID_LIST_TYPE)
        fallback_ids = pa.array(
            encode(list(compress(texts, ~is_simple))), pieces.ID_LIST_TYPE
        )
        indices = (
            np.where(
                is_simple, is_simple.cumsum(), len(simple_ids) + (~is_simple).cumsum()
            )
            - 1
        )
        return pa.concat_arrays([simple_ids, fallback_ids]).take(indices)

    return encode_words


def _get_preprocessing_steps(tokenizer: Tokenizer) -> list[dict] | None:
    """Return the normalizer and pre-tokenizer configs, or None if added tokens can span pieces."""
    for added_token in tokenizer.get_added_tokens_decoder().values():
        depends_on_context = (
            added_token.lstrip or added_token.rstrip or added_token.single_word
        )
        if depends_on_context or not re.fullmatch(r"<[^\s.,]*>", added_token.content):
            return None
    steps = []
    for component in (tokenizer.normalizer, tokenizer.pre_tokenizer):
        if component is not None:
            config = json.loads(component.__getstate__())
            steps += config.get("normalizers", config.get("pretokenizers", [config]))
    return steps


def _build_text_encoder(
    tokenizer: Tokenizer, memory: dict
) -> Callable[[pa.Array], pa.LargeListArray]:
    """Build the fastest equivalent encoder: per normalized piece, per raw piece or per text."""

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    steps = _get_preprocessing_steps(tokenizer)
    piece_encoder = partial(pieces.encode_by_piece, memory=memory)
    if steps == _WORD_LEVEL_STEPS:
        return partial(
            piece_encoder,
            encode=_build_word_encoder(tokenizer, encode),
            fold=_normalize_words,
        )
    if steps == _BYTE_LEVEL_STEPS:
        return partial(piece_encoder, encode=encode)
    return lambda texts: pa.array(encode(texts.to_pylist()), pieces.ID_LIST_TYPE)


def _encode_shards(
    shared: Broadcast, end_id: int, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[bytes, int, int]]:
    """Encode consecutive documents into shards, yielding (shard, document count, token count)."""
    # Each task gets one core, so the tokenizer's thread pool would only contend with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = _build_text_encoder(*shared.value)
    for batch in arrays.split_batches_by_size(batches, "text", pieces.BATCH_BYTES):
        encoded = encode(arrays.sanitize_utf8(batch["text"]))
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        n_shards = -(-len(ids) // shard_tokens)
        shard_starts = arrays.run_starts(offsets[:-1] * n_shards // len(ids)).tolist()
        for start, end in zip(shard_starts, [*shard_starts[1:], len(batch)]):
            token_ids = ids[offsets[start] : offsets[end]]
            doc_ends = offsets[start + 1 : end + 1]
            shard = encode_shard(
                batch["doc_id"][start:end], token_ids, doc_ends - offsets[start]
            )
            yield shard, end - start, len(token_ids)


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and write the token ids to ``folder``.

    The folder must not already contain a manifest. Null or empty texts produce only ``end_id``, and
    duplicate rows are preserved. Returns the manifest: each shard's ``file``, byte ``offset``,
    ``n_documents``, ``n_tokens`` and ``start`` position in the global token stream.
    """
    spark = docs_df.sparkSession
    folder = AtomicFolder(spark, folder).uri
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_broadcast = spark.sparkContext.broadcast((tokenizer, {}))
    encode_shards = partial(_encode_shards, tokenizer_broadcast, end_id, shard_tokens)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = make_attempt_file_name(".repair")
        entries = []
        start = 0
        with create_file(f"{folder}/data/{file_name}") as file:
            for shard, n_documents, n_tokens in encode_shards(
                chain([first_batch], batches)
            ):
                entries.append((file_name, file.tell(), n_documents, n_tokens, start))
                file.write(shard)
                start += n_tokens
        column_names = ["file", "offset", "n_documents", "n_tokens", "start"]
        yield pa.record_batch(list(map(list, zip(*entries))), column_names)

    with Workspace(spark) as workspace:
        shards_df = workspace.table(
            corpus.to_keyed_texts(docs_df)
            .select("key.*", "text", corpus.tie_breaker())
            .repartitionByRange("doc_id", "variant", "tie_breaker")
            .sortWithinPartitions("doc_id", "variant")
            .mapInArrow(write_partition, SHARDS_SCHEMA)
        )
        # Only one token count per partition is collected to compute each file's global offset.
        totals = (
            shards_df.groupBy("file")
            .agg(F.sum("n_tokens").alias("n"))
            .toArrow()
            .sort_by("file")
        )
        base_offsets = {
            "file": totals["file"],
            "base": arrays.lengths_to_offsets(totals["n"].to_numpy())[:-1],
        }
        manifest_df = shards_df.join(
            broadcast(spark.createDataFrame(pa.table(base_offsets))), "file"
        )
        return materialize(
            manifest_df.withColumn("start", expr("start + base")).drop("base"),
            f"{folder}/manifest",
        )


def _open_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[ShardReader, int]]:
    for file_name, offset, start in arrays.rows_of(batches):
        with open_file(f"{folder}/data/{file_name}") as file:
            yield ShardReader(file, offset), start


def _plan_shard_reads(
    spark: SparkSession, folder: str, condition: str = "true"
) -> DataFrame:
    manifest_df = (
        spark.read.schema(SHARDS_SCHEMA).parquet(f"{folder}/manifest").filter(condition)
    )
    return manifest_df.select("file", "offset", "start").repartition(
        get_shuffle_partitions(spark)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's position in the token stream. The token ids include the end id and
    are packed as little-endian unsigned 32-bit integers.
    """
    folder = AtomicFolder(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_start in _open_shards(folder, batches):
            doc_ids, offsets = shard.documents()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": shard_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pieces.pack_ids(
                        shard.tokens(0, shard.n_tokens), offsets
                    ),
                }
            )

    return _plan_shard_reads(spark, folder).mapInArrow(read_partition, DOCUMENTS_SCHEMA)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and ``token_ids`` per shard.

    Only the grammar symbols that cover the range are read and expanded.
    """
    folder = AtomicFolder(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_start in _open_shards(folder, batches):
            ids = shard.tokens(
                max(start - shard_start, 0), min(stop - shard_start, shard.n_tokens)
            )
            packed_ids = ids.astype("<u4").tobytes()
            yield pa.record_batch(
                {"start": [max(start, shard_start)], "token_ids": [packed_ids]}
            )

    overlap_filter = f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    return _plan_shard_reads(spark, folder, overlap_filter).mapInArrow(
        read_partition, "start BIGINT, token_ids BINARY"
    )
