"""Test BPE and token files against full-text encoding with the tokenizers library."""

import hashlib
import random
import sys
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfscout.llm import queries
from shelfscout.llm.bpe import ByteLevelBpe, load_vocabulary
from shelfscout.llm.grammar import MIN_PAIR_FREQUENCY, compress
from shelfscout.llm.pieces import resolve_tokenizer_path
from shelfscout.llm.shard_format import ShardReader, encode_shard
from shelfscout.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.samples import to_multiset, documents, id_order, make_edge_case_documents

FRAGMENTS = [
    *" " * 6,
    *"\n\n\t\r..,,'!-0aAzZsßİΣ漢😀́ \u0085 　\x1c\x00",
    *(
        "'s",
        "'LL",
        "word",
        "The",
        "12",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
    ),
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_rows(tokenizer, rows):
    texts = [text or "" for _, text in rows]
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def make_edge_case_rows():
    rng = random.Random(0)
    characters = [
        chr(codepoint)
        for codepoint in range(0, sys.maxunicode, 37)
        if not 0xD800 <= codepoint < 0xE000
    ]
    return [
        *make_edge_case_documents(),
        *(
            (i, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))))
            for i in range(1500)
        ),
        (
            2000,
            "".join(f"a{character}'s {character}1" for character in characters[:6000]),
        ),
    ]


def test_bpe_round_trip_on_edge_cases(spark):
    rows = make_edge_case_rows()
    tokenizer = ByteLevelBpe(spark, resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    result_df = tokenizer.encode(documents(spark, rows), round_trip=True)
    expected = [
        (doc_id, len(ids), packed(ids), text or "")
        for (doc_id, text), ids in zip(
            rows, encode_rows(load_reference_tokenizer(queries.BYTE_VOCABULARY), rows)
        )
    ]
    assert to_multiset(result_df) == to_multiset(expected)
    assert tokenizer.encode(documents(spark, [])).collect() == []


def test_decode_handles_invalid_utf8_and_unknown_ids(spark):
    rng = random.Random(1)
    sequences = [[*rng.choices(range(256), k=6), 50256, 99999] for _ in range(200)]
    tokenizer = ByteLevelBpe(spark, resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    table = pa.table(
        {"doc_id": range(201), "token_ids": [*map(packed, sequences), None]}
    )
    expected = load_reference_tokenizer(queries.BYTE_VOCABULARY).decode_batch(
        sequences, skip_special_tokens=False
    )
    assert to_multiset(tokenizer.decode(spark.createDataFrame(table))) == to_multiset(
        enumerate([*expected, ""])
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(resolve_tokenizer_path(queries.WORD_VOCABULARY))


def test_sample_corpus_round_trip(spark, corpus_folder, corpus_rows):
    encoded = encode_rows(
        load_reference_tokenizer(queries.BYTE_VOCABULARY), corpus_rows
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(b).hexdigest() for b in (packed(ids), text.encode())),
        )
        for (doc_id, text), ids in zip(corpus_rows, encoded)
    ]
    assert to_multiset(queries.bpe_round_trip(spark, corpus_folder)) == to_multiset(
        expected
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=300), st.data()
)
def test_shard_reader_supports_arbitrary_ranges(pattern, data):
    ids = np.concatenate(
        [pattern * 3, np.arange(data.draw(st.sampled_from([0, 2500]))), pattern]
    )
    shard = encode_shard(pa.array([None, 7]), ids, np.array([1, len(ids)]))
    reader = ShardReader(pa.BufferReader(b"before" + shard), 6)
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert reader.tokens(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.documents()[0].to_pylist() == [None, 7]


def test_repeated_sequences_compress_to_nested_rules():
    grammar, sequence = compress(
        np.tile(np.random.default_rng(0).integers(0, 9, 50), 400)
    )
    assert len(sequence) + 2 * len(grammar.rules) < 400
    assert grammar.lengths.max() >= 50


@pytest.mark.parametrize("vocabulary", [1, 2, 30, 3000])
def test_compression_replaces_all_frequent_pairs(vocabulary):
    rng = np.random.default_rng(vocabulary)
    passages = [rng.zipf(1.3, size) % vocabulary for size in rng.integers(1, 400, 150)]
    ids = np.concatenate([passages[rank % 150] for rank in rng.zipf(1.2, 500)])
    grammar, sequence = compress(ids)
    assert (grammar.expand(sequence, 0, len(ids)) == ids).all()
    sequence_str = "".join(map(chr, sequence))
    assert (
        max(map(sequence_str.count, set(map("".join, pairwise(sequence_str)))))
        < MIN_PAIR_FREQUENCY
    )


def check_token_files(spark, folder, tokenizer, rows):
    result_rows = read_token_files(spark, folder).orderBy("start").collect()
    expected = [
        (row[0], packed([*ids, 1]))
        for row, ids in zip(rows, encode_rows(tokenizer, rows))
    ]
    assert to_multiset(
        (row.doc_id, row.token_ids) for row in result_rows
    ) == to_multiset(expected)
    assert [row.doc_id for row in result_rows] == sorted(
        (row[0] for row in rows), key=id_order
    )
    offsets = accumulate((len(row.token_ids) // 4 for row in result_rows), initial=0)
    assert [row.start for row in result_rows] == list(offsets)[:-1]
    return b"".join(row.token_ids for row in result_rows)


@pytest.mark.parametrize(
    "vocabulary", [queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY]
)
def test_token_stream_is_written_in_doc_id_order(
    spark, scattered, tmp_path, vocabulary
):
    rows = make_edge_case_rows()
    folder = tmp_path / "with space"
    write_token_files(
        documents(spark, rows), str(folder), resolve_tokenizer_path(vocabulary), 1, 100
    )
    (folder / "data" / "part-0000000-lost.repair").write_bytes(
        b"left by a lost executor"
    )
    stream = check_token_files(
        spark, str(folder), load_reference_tokenizer(vocabulary), rows
    )
    range_rows = (
        read_token_range(spark, str(folder), 333, 9000).orderBy("start").collect()
    )
    assert b"".join(row.token_ids for row in range_rows) == stream[4 * 333 : 4 * 9000]


def test_encodes_full_texts_when_tokens_can_span_words(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "end": 1, "a b": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(";")
    tokenizer.save(tokenizer_path := str(tmp_path / "phrases.json"))
    rows = [(1, "a b;c d;a b")]
    write_token_files(documents(spark, rows), str(tmp_path), tokenizer_path, end_id=1)
    assert check_token_files(spark, str(tmp_path), tokenizer, rows) == packed(
        [2, 0, 2, 1]
    )


def test_token_files_for_empty_table(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(queries.WORD_VOCABULARY)
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_path, end_id=1
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_corpus_token_files_match_reference(spark, corpus_folder, corpus_rows):
    rows = sorted(corpus_rows)
    expected = []
    offset = 0
    for (doc_id, _), ids in zip(
        rows, encode_rows(load_reference_tokenizer(queries.WORD_VOCABULARY), rows)
    ):
        expected.append((doc_id, offset, len(ids) + 1, zlib.crc32(packed([*ids, 1]))))
        offset += len(ids) + 1
    assert to_multiset(queries.token_files(spark, corpus_folder)) == to_multiset(
        expected
    )
