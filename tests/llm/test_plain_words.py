"""The fast path for plain words must produce the same token IDs as the full tokenizer."""

import random

import pyarrow as pa
from tokenizers import Tokenizer

from shelfscout.llm import token_files
from shelfscout.llm.pieces import resolve_tokenizer_path
from shelfscout.llm.queries import WORD_VOCABULARY


def test_fast_path_matches_full_text_tokenization():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
    encode = token_files._build_text_encoder(tokenizer, {})
    assert encode.keywords["encode"].__name__ == "encode_words"
    rng = random.Random(0)
    rare_chars = map(chr, [*range(256), *range(0x400, 0x460)])
    fragments = [*"aeinrsté.   " * 60, *rare_chars, *"語Σİ\u0301", "<|endoftext|>"]
    mixed_texts = ["".join(rng.choices(fragments, k=150)) for _ in range(2000)]
    for texts in (
        [""],
        ["only plain words"],
        ["?!"],
        mixed_texts[:1500],
        mixed_texts[500:],
    ):
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert encode(pa.array(texts)).to_pylist() == [
            encoding.ids for encoding in expected
        ]
