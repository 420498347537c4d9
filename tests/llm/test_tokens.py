import json
import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.tokens import decode_documents, encode_documents
from halfstar.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, Vocabulary
from tests.llm.corpus import create_documents_df, edge_case_rows, with_clashing_columns
from tests.support import assert_rows, create_df

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_TEXTS = [
    "It's  THEY'RE\tİstanbul ΟΔΟΣ é ½ 2024!!! \x1c\x85᠎﻿\0",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "a" * 127 + " " + "a" * 128 + " " + "a" * 129 + " " + "abc" * 20_000 + "!" * 999,
    "".join(random.Random(1).choices("theandingé", k=3_000)),
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], name)))


@pytest.fixture(scope="module", params=[WORD_LEVEL, BYTE_LEVEL])
def pair(request):
    return Vocabulary.load(request.param), load_reference_tokenizer(request.param)


def assert_matches_reference(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    ids = vocabulary.encode(texts)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        text for text, a, b in zip(texts, ids.to_pylist(), expected) if a != b
    ] == []
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_edge_case_texts_match_reference(pair):
    assert_matches_reference(pair, [*EDGE_CASE_TEXTS, "", " "])


def test_first_two_unicode_planes_match_reference(pair):
    chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_reference(pair, [f"a{char}̣!{char}" for char in chars])


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(), max_size=4))
def test_arbitrary_texts_match_reference(pair, texts):
    assert_matches_reference(pair, texts)


def test_encode_documents_matches_reference(spark):
    rows = [*edge_case_rows(random.Random(2)), *enumerate(EDGE_CASE_TEXTS)]
    reference = load_reference_tokenizer(WORD_LEVEL)
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    actual = encode_documents(
        docs_df, Vocabulary.load(WORD_LEVEL), decoded=True
    ).collect()
    encoded = [
        (i, reference.encode(text or "", add_special_tokens=False).ids)
        for i, text in rows
    ]
    expected = [
        (i, ids, reference.decode(ids, skip_special_tokens=False)) for i, ids in encoded
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_byte_level_vocabulary_round_trips_text(spark):
    vocabulary = Vocabulary.load(BYTE_LEVEL)
    rows = list(enumerate(EDGE_CASE_TEXTS))
    encoded_df = encode_documents(create_documents_df(spark, rows), vocabulary)
    invalid_rows = [(8, None), (9, [64, None, -1, 10**6, 65])]
    invalid_df = create_df(spark, invalid_rows, "doc_id LONG, ids ARRAY<INT>")
    assert_rows(
        decode_documents(encoded_df.union(invalid_df), vocabulary),
        [*rows, (8, ""), (9, "ab")],
    )
    assert encode_documents(create_documents_df(spark, []), vocabulary).isEmpty()


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(load_reference_tokenizer(WORD_LEVEL).to_str())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="only plain"):
        Vocabulary.load("random.json", str(tmp_path))
