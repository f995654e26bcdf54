import hashlib
import json
import os

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatch.errors import SetupError
from haulwatch.llm import bpe, queries
from haulwatch.llm.corpus import TOKENIZER_FILE, standard_tokenizer
from haulwatch.session import create_local_frame
from tests.llm.builders import documents, collect_sorted_rows

TEXTS = [
    "It's 1,024 o'clock: they'LL say we've WON!!",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "İstanbul ΟΔΟΣ ǅ ẞ é ́ 한국어 ᄒᆞᆫ 東京 👩‍👩‍👧 ½ Ⅷ ٣",
    "a\x1cb\x1fc\x85d e᠎f g​h﻿i\x00j \t\r\n k  ",
    "a" * 20_001 + "ab" * 5_000,
    "",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_round_trip(name, texts):
    reference = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    ids = [
        enc.ids
        for enc in reference.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    return list(zip(ids, reference.decode_batch(ids, skip_special_tokens=False)))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    tokenizer = bpe.Tokenizer.from_file(get_tokenizer_path(name))
    result = (
        bpe.decode(bpe.encode(documents(spark, TEXTS), tokenizer), tokenizer)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.token_ids, row.decoded) for row in result] == reference_round_trip(
        name, TEXTS
    )
    if name != TOKENIZER_FILE:
        assert [row.decoded for row in result] == TEXTS


def test_encode_matches_tokenizers_library_on_first_two_unicode_planes(spark):
    chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " ".join(f"a{char}̣!" for char in chars[i : i + 64])
        for i in range(0, len(chars), 64)
    ]
    encoded = (
        bpe.encode(documents(spark, texts), standard_tokenizer())
        .toArrow()
        .sort_by("doc_id")
    )
    expected = [ids for ids, _ in reference_round_trip(TOKENIZER_FILE, texts)]
    assert [
        hex(ord(text[1]))
        for text, ids, ref in zip(texts, encoded["token_ids"].to_pylist(), expected)
        if ids != ref
    ] == []


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=30),
    st.permutations(["a a", "a b", "b c", "ab c", "aa a", "a bc", "aa aa", "c a"]),
)
def test_priority_queue_merge_matches_naive_bpe(word, pairs):
    vocab = {
        token: i
        for i, token in enumerate(
            ["a", "b", "c", *(pair.replace(" ", "") for pair in pairs)]
        )
    }
    merges = {
        tuple(map(vocab.get, pair.split())): (rank, vocab[pair.replace(" ", "")])
        for rank, pair in enumerate(pairs)
    }
    symbols = [vocab[char] for char in word]
    merged = bpe.merge_symbols(symbols, merges)
    while candidates := [
        (*merges[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        _, token, i = min(candidates)
        symbols[i : i + 2] = [token]
    assert merged == symbols


def test_decode_skips_null_and_out_of_range_ids(spark):
    df = create_local_frame(
        spark,
        [(1, [0, None, -1, 10**6, 2]), (2, None), (3, [])],
        "id long, token_ids array<int>",
    )
    assert collect_sorted_rows(
        bpe.decode(df, standard_tokenizer()), "id", "decoded"
    ) == [(1, "! #"), (2, ""), (3, "")]
    assert standard_tokenizer().decode_all(pa.array([], pa.list_(pa.int32()))) == []


def test_tokenizes_edge_case_rows_and_preserves_columns(odd_docs):
    result = bpe.encode_and_decode(odd_docs, standard_tokenizer())
    rows = result.collect()
    assert (
        sorted(result.columns) == sorted(odd_docs.columns)
        and len(rows) == odd_docs.count()
    )
    assert [(row.token_ids, row.decoded) for row in rows] == reference_round_trip(
        TOKENIZER_FILE, [row.text for row in rows]
    )
    assert bpe.encode(odd_docs.limit(0), standard_tokenizer()).isEmpty()


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    with open(get_tokenizer_path(TOKENIZER_FILE), encoding="utf-8") as file:
        spec = json.load(file) | {"pre_tokenizer": {"type": "Whitespace"}}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(SetupError):
        bpe.Tokenizer.from_file(str(tmp_path / "other.json"))


def test_document_tokens_query_hashes_ids_and_decoded_text(spark, small_corpus):
    docs = small_corpus.table("documents").collect()
    expected = [
        (
            doc.doc_id,
            len(ids),
            *(
                hashlib.sha256(text.encode()).hexdigest()
                for text in (" ".join(map(str, ids)), decoded)
            ),
        )
        for doc, (ids, decoded) in zip(
            docs, reference_round_trip(TOKENIZER_FILE, [doc.text for doc in docs])
        )
    ]
    assert sorted(
        collect_sorted_rows(queries.document_tokens(spark, small_corpus.path))
    ) == sorted(expected)
