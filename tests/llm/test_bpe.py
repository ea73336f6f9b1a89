"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import hashlib
import json
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revwatch.llm.bpe import (
    BytePairCodec,
    decode,
    encode,
    round_trip,
    run_bpe_round_trip,
)
from revwatch.llm.corpus import read_corpus
from revwatch.llm.tokenizing import CachedWordEncoder, library_encoder
from tests.compare import create_df, get_query_plan, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    tokenizer_path,
)

TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")


@cache
def definition_of(name: str) -> str:
    return Path(tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def codecs(name: str) -> tuple[BytePairCodec, Tokenizer]:
    return BytePairCodec(definition_of(name)), Tokenizer.from_str(definition_of(name))


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text() | st.text("abt'sehn \n1.é"), min_size=1, max_size=4))
def test_encoding_and_decoding_match_tokenizers_library(name, texts):
    codec, tokenizer = codecs(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    utf8_texts = [text.encode() for text in texts]
    assert codec.round_trip(pa.array(utf8_texts)).to_pylist() == [
        {"token_ids": ids, "decoded": tokenizer.decode(ids, skip_special_tokens=False)}
        for ids in expected
    ]
    token_buffers = library_encoder(definition_of(name))(utf8_texts)
    assert [memoryview(ids).cast("I").tolist() for ids in token_buffers] == expected


def test_splits_words_only_at_boundaries_no_token_spans():
    codec, tokenizer = codecs(TOKENIZERS[0])
    assert not any("?%" in token for token in tokenizer.get_vocab())
    assert codec.fragments("!?%)") == ["!?", "%)"]
    assert codec.fragments("there") == ["there"]


def test_cache_eviction_does_not_change_results():
    cache_misses = []
    encoder = CachedWordEncoder(
        lambda words: [cache_misses.append(word) or word.upper() for word in words], 20
    )
    assert [encoder([text]) for text in (b"a", b"a b c", b"c a")] == [
        [b"A"],
        [b"ABC"],
        [b"CA"],
    ]
    assert Counter(cache_misses) == {b"a": 1, b"b": 1, b"c": 2}


def test_rejects_options_that_change_token_ids():
    spec = json.loads(definition_of(TOKENIZERS[0]))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(json.dumps(spec))


@pytest.mark.parametrize("name", TOKENIZERS)
def test_round_trip_handles_edge_cases_and_preserves_extra_columns(spark, name):
    rows = make_edge_case_rows()
    tokenizer = codecs(name)[1]
    result = round_trip(
        documents(spark, rows, "both", "token_ids"), tokenizer_path(name)
    )
    actual = [
        (r.doc_id, tuple(r.token_ids), r.decoded, r.both) for r in result.collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False), "mine")
        for (doc_id, _), ids in zip(rows, reference_token_ids(rows, name))
    )


def test_byte_level_round_trip_is_lossless(spark):
    path = tokenizer_path(TOKENIZERS[1])
    text = " Grüße,\n\n 世界 "
    assert (
        decode(encode(documents(spark, [(1, text)]), path), path).first().decoded
        == text
    )


def test_unknown_ids_are_skipped(spark):
    ids = create_df(
        spark, [(None,), ([],), ([None, -1, 320, 10**6, 321],)], "token_ids array<int>"
    )
    assert collect_sorted_rows(decode(ids).select("decoded")) == [
        ("",),
        ("",),
        ("a</w> b</w>",),
    ]


def test_empty_input(spark):
    assert round_trip(documents(spark, [])).collect() == []


def test_sample_digests_match_reference_without_shuffle(spark, small_dir):
    rows = collect_sorted_rows(
        read_corpus(spark, small_dir, "documents").select("doc_id", "text")
    )
    tokenizer, expected = codecs(TOKENIZERS[0])[1], []
    for (doc_id, _), ids in zip(rows, reference_token_ids(rows)):
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((doc_id, len(ids), *digests))
    result = run_bpe_round_trip(spark, small_dir)
    assert collect_sorted_rows(result) == expected and "Exchange" not in get_query_plan(
        result
    )
