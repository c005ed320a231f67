"""Tests for the BPE tree encoder: parity with tiktoken and round-trip decoding."""

import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from spendscape.errors import InputError
from spendscape.functions.frames import create_local_df
from spendscape.llm import bpe, queries
from spendscape.llm.vocabulary import SPLIT_PATTERN, read_ranks, split_pieces
from tests.llm.corpus import (
    collect_by_id,
    collect_and_check_passthrough,
    edge_case_rows,
    sha256,
    tiktoken_encoding,
    with_passthrough_columns,
)

tricky_texts = st.text(" \n\t\xa0\x1c'strevmld1é.=😀", max_size=30)


def make_encoder(ranks):
    return bpe.TreeEncoder(bpe.tokens_by_id(ranks), bpe.build_merge_table(ranks))


def assert_matches_tiktoken(ranks, texts):
    reference_encoder = tiktoken_encoding(ranks)
    encoded = make_encoder(ranks).encode_block(pa.array(texts))
    assert encoded.to_pylist() == [
        reference_encoder.encode_ordinary(text) for text in texts
    ]


@pytest.fixture(scope="module")
def encoder(ranks):
    return make_encoder(ranks)


@settings(deadline=None)
@given(st.lists(tricky_texts | st.text(max_size=10), min_size=1))
def test_split_pieces_matches_regex(texts):
    pieces, offsets = split_pieces(pa.array(texts))
    actual = [
        pieces[a:b].cast("string").to_pylist() for a, b in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@settings(deadline=None)
@given(st.lists(tricky_texts, min_size=1))
def test_token_ids_match_tiktoken(encoder, tokenizer, texts):
    expected = [tokenizer.encode_ordinary(text) for text in texts]
    assert encoder.encode_block(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("aeinst", max_size=12), min_size=3, max_size=3))
def test_join_is_associative_and_matches_encoding_concatenated_text(encoder, parts):
    def join(left, right):
        return encoder.join(pa.array([left, right], pa.list_(pa.int32())))[0].as_py()

    a, b, c, expected = encoder.encode(
        pa.array([*parts, "".join(parts)], pa.binary())
    ).to_pylist()
    assert join(join(a, b), c) == join(a, join(b, c)) == expected
    assert join([], a) == join(a, []) == a


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, min_size=1),
    st.lists(st.text("ab", min_size=1, max_size=60), min_size=1),
)
def test_arbitrary_rank_order_matches_tiktoken(tokens, texts):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    assert_matches_tiktoken(
        {token: rank for rank, token in enumerate(vocabulary)}, texts
    )


def test_encode_verified_raises_on_round_trip_mismatch(ranks):
    encoder = make_encoder(ranks)
    token_ids = encoder.encode_verified(pa.array(["left", "", "right"]))
    encoder.encode_block = lambda texts: token_ids
    with pytest.raises(RuntimeError, match="do not decode"):
        encoder.encode_verified(pa.array(["left", "", "wrong"]))


def test_alternate_vocabulary_matches_tiktoken():
    ranks = read_ranks(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    assert_matches_tiktoken(ranks, [row[1] or "" for row in edge_case_rows()])


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(InputError, match="single byte"):
        read_ranks(tmp_path / "short.tiktoken")


def test_round_trips_edge_case_rows_and_empty_input(
    odd_docs, no_docs, ranks, tokenizer
):
    docs = with_passthrough_columns(odd_docs, "Token_Ids", "n_tokens", "decoded")
    for row in collect_and_check_passthrough(
        bpe.decode_tokens(bpe.encode_texts(docs, ranks), ranks)
    ):
        assert row["token_ids"] == tokenizer.encode_ordinary(row["text"] or "")
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["decoded"].decode() == (row["text"] or "")
    assert bpe.decode_tokens(bpe.encode_texts(no_docs, ranks), ranks).collect() == []


def test_invalid_utf8_and_unknown_ids_become_replacement_characters(
    spark, ranks, tokenizer
):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert bpe.encode_texts(invalid_df, ranks).first().token_ids == tokenizer.encode(
        "a�b"
    )
    rows = [(None,), ([],), ([ranks[b"a"], None, -3, 10**6],)]
    decoded = bpe.decode_tokens(
        create_local_df(spark, rows, "token_ids array<int>"), ranks
    ).collect()
    assert [bytes(row.decoded).decode() for row in decoded] == ["", "", "a" + "�" * 3]


def test_token_round_trip_query_matches_tiktoken(spark, corpus_dir, corpus, tokenizer):
    result = collect_by_id(queries.token_round_trip(spark, corpus_dir))
    assert result.keys() == corpus.keys()
    for doc_id, row in result.items():
        text = corpus[doc_id]["text"]
        token_ids = tokenizer.encode_ordinary(text)
        digests = sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)), sha256(text)
        assert tuple(row.values()) == (doc_id, len(token_ids), *digests)
