"""Tests for the backtracking BPE encoder: parity with tiktoken and lossless round trips."""

import hashlib
import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.llm import bpe, queries, tables
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)
from tests.market import create_df

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x1f\x85  ﻿",
    *"aeé0٣²_-='.😀北",
    "'s",
    "'LL",
    "the",
    "ing",
]


@cache
def encoders(name: str = tables.RANK_FILE) -> tuple[bpe.Encoder, tiktoken.Encoding]:
    ranks = bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], name))
    reference_encoder = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Encoder(ranks), reference_encoder


def expected_ids(text: str | None, name: str = tables.RANK_FILE) -> bytes:
    return np.array(encoders(name)[1].encode_ordinary(text or ""), "<u4").tobytes()


@pytest.mark.parametrize("name", [tables.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.characters(exclude_categories=["Cn", "Cs"])
    )
)
def test_token_ids_match_tiktoken(name, fragments):
    text = "".join(fragments)
    assert encoders(name)[0].encode(text) == expected_ids(text, name)


@pytest.mark.parametrize(
    "letters", ["a", "ab", "=-", "theringos", "0123456789", "é北😀"]
)
def test_long_unbroken_text_does_not_hit_recursion_limit(letters):
    text = "".join(random.Random(0).choices(letters, k=20_001))
    assert encoders()[0].encode(text) == expected_ids(text)


def test_round_trip_preserves_edge_case_rows(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "<|endoftext|>"]), (3, "x"), (None, "no id")]
    vocabulary = tables.load_vocabulary(spark)
    encoded_df = bpe.encode(
        add_colliding_columns(documents(spark, rows), "n_tokens"), vocabulary
    )
    expected = [
        (doc_id, len(expected_ids(text)) // 4, expected_ids(text))
        for doc_id, text in rows
    ]
    assert sorted(
        map(tuple, check_and_drop_colliding_columns(encoded_df).collect()), key=str
    ) == sorted(expected, key=str)
    decoded_df = bpe.decode(encoded_df, vocabulary).select("decoded")
    assert to_sorted_tuples(decoded_df) == sorted(
        ((text or "").encode(),) for _, text in rows
    )
    assert bpe.decode(
        bpe.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_unknown_or_truncated_ids_decode_to_null(spark):
    valid_ids = expected_ids("fine")
    rows = [
        *enumerate(
            [
                valid_ids,
                None,
                valid_ids + b"\xff\xff\xff\xff",
                valid_ids[:-1],
                valid_ids,
            ]
        )
    ]
    decoded_df = bpe.decode(
        create_df(spark, "n int, token_ids binary", rows), tables.load_vocabulary(spark)
    )
    assert [row[1] for row in to_sorted_tuples(decoded_df)] == [
        b"fine",
        b"",
        None,
        None,
        b"fine",
    ]


def test_vocabulary_must_cover_every_byte(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.of(spark, {b"a": 0})


def test_round_trip_digests_match_on_sample_documents(spark, sample_dir):
    folder, expected = sample_dir / "sf0.001", []
    for row in pq.read_table(folder / "documents.parquet").to_pylist():
        token_ids = expected_ids(row["text"])
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, (row["text"] or "").encode())
        ]
        expected.append((row["doc_id"], len(token_ids) // 4, *digests))
    assert to_sorted_tuples(queries.token_round_trip(spark, str(folder))) == sorted(
        expected
    )
