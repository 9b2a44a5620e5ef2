"""Byte-level BPE against the tiktoken library. All texts are made up for the tests."""

from __future__ import annotations

import base64
import os
from array import array

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.llm import byte_pair_coder, jobs
from ledgerspark.llm.piece_coder import load_model


@pytest.fixture(scope="module")
def ranks():
    return load_model(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    tokens = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines())}
    return tiktoken.Encoding("test", pat_str=byte_pair_coder.SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})


@pytest.fixture(scope="module")
def coder(ranks):
    return byte_pair_coder.BytePairCoder(ranks)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text("ab Stm'\n\t 1.é漢\x1c\u2003"), max_size=4))
def test_ids_equal_the_library(coder, library, texts):
    found = coder.encode(texts)
    assert found == [array("I", library.encode_ordinary(x)).tobytes() for x in texts]
    assert [coder.decode(x) for x in found] == [x.encode() for x in texts]


def test_columns(spark, ranks, library, documents, no_documents):
    ids = byte_pair_coder.encode(ranks, F.col("text")).alias("ids")
    for row in documents.select("text", ids).select("*", byte_pair_coder.decode(ranks, F.col("ids")).alias("back")).collect():
        if row.text is None:
            assert row.ids is None and row.back is None
        else:
            assert row.ids == array("I", library.encode_ordinary(row.text)).tobytes() and row.back == row.text.encode()
    assert no_documents.select(ids).count() == 0


def test_vocabulary_with_a_missing_byte():
    with pytest.raises(ValueError, match="single bytes"):
        byte_pair_coder.vocabulary_from_ranks(base64.b64encode(b"a") + b" 0")
