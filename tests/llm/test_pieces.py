"""Piece ids against the sentencepiece library, and exact round trips."""

from __future__ import annotations

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm.pieces import PieceTransducer, encode_documents, model_path

ODD = ["", " ", "  a  b ", "a\nb\tc\r\n", "日本 🙂 Ａ", "<s>hi</s> <0x41>", "x" * 3000, "é" * 50 + " Été", "hello   ", "\u0000  "]


@pytest.fixture(scope="module")
def transducer():
    with open(model_path(), "rb") as file:
        return PieceTransducer(file.read())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=model_path())


def ids(transducer, text):
    return np.frombuffer(transducer.encode(text), dtype=np.int32).tolist()


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(transducer, library, text):
    assert ids(transducer, text) == library.encode(text)
    assert transducer.decode(ids(transducer, text)) == text


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("aabcdeehilnorstt  \n.,AÉéß1ü"), max_size=60))
def test_same_as_library(transducer, library, text):
    assert ids(transducer, text) == library.encode(text)


def test_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = encode_documents(docs, model_path()).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    assert len(rows) == len(texts)
    assert all(r.exact and r.pieces == library.encode(texts[r.doc_id] or "") and r.n_pieces == len(r.pieces) for r in rows)


def test_nulls_repeats_and_empty_table(spark):
    rows = [(1, "a b", 5), (1, "a b", 5), (None, None, None), (2, "▁x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, pieces int")
    got = {(r.doc_id, r.n_pieces, r.exact) for r in encode_documents(docs, model_path()).collect()}
    assert got == {(1, 2, True), (None, 0, True), (2, 2, False)}
    assert encode_documents(docs.limit(0), model_path()).collect() == []
