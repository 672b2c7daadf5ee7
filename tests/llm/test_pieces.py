"""The SentencePiece encoder against the library itself, on made-up texts."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from revlens.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [
    None, "", " ", "   ", "a\tb\n", "\x00", "▁ ▁a", "no <s> </s> <unk> <0x0A> ids", "中文字符没有空格的句子", "𝔘𐍈😀 é é", "ﬁ ①",
    "a" * 3000, " " * 3000, "=-" * 900, "AAAA" * 9 + "====" * 9,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def tables():
    return pieces.load(MODEL)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    parts = ["a", "b", "aa", "  ", " ", "=", "==", "in", "ing", "é", "中", "😀", "\n", "'", "s", "00", "the", " the", "er"]
    return ODD + ["".join(draw.choice(parts) for _ in range(draw.randrange(80))) for _ in range(2000)]


def test_ids_equal_the_library(tables, library, texts):
    got = [ids.tolist() for ids in pieces.encode(tables, pa.array(texts, pa.string()))]
    assert got == [library.encode(t or "", add_bos=True, add_eos=True) for t in texts]


def test_any_ids_decode_as_in_the_library(tables, library):
    draw = random.Random(4)
    for _ in range(3000):
        ids = [draw.randrange(260 if draw.random() < 0.5 else 32000) for _ in range(draw.randrange(9))]
        assert pieces.decode(tables, np.array(ids, np.int64)) == library.decode(ids), ids


def test_a_text_longer_than_a_block(tables, library):
    text = "Some words, and more.  " * 150_000 + "x" * 10
    (ids,) = pieces.encode(tables, pa.array([text]))
    assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
    assert pieces.decode(tables, ids) == text


def test_digests_of_a_table(spark, library):
    rows = [(i, t, "own") for i, t in enumerate([*ODD, "again", "again"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r for r in pieces.encode_texts(docs, MODEL).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert pieces.encode_texts(docs.limit(0), MODEL).count() == 0
