"""Piece encoding and decoding against the sentencepiece library, on made-up texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from periodix.llm import pieces


@pytest.fixture(scope="module")
def model_bytes():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(model_bytes):
    return SentencePieceProcessor(model_proto=model_bytes)


def made_up_texts(library):
    rng = random.Random(11)
    letters = "aaabcdeehhinorsttt  \n\t.,-=_▁0123ABCéß日本𝒳\u0000​(){}<>/\\'\""
    texts = ["", " ", "  two  blanks ", "a\r\n\n b", "<s></s><0x41>", "ab" * 5000, "é" * 999, "12345", "�"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(2000)]
    names = [library.id_to_piece(i) for i in range(300, 32000, 7)]
    return texts + ["".join(rng.choice(names) for _ in range(rng.randrange(12))) for _ in range(2000)]


def test_words_forgotten_between_batches_do_not_change_ids(monkeypatch, model_bytes, library):
    monkeypatch.setattr(pieces, "REMEMBERED", 100)
    monkeypatch.setattr(pieces, "TOGETHER", 50)
    encoder = pieces.Encoder(pieces.PieceModel(model_bytes))
    texts = made_up_texts(library)
    for start in range(0, len(texts), 500):
        part = texts[start : start + 500]
        ids, begins = encoder.encode(part)
        assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == library.encode(part, add_eos=True)


def test_tables_are_encoded_and_decoded_like_the_library(spark, model_bytes, library):
    texts = [None, *made_up_texts(library), "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(5)
    encoded = pieces.encode(docs, model_bytes)
    assert encoded.columns == ["doc_id", "text", "ids"]
    found = pieces.decode(encoded, model_bytes).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.text == texts[row.doc_id]
        assert row.ids == ids
        assert row.decoded == library.decode(ids)
    assert pieces.encode(docs.limit(0), model_bytes).count() == 0


def test_any_ids_decode_like_the_library(model_bytes, library):
    rng = random.Random(4)
    model = pieces.PieceModel(model_bytes)
    cases = [[rng.randrange(3, rng.choice([260, 32000])) for _ in range(rng.randrange(9))] for _ in range(3000)]
    for ids in cases:
        assert pieces.decode_ids(ids, model) == library.decode(ids)
    assert pieces.decode_ids(None, model) == ""
