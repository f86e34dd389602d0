"""SentencePiece ids against the library that the model belongs to. All texts are made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

from gramfit.llm import pieces


@pytest.fixture(scope="module")
def model() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


ODD = ["", " ", "   ", "▁", "a▁ b", "<s> </s> <unk> <0x41>", "\x00 \n\t\r", "日本語 é ß 😀 ﬁ", "x" * 5000, " " * 3001, "no" * 4000]


def test_ids_equal_the_library_on_any_mixture_of_letters(model):
    encoder = pieces.PrefixEncoder(model)
    rng = random.Random(7)
    letters = "  ▁aetoinshr\n\t.,<>é日本\x00ß😀"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(5_000)]
    wrong = [text for text in texts if encoder(text).tolist() != encoder.model.encode(text)]
    assert not wrong


def test_whole_texts_are_encoded_and_decoded(spark, model):
    library = pieces.encoder(model).model
    texts = [None, *ODD, *ODD]
    docs = spark.createDataFrame([(i, t, "old", 1.5) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, ids STRING, Decoded DOUBLE")
    encoded = pieces.encode(docs.repartition(3), model)
    rows = pieces.decode(encoded, model).orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == [library.encode(t or "") for t in texts]
    assert [r["decoded"] for r in rows] == [library.decode(library.encode(t or "")) for t in texts]
    assert [r["text"] for r in rows] == texts
    assert pieces.decode(pieces.encode(docs.limit(0), model), model).count() == 0


def test_missing_ids_are_an_empty_text(spark, model):
    rows = spark.createDataFrame([(None,), ([],), ([228],)], "ids ARRAY<INT>")
    assert [r["decoded"] for r in pieces.decode(rows, model).collect()] == ["", "", "�"]
