"""The stages that clean a corpus, on repeated rows and nulls. All texts are made up for these tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def prose(seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice([*"abcdefghijklmnop"], 6)) for _ in range(80))


def rows(*named: tuple[int | None, str | None]) -> list[tuple]:
    return [(doc_id, text, "xa", "web", len(text or "")) for doc_id, text in named]


def test_one_row_of_repeated_rows_reaches_the_end(spark, tmp_out):
    a, b, c, d, e = map(prose, range(5))
    docs = spark.createDataFrame(rows((1, a), (1, a), (2, a), (3, b), (3, c), (None, d), (None, d), (None, e), (None, b)), SCHEMA)
    spark.createDataFrame([("x", " ".join(e.split()[5:20]))], "item_id STRING, text STRING").write.parquet(f"{tmp_out}/benchmark.parquet")
    kept = corpus_pipeline.one_of_each_group(spark, docs, tmp_out)
    assert sorted(r["text"] for r in kept.collect()) == sorted([a, b, c, d, e])
    assert {r["text"]: r["doc_id"] for r in kept.where("doc_id in (1, 2, 3)").collect()} == {a: 1, b: 3, c: 3}
    left = corpus_pipeline.without_repeats(spark, kept, tmp_out)
    assert sorted(r["text"] for r in left.collect()) == sorted([a, b, c, d, e])
    clean = corpus_pipeline.without_benchmarks(spark, left, tmp_out)
    assert sorted(r["text"] for r in clean.collect()) == sorted([a, b, c, d])
    assert clean.columns == docs.columns and clean.where("doc_id is null").count() == 0


def test_missing_languages_are_filled_in(spark, tmp_out):
    texts = [("der die das und ist", "de"), ("the and of that is", "en"), ("die und das der", None), ("of the that and", None), ("12 ?!", "en"), (None, "de")]
    docs = spark.createDataFrame([(i, text, lang, "web", 0) for i, (text, lang) in enumerate(texts)], SCHEMA)
    got = corpus_pipeline.known_language(spark, docs, tmp_out)
    assert [r["lang"] for r in got.orderBy("doc_id").collect()] == ["de", "en", "de", "en"]
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    got = corpus_pipeline.known_language(spark, unnamed, tmp_out).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["lang"]) for r in got] == [(0, None), (1, None), (2, None), (3, None)]


def test_wrong_languages_of_long_texts_are_corrected(spark, tmp_out):
    texts = [("der die das und ist", "de")] * 5 + [("the and of that is", "en")] * 5 + [("die und das der " * 20, "en"), ("die und", "en")]
    docs = spark.createDataFrame([(i, text, lang, "web", 0) for i, (text, lang) in enumerate(texts)], SCHEMA)
    got = corpus_pipeline.known_language(spark, docs, tmp_out).orderBy("doc_id").collect()
    assert [r["lang"] for r in got] == ["de"] * 5 + ["en"] * 5 + ["de", "en"]


def test_every_sequence_mixes_the_languages(spark, tmp_out, monkeypatch):
    letters = {letter: i for i, letter in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}
    tokenizer = Tokenizer(models.BPE(vocab=letters, merges=[]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(f"{tmp_out}/byte_bpe_50k.json")
    monkeypatch.setenv("TOKENIZER_DIR", tmp_out)
    docs = spark.createDataFrame([(i, prose(i), "xa" if i < 40 else "xb", "web", 0) for i in range(80)], SCHEMA).coalesce(1)
    pieces = corpus_pipeline.packed(spark, docs, tmp_out).toPandas()
    first = pieces["length"].where(pieces["doc_id"] < 40, 0).groupby(pieces["sequence_id"]).sum()
    size = pieces["length"].groupby(pieces["sequence_id"]).sum()
    assert len(size) > 10 and (first / size)[:-2].between(0.3, 0.7).all()
