"""Cleaning a document corpus for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps. `run` writes every stage's result
as Parquet and gives the next stage the written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gramfit.llm import corpus_order, decontamination, language, packing, repeats, simhash
from gramfit.llm.jobs import tokenizer_file
from gramfit.sources.tables import read_table
from gramfit.sources.written import saved

#: Characters from which on a text's prediction counts more than its given language.
LONG_TEXT = 200


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill in missing languages by prediction, and correct those of long texts; drop null texts and texts without a letter.

    A few words say too little about their language, so they keep a given one. Where no document has a
    language there is nothing to learn from, and it stays null.
    """
    found = language.identify(docs.where(F.col("text").rlike(r"\p{L}")), language.prototypes(docs))
    predicted = F.nullif(F.col("lang_pred"), F.lit(language.UNKNOWN))
    given = F.when(F.length("text") < LONG_TEXT, F.col("lang"))
    return found.withColumn("lang", F.coalesce(given, predicted, "lang")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest doc_id.

    Rows are told apart by their place in the table, so of repeated rows one is kept. A row without
    doc_id is kept if its group has no other; it gets one from its text, by which later stages find it.
    """
    rows = saved(docs.withColumn("row", F.monotonically_increasing_id()))
    numbered = rows.select(F.col("row").alias("doc_id"), F.col("doc_id").alias("name"), "text")
    groups = simhash.near_duplicates(numbered, shingle=4, distance=4)
    first = F.min(F.struct(F.col("name").isNull().alias("unnamed"), "name", F.col("doc_id").alias("row")))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row")
    named = rows.join(kept, "row", "left_semi").withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))
    return named.select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur elsewhere too; drop documents of which nothing is left.

    Where a cut falls inside a character, the rest of that character goes as well, and so do
    replacement characters in a text that is cut.
    """
    left = corpus_order.remove_repeated_bytes(docs, length=200)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(whole_characters(F.col("kept")))
    left = left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint"))
    return left.where((F.col("n_removed") == 0) | (F.trim("text") != "")).select(*docs.columns)


def whole_characters(data: Column) -> Column:
    """UTF-8 bytes as a string without the characters that are cut."""
    return F.replace(F.make_valid_utf8(data.cast("string")), F.lit("�"), F.lit(""))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row, or all words, of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"), window=10)
    found = found.where("n_hit > 0").select(*repeats.TEXT)
    return docs.withColumn("text_key", repeats.text_key()).join(found, [*repeats.TEXT], "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024 with the corpus's mixture of languages and sources."""
    docs = docs.withColumn("source", F.to_json(F.struct("lang", "source")))
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), size=1024, end_id=0)


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("suffix-array dedup", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
