"""The text jobs over whole tables: each takes (spark, data_dir) and returns one row per document,
page, conversation or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramfit.llm import (
    corpus_order,
    decontamination,
    hard_negatives,
    language,
    packing,
    pieces,
    quality,
    simhash,
    substring_index,
    tokens,
    whitening,
    wrappers,
)
from gramfit.sources.tables import read_table


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings of length 200 that occur twice or more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return corpus_order.remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def earlier_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without runs of 13 words that an earlier document has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_index.remove_earlier_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies it belongs to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, shingle=4, distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of each document, and whether it is over a context of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokens.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each document that it shares with benchmark items, in windows of 10 words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them, with the others marked."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    learned = language.prototypes(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), learned).drop("text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document's token ids lies in sequences of 1024."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    pieces = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), size=1024, end_id=0)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is usual for its language and source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality.judged(docs).drop("lang", "source")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page, without the site's furniture."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return wrappers.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids and the text that they decode to, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.decode(pieces.encode(docs, model).drop("text"), model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_vectors(rows: DataFrame) -> DataFrame:
    """The first eight whitened components of the whole-number vectors `x`, one row for each, and how
    far each vector lies from the mean: its squared distance times n², exact where that fits a BIGINT."""
    found = whitening.whiten(rows, "x", components=8)
    exact = "decimal(38,0)"
    apart = F.zip_with("x", "sums", lambda x, total: (F.col("n") * x - total).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast(exact), lambda total, x: (total + x * x).cast(exact))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return found.select("vec_id", parts, "n", deviation.try_cast("bigint").alias("deviation"), "identity_error").select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )


def mined_negatives(rows: DataFrame) -> DataFrame:
    """Five hard negatives for each of the five best positives of every hundredth vector `x` of whole numbers."""
    found = hard_negatives.mine(rows.withColumn("anchor", F.col("vec_id") % 100 == 0), "x")
    return found.withColumns({name: F.col(name).cast("bigint") for name in ("positive_score", "negative_score")})
