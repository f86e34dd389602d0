"""Exact token ids and counts, with words that come again looked up instead of encoded again."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib.metadata import version
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramfit.llm import spans
from gramfit.sources.written import saved, shared_folder

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Words whose encoding a task remembers.
REMEMBERED = 400_000
#: How a byte-level tokenizer splits a text before it merges bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function that encodes texts with a tokenizer file: .json for tokenizers, .model for
    sentencepiece. Ids come as little-endian unsigned 32-bit integers."""
    return byte_level_encoder(path) if path.endswith(".json") else PieceEncoder(path)


def packed_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def byte_level_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """Plain byte-level BPE runs in tiktoken, with the file's own vocabulary: the ids are the same,
    several times faster. Any other kind of file is left to tokenizers, which is loaded only then:
    beside the fast encoder it would double the memory of a task."""
    @cache
    def tokenizer() -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        return Tokenizer.from_file(path)

    def general(texts: list[str]) -> list[bytes]:
        return [packed_ids(x.ids) for x in tokenizer().encode_batch_fast(texts, add_special_tokens=False)]

    with open(path, encoding="utf-8") as file:
        kind = json.load(file)
    model, split, added = kind["model"], kind.get("pre_tokenizer") or {}, kind.get("added_tokens") or []
    plain = (
        kind.get("normalizer") is None
        and (model.get("type"), split.get("type")) == ("BPE", "ByteLevel")
        and split.get("use_regex", True)
        and not split.get("add_prefix_space", True)
        and not any(model.get(name) for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and not any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added)
        # The order of the merges has to be that of the ids.
        and all(
            model["vocab"][pair.replace(" ", "") if isinstance(pair, str) else "".join(pair)] == i
            for i, pair in enumerate(model["merges"], 256)
        )
    )
    if not plain:
        return general
    import tiktoken

    special = {token["content"]: token["id"] for token in added}
    letters = byte_letters()
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(texts: list[str]) -> list[bytes]:
        try:
            return [fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() for text in texts]
        except ValueError:  # a run of white space too long for its regular expressions
            return general(texts)

    return encode


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: visible Latin-1 characters stand for
    themselves, the other bytes in turn for the characters from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(others)}


class PieceEncoder:
    """Encodes with sentencepiece. Where no piece can reach from one word into the next, a text is
    encoded word by word, and the words seen last are remembered."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_file=path)
        self.known: dict[str, bytes] = {}
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.by_word = not any(re.search("[^▁]▁", name) for name in names) and (
            "".join(self.pieces.encode(" ﬁ  a ", out_type=str)) == "▁▁ﬁ▁▁a▁"  # spaces and letters stay as they are
        )

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [packed_ids(x) for x in self.pieces.encode(texts, num_threads=1)]
        # Spaces that don't just part two words may join into pieces of their own.
        regular = [not (text[:1] == " " or text[-1:] == " " or "  " in text or "▁" in text) for text in texts]
        whole = iter(self.pieces.encode([text for text, plain in zip(texts, regular, strict=True) if not plain], num_threads=1))
        split = [text.split(" ") if text and plain else [] for text, plain in zip(texts, regular, strict=True)]
        new = list(set().union(*split) - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(set().union(*split))
        self.known.update(zip(new, map(packed_ids, self.pieces.encode(new, num_threads=1)), strict=True))
        return [
            b"".join(map(self.known.__getitem__, words)) if plain else packed_ids(next(whole))
            for words, plain in zip(split, regular, strict=True)
        ]


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer file and of the library that reads it."""
    with open(path, "rb") as file:
        digest = hashlib.sha256(file.read())
    digest.update(f"{version('tokenizers')} {version('sentencepiece')}".encode())
    return digest.hexdigest()


def count_tokens(docs: DataFrame, tokenizer: str, cache: str | None = None) -> DataFrame:
    """Count each text's tokens; only texts that the cache doesn't know are encoded, each once.

    `docs` has a column text STRING; other columns are kept, and n_bytes and n_tokens are added,
    replacing columns of these names. `tokenizer` is a file that every executor has. `cache` is a
    folder on shared storage that keeps counts by the digests of text and tokenizer from one run to
    the next; without it the counts last for this call. Null text counts as empty and has no tokens;
    repeated texts share one entry; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    schema = "text_digest binary, n_tokens bigint"
    # Null and empty text are the same content.
    content = docs.withColumn("text_digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    texts = content.select("text_digest", F.coalesce("text", F.lit("")).alias("text"))
    path = f"{cache or shared_folder(spark) + '/token-counts-' + os.urandom(8).hex()}/tokenizer={version}"
    # An empty append makes the folder, so that the first run reads like the later ones.
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    known = spark.read.schema(schema).parquet(path)
    missing = texts.join(known, "text_digest", "left_anti")

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in spans.slices(batches):
            counts = [len(ids) // 4 for ids in encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_digest"), pa.array(counts, pa.int64())], ["text_digest", "n_tokens"]
            )

    missing.dropDuplicates(["text_digest"]).mapInArrow(task, schema).write.mode("append").parquet(path)
    # Two runs at a time may both have added a text.
    counts = spark.read.schema(schema).parquet(path).groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))
    return (
        content.drop("n_tokens")
        .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
        .join(counts, "text_digest")
        .drop("text_digest")
    )
