"""SentencePiece ids of whole texts for BPE models, and texts from ids.

BPE joins neighbouring symbols, the best-scored piece first. Two neighbouring tokens of a text are
*compatible* if BPE splits their joined letters into just these two. A split of a text is the one that
BPE gives exactly if all its neighbours are compatible, so every prefix of a text ends in one and
only one token. The encoder stores that token for each prefix: an automaton lists the pieces that end
at a position, and the one compatible with the last token before it is stored. The ids are then
read backwards from the end. Time grows with the text's length, however long its words are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from gramfit.llm import spans
from gramfit.llm.tables import with_arrays, with_fields
from gramfit.llm.tokens import packed_ids

#: Words whose ids and pairs of pieces whose compatibility a Python worker remembers.
REMEMBERED_WORDS = 250_000
REMEMBERED_PAIRS = 250_000
#: The letter that stands for a space.
SPACE = "▁"


class PrefixEncoder:
    """Encodes texts with one BPE model. Letters without a piece become the ids of their bytes."""

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        other = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        normal = [i for i in range(model.get_piece_size()) if not any(kind(i) for kind in other)]
        self.score = {model.id_to_piece(i): model.get_score(i) for i in normal}
        self.packed = {model.id_to_piece(i): packed_ids([i]) for i in normal}
        self.byte = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if model.unk_id() in self.byte:
            raise ValueError(f"{path} has no pieces for single bytes")
        self.joined = ahocorasick.Automaton()  # finds pieces of two and more letters
        for piece in self.score:
            if len(piece) > 1:
                self.joined.add_word(piece, (len(piece), piece))
        self.joined.make_automaton()
        # Where no piece reaches from a letter to a space, a text can be encoded word by word.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.score)
        self.word = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.word_ids = lru_cache(REMEMBERED_WORDS)(self.encode_word)
        self.compatible = lru_cache(REMEMBERED_PAIRS)(self.splits_into)

    def __call__(self, text: str) -> np.ndarray:
        """The ids of a whole text, without begin or end."""
        words = [self.word_ids(word) for word in self.word.findall(self.model.normalize(text))]
        return np.frombuffer(b"".join(words), "<u4")

    def encode_word(self, word: str) -> bytes:
        last = ["", *word]  # the last token of each prefix: a single letter, unless a longer piece fits
        compatible = self.compatible
        for at, (size, piece) in self.joined.iter(word):
            if compatible(last[at + 1 - size], piece):
                last[at + 1] = piece
        backwards = []
        end = len(word)
        while end:
            piece = last[end]
            backwards.append(self.packed.get(piece) or packed_ids([self.byte[byte] for byte in piece.encode()]))
            end -= len(piece)
        return b"".join(reversed(backwards))

    def splits_into(self, left: str, right: str) -> bool:
        """Whether BPE splits the letters of both into these two pieces."""
        parts = [*left, *right]
        while True:
            scores = [self.score.get(a + b, -np.inf) for a, b in pairwise(parts)]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts == [piece for piece in (left, right) if piece]
            at = scores.index(best)  # the first among equals
            parts[at : at + 2] = [parts[at] + parts[at + 1]]


@lru_cache(maxsize=1)
def encoder(path: str) -> PrefixEncoder:
    """A worker's encoder, which it keeps from task to task."""
    return PrefixEncoder(path)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Add `ids` ARRAY<INT>: each whole text's piece ids, as the model's own library gives them.

    `docs` has text STRING; other columns are kept, and one named ids is replaced. `model` is the file
    of a BPE model with byte pieces, which every executor has. Null and empty text have no ids,
    repeated rows are encoded alike, and an empty table gives an empty table.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoder(model)
        for batch in spans.slices(batches):
            ids = [encoded(text or "") for text in batch.column("text").to_pylist()]
            bounds = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
            yield with_arrays(batch, ids=pa.ListArray.from_arrays(bounds, np.concatenate(ids).astype(np.int32)))

    return docs.mapInArrow(task, with_fields(docs.schema, ids="array<int>"))


def decode(rows: DataFrame, model: str) -> DataFrame:
    """Add `decoded` STRING: the text that each row's `ids` ARRAY<INT> stand for.

    Other columns are kept, and one named decoded is replaced. Null and empty lists give an empty
    text; bytes that are no UTF-8 give replacement characters.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_file=model)  # without the encoder's tables
        for batch in batches:
            lists = (row.values for row in batch.column("ids"))
            texts = [pieces.decode(ids.to_numpy().tolist()) if ids else "" for ids in lists]
            yield with_arrays(batch, decoded=pa.array(texts, pa.string()))

    return rows.mapInArrow(task, with_fields(rows.schema, decoded="string"))
