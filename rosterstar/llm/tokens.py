"""Token ids of whole texts, by tokenizers of the `tokenizers` library.

A byte-level vocabulary splits a text into words and what lies between them before it merges bytes. So a text's ids are
those of its parts in a row, and most parts recur. Each worker keeps the ids of the parts it has met and gives the
tokenizer's model only new ones. Texts with letters beyond the Latin blocks, or in decomposed form, go to the tokenizer
whole.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_PARTS = 700_000
LONGEST_CACHED = 40
_LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
#: A word with the space before it, or a stretch between words. Letters after an apostrophe stay with it.
_PARTS = re.compile(f" ?[{_LETTERS}]+|(?:[^{_LETTERS} ']|'[{_LETTERS}]*| (?![{_LETTERS}]))+")
#: Letters elsewhere could belong to the same word as a Latin one; U+0130 has a lower case of two characters.
_ELSEWHERE = re.compile("[^\x00-\u012f\u0131-\u024f\u2010-\u2027\u2030-\u205e]")
_OPEN_SPACE = re.compile(r"\s\s\Z")


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids; control strings in a text are ordinary text."""

    def __init__(self, vocabulary: str, cached_parts: int = CACHED_PARTS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        letters = re.findall(f"[{_LETTERS} ]", "".join(map(chr, range(0x250))))
        self.symbols = {ord(c): "".join(part for part, _ in split(normal(c))) for c in letters}
        self.ignores_case = self.symbols[ord("A")] == self.symbols[ord("a")]
        self.cached_parts = cached_parts
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str, following: str) -> bytes:
        """Ids of a part that is not among the recent ones."""
        if part[-1].isalpha() and "'" not in part:
            ids = self.older.get(part) or array("I", [t.id for t in self.model.tokenize(part.translate(self.symbols))]).tobytes()
        elif _OPEN_SPACE.search(part):  # its last character stands alone if a letter follows
            return self._whole(part + "a")[:-4] if following[:1].isalpha() else self._whole(part)
        else:
            ids = self.older.get(part) or self._whole(part)
        if len(part) <= LONGEST_CACHED:
            if len(self.recent) >= self.cached_parts:
                self.older, self.recent = self.recent, {}
            self.recent[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _ELSEWHERE.search(text) or not unicodedata.is_normalized("NFC", text):
            return self._whole(text)
        parts = _PARTS.findall(text.lower() if self.ignores_case else text)
        found = list(map(self.recent.get, parts))
        parts.append("")
        try:
            at = 0
            while True:
                at = found.index(None, at)
                found[at] = self._part(parts[at], parts[at + 1])
        except ValueError:  # every part has its ids
            return b"".join(found)


@lru_cache(maxsize=2)
def worker_encoder(vocabulary: str, cached_parts: int = CACHED_PARTS) -> Encoder:
    """One encoder per worker process and vocabulary, kept between tasks. A thousand cached parts take about 0.2 MB."""
    return Encoder(vocabulary, cached_parts)


def read_vocabulary(path: str) -> str:
    """A tokenizer file's text, read once by the driver (a few MB) and sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def vocabulary_path(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_texts(batch: pa.RecordBatch, encoder: Encoder, end_id: int) -> Iterator[tuple[int, bytes]]:
    """(row, ids with the end id) for each text of a batch; a null text counts as empty."""
    end = np.array([end_id], "<u4").tobytes()
    for row, text in enumerate(batch["text"]):
        yield row, encoder.encode(text.as_py() or "") + end


def encode_pieces(documents: DataFrame, vocabulary: str, end_id: int, piece_length: int, id_column: str = "doc_id", text_column: str = "text",
                  cached_parts: int = CACHED_PARTS) -> DataFrame:
    """Token ids of every document and an end id, cut into pieces of at most piece_length.

    Returns id, piece (from 0), start (ids of the document before the piece), length, ids (little-endian unsigned 32-bit).
    A longer document is cut into full pieces, but for the first, which takes the remainder. Null texts count as empty
    and give one piece that holds the end id. Repeated rows give repeated pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value, cached_parts)
        for batch in batches:
            rows, pieces, starts, lengths, parts, size = [], [], [], [], [], 0
            for row, ids in encoded_texts(batch, encoder, end_id):
                total = len(ids) // 4
                first = (total - 1) % piece_length + 1
                for piece, start in enumerate([0, *range(first, total, piece_length)]):
                    stop = first if piece == 0 else start + piece_length
                    rows.append(row); pieces.append(piece); starts.append(start); lengths.append(stop - start)
                    parts.append(ids[4 * start:4 * stop])
                size += len(ids)
                if size > 2_000_000 or row == batch.num_rows - 1:
                    yield pa.RecordBatch.from_pydict({"id": batch["id"].take(pa.array(rows, pa.int64())), "piece": pa.array(pieces, pa.int32()), "start": pa.array(starts, pa.int64()),
                                                      "length": pa.array(lengths, pa.int64()), "ids": pa.array(parts, pa.binary())})
                    rows, pieces, starts, lengths, parts, size = [], [], [], [], [], 0

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(encode, schema).withColumnRenamed("id", id_column)
