"""Exact token counts of whole texts by a SentencePiece model, with bounded memory for very long ones.

A long text is encoded in chunks that overlap, with the place of every token. Two neighbouring chunks are spliced in their
overlap, at a place where a token starts in both and where the model has no piece that holds the two characters around it
next to each other. No piece can then reach over that place, whatever the text around it, so the tokens on either side are
those of the whole text. If an overlap has no such place, it is widened, and in the end the chunk grows: a text without
any is encoded whole.

A null text counts as empty and has no tokens. Repeated rows are counted each for itself. Strings like `</s>` in a text
are ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterstar.llm.tokens import vocabulary_path

CHUNK = 32_768
OVERLAP = 256
LIMIT = 4096
_ROWS = 256  # texts encoded at a time
_SPACE = "▁"  # what the model writes for a space


class TokenCounter:
    """Counts the tokens of texts; chunk and overlap are in characters."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size()) if not self.model.is_byte(i) and not self.model.is_control(i)]
        self.joined = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}
        # A model that rewrites characters or drops spaces joins others than those of the text.
        self.keeps_text = self.model.normalize("a  ﬁ① ").endswith(f"a{_SPACE * 2}ﬁ①{_SPACE}")

    def count_short(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, return_type="numpy", num_threads=1)]

    def _starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where the tokens of text[begin:end] start in the text."""
        return np.array([start for start, _ in self.model.encode(text[begin:end], return_type="offset_mapping")["offsets"]], np.int64) + begin

    def _common_boundary(self, text: str, left: np.ndarray, right: np.ndarray, after: int, before: int) -> int | None:
        """The last place between the two limits where both chunks start a token and no piece can reach over."""
        both = np.intersect1d(left, right)
        for place in both[(both > after) & (both < before)][::-1].tolist():
            if text[place - 1:place + 1].replace(" ", _SPACE) not in self.joined:
                return place
        return None

    def count(self, text: str) -> int:
        if len(text) <= self.chunk or not self.keeps_text:
            return self.count_short([text])[0]
        total, done, begin, end, overlap = 0, 0, 0, self.chunk, self.overlap
        starts = self._starts(text, begin, end)
        while end < len(text):
            next_begin, next_end = max(end - overlap, begin), end + self.chunk - self.overlap
            following = self._starts(text, next_begin, next_end)
            cut = self._common_boundary(text, starts, following, max(done, next_begin), end)
            if cut is not None:
                total += int(np.searchsorted(starts, cut) - np.searchsorted(starts, done))
                done, begin, end, starts, overlap = cut, next_begin, next_end, following, self.overlap
            elif next_begin > begin:
                overlap *= 2
            else:
                end += end - begin
                starts = self._starts(text, begin, end)
        return total + len(starts) - int(np.searchsorted(starts, done))


@lru_cache(maxsize=2)
def worker_counter(model: bytes) -> TokenCounter:
    """One counter per worker process and model, kept between tasks."""
    return TokenCounter(model)


def read_model(path: str) -> bytes:
    """A model file, read once by the driver (under 1 MB) and sent to the executors."""
    with open(path, "rb") as file:
        return file.read()


def count_tokens(documents: DataFrame, model: bytes, limit: int = LIMIT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                texts = part["text"].to_pylist()
                short = [i for i, text in enumerate(texts) if len(text) <= counter.chunk]
                counts = dict(zip(short, counter.count_short([texts[i] for i in short])))
                tokens = [counts[i] if i in counts else counter.count(text) for i, text in enumerate(texts)]
                yield pa.RecordBatch.from_arrays([part["id"], part["n_bytes"], pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(F.col(id_column).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = texts.mapInArrow(count, f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tokens of every document of a corpus."""
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), read_model(vocabulary_path("piece_bpe_32k.model")))
