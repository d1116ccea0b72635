"""Chat formatting at the level of token ids.

Each role and each text is encoded by itself, and reserved ids that no text can produce are put between them, so a text
can never open or close a turn. A conversation's ids read: START role SEPARATOR text END, for each turn. In the formatted
text the reserved ids appear as control strings; where a role or text holds such a string, or one of another common
template, a backslash after its first character escapes it. One more backslash is added where some stand already, so the
escape can be undone exactly.

The loss mask marks the texts and END ids of assistant turns. It is the running sum of +1 where such a stretch starts and
-1 after it.

Turns are ordered by turn number (nulls first), then role and text. Null roles and texts count as empty. All turns with a
null conversation id form one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterstar.llm.tokens import worker_encoder

#: Reserved ids follow the vocabulary in this order.
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
#: Control strings of other templates and vocabularies, escaped as well.
FOREIGN_CONTROLS = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLE = "assistant"

_TAILS = "|".join(re.escape(c[1:]) for c in (*CONTROLS, *FOREIGN_CONTROLS))
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def format_conversations(turns: DataFrame, vocabulary: str, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: id, input_ids array<int> and loss_mask array<boolean> of the same length.

    Turns are encoded wherever they lie; only their ids are gathered by conversation.
    """
    shared = turns.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            ids = [pa.array([encoder.encode(escape(x)) for x in batch[c].to_pylist()], pa.binary()) for c in ("role", "text")]
            learned = pa.array([r == LEARNED_ROLE for r in batch["role"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["place"], *ids, learned], ["id", "place", "role_ids", "text_ids", "learned"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = worker_encoder(shared.value).tokenizer.get_vocab_size()
        start, separator, end = (np.array([first + i], np.int32) for i in range(3))
        for batch in batches:
            for row in range(batch.num_rows):
                parts, changes, size = [], [], 0
                for turn in batch["turns"][row].as_py():
                    role, text = (np.frombuffer(turn[k], "<i4") for k in ("role_ids", "text_ids"))
                    parts += [start, role, separator, text, end]
                    if turn["learned"]:
                        changes += [(size + len(role) + 2, 1), (size + len(role) + len(text) + 3, -1)]
                    size += len(role) + len(text) + 3
                steps = np.zeros(size + 1, np.int64)
                for place, change in changes:
                    steps[place] += change
                yield pa.RecordBatch.from_arrays([batch["id"].slice(row, 1), pa.array([np.concatenate(parts)], pa.list_(pa.int32())), pa.array([np.cumsum(steps)[:-1] > 0], pa.list_(pa.bool_()))], ["id", "input_ids", "loss_mask"])

    filled = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.select(F.col(id_column).alias("id"), F.struct(F.col(turn_column).alias("turn"), filled(role_column).alias("role"), F.sha2(filled(text_column), 256).alias("text")).alias("place"),
                        filled(role_column).alias("role"), filled(text_column).alias("text"))
    kind, place = (rows.schema[c].dataType.simpleString() for c in ("id", "place"))
    encoded = rows.mapInArrow(encode, f"id {kind}, place {place}, role_ids binary, text_ids binary, learned boolean")
    gathered = encoded.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "role_ids", "text_ids", "learned"))).alias("turns"))
    return gathered.mapInArrow(assemble, f"id {kind}, input_ids array<int>, loss_mask array<boolean>").withColumnRenamed("id", id_column)


@lru_cache(maxsize=2)
def _id_bytes(vocabulary: str) -> tuple[list[bytes], int]:
    """The bytes of each id of a byte-level vocabulary, then those of the control strings."""
    tokenizer = worker_encoder(vocabulary).tokenizer
    # The vocabulary writes bytes as characters: printable ones as themselves, the others as those from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    table = {b: b for b in plain} | {0x100 + i: b for i, b in enumerate(others)}
    size = tokenizer.get_vocab_size()
    return [bytes(table[ord(c)] for c in tokenizer.id_to_token(i)) for i in range(size)] + [c.encode() for c in CONTROLS], size


def read_turns(input_ids: np.ndarray, vocabulary: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation, unescaped."""
    spelled, first = _id_bytes(vocabulary)
    text = lambda ids: unescape(b"".join([spelled[i] for i in ids.tolist()]).decode())
    starts, separators, ends = (np.flatnonzero(input_ids == first + i) for i in range(3))
    return [(text(input_ids[a + 1:b]), text(input_ids[b + 1:c])) for a, b, c in zip(starts, separators, ends)]


def formatted_text(input_ids: np.ndarray, vocabulary: str) -> str:
    """The text that the ids stand for, control strings and escapes included."""
    spelled, _ = _id_bytes(vocabulary)
    return b"".join([spelled[i] for i in input_ids.tolist()]).decode()


def learned_texts(input_ids: np.ndarray, loss_mask: np.ndarray, vocabulary: str) -> list[str]:
    """The unescaped text of each stretch under the loss mask."""
    spelled, first = _id_bytes(vocabulary)
    ids = input_ids[loss_mask]
    stretches = np.split(ids, np.flatnonzero(ids == first + 2) + 1)
    return [unescape(b"".join([spelled[i] for i in part.tolist() if i < first]).decode()) for part in stretches if len(part)]


def describe_conversations(formatted: DataFrame, vocabulary: str, id_column: str = "conv_id") -> DataFrame:
    """Read formatted conversations back: turns and learned texts with their checksums, and the formatted length."""
    from hashlib import sha256

    shared = formatted.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for ids, mask in zip(batch["input_ids"], batch["loss_mask"]):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                turns, learned = read_turns(ids, shared.value), "".join(learned_texts(ids, mask, shared.value))
                rows.append((len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(formatted_text(ids, shared.value))))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))] if rows else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    rows = formatted.withColumnRenamed(id_column, "id")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInArrow(read, schema).withColumnRenamed("id", id_column)
