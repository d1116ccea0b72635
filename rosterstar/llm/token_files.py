"""Token ids in compressed files, laid out as byte planes.

A file set is a folder of chunks. A chunk holds whole documents in id order, about CHUNK_IDS token ids of 32 bits. Its ids
are cut into blocks of BLOCK_IDS, each block is transposed (all lowest bytes, then all second bytes, and so on), and every
plane is compressed by itself with zstandard: the high bytes hardly vary and take almost no room. Each chunk also stores
its documents' ids and lengths and the number of ids before it in its shard, so any document can be found and read alone.
Shards follow each other in document order, and their sizes give global positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterstar.llm.tokens import encoded_texts, read_vocabulary, vocabulary_path, worker_encoder
from rosterstar.session import scratch_dir

BLOCK_IDS = 65_536
CHUNK_IDS = 1 << 20
END_ID = 2
CACHED_PARTS = 1_000_000


def to_planes(ids: bytes, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Four compressed byte planes for each block of little-endian 32-bit ids."""
    compress = zstandard.ZstdCompressor(level=1).compress
    values = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    return [compress(np.ascontiguousarray(values[i:i + block_ids, plane]).tobytes()) for i in range(0, len(values), block_ids) for plane in range(4)]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that to_planes() was given."""
    decompress = zstandard.ZstdDecompressor().decompress
    columns = [np.frombuffer(decompress(p), np.uint8) for p in planes]
    return b"".join(np.stack(columns[i:i + 4], axis=1).tobytes() for i in range(0, len(columns), 4))


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = END_ID, chunk_ids: int = CHUNK_IDS, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every document, append end_id, and write chunks in ascending order of the documents' ids.

    Documents are sorted across the cluster before they are encoded. A null text counts as empty, so it gives the end id
    alone; null ids come first; rows with equal ids keep an order by text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = worker_encoder(shared.value, CACHED_PARTS), TaskContext.get().partitionId()
        state = {"chunk": 0, "before": 0}

        def chunk(owners: list[pa.Scalar], parts: list[bytes]) -> pa.RecordBatch:
            ids = b"".join(parts)
            row = {"shard": [shard], "chunk": [state["chunk"]], "ids_before": [state["before"]], "n_ids": [len(ids) // 4],
                   "documents": [[o.as_py() for o in owners]], "lengths": [[len(p) // 4 for p in parts]], "planes": [to_planes(ids)]}
            state["chunk"] += 1
            state["before"] += len(ids) // 4
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(owners[0].type), pa.list_(pa.int64()), pa.list_(pa.binary()))
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row.values(), types)], list(row))

        owners, parts, size = [], [], 0
        for batch in batches:
            for row, ids in encoded_texts(batch, encoder, end_id):
                owners.append(batch["id"][row])
                parts.append(ids)
                size += len(ids) // 4
                if size >= chunk_ids:
                    yield chunk(owners, parts)
                    owners, parts, size = [], [], 0
        if parts:
            yield chunk(owners, parts)

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    schema = f"shard int, chunk int, ids_before long, n_ids long, documents array<{kind}>, lengths array<long>, planes array<binary>"
    ordered.mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(document, start, ids) for every document of a file set; start counts the ids of all documents before it."""
    chunks = spark.read.parquet(path)
    kind = chunks.schema["documents"].dataType.elementType.simpleString()
    sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))  # a row per file
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shard_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = from_planes(batch["planes"][row].as_py())
                ends = np.cumsum(batch["lengths"][row].values.to_numpy())
                starts = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_pydict({"document": batch["documents"][row].values, "start": pa.array(starts + batch["start"][row].as_py()),
                                                  "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())})

    placed = chunks.join(starts, "shard").select((F.col("shard_start") + F.col("ids_before")).alias("start"), "documents", "lengths", "planes")
    return placed.mapInArrow(decode, f"document {kind}, start long, ids binary")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write a corpus as token files, read them back, and report each document's place, length and checksum."""
    path = scratch_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), path, read_vocabulary(vocabulary_path("word_bpe_49k.json")))
    found = read_token_files(spark, path)
    return found.select(F.col("document").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
