"""Token ids stored as byte planes: encode documents once, read any of them back.

File format: a Parquet folder with one row per segment of whole documents.
``payload`` holds the segment's ids in blocks of ``BLOCK_IDS``; each block is
transposed into four byte planes (all lowest bytes, then all second bytes, ...)
and each plane is compressed with zstandard, so that the nearly constant high
bytes shrink to nothing.  ``plane_bytes`` is the index: the compressed size of
every plane in order, from which any block can be found without reading others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermograph.llm.tables import documents
from thermograph.llm.tokenizing import tokenizer_path, wordwise_tokenizer
from thermograph.session import scratch_path

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
SEGMENT_SCHEMA = ("part int, start_in_part long, n_ids long, doc_ids array<long>, "
                  "doc_lengths array<long>, plane_bytes array<int>, payload binary")


def planes_of(ids: bytes) -> tuple[list[int], bytes]:
    """Compressed byte planes of little-endian 32-bit ids, and each plane's size."""
    press = zstandard.ZstdCompressor(level=1)
    planes = []
    for at in range(0, len(ids), 4 * BLOCK_IDS):
        block = np.frombuffer(ids[at:at + 4 * BLOCK_IDS], dtype=np.uint8).reshape(-1, 4)
        planes += [press.compress(np.ascontiguousarray(block[:, k])) for k in range(4)]
    return [len(p) for p in planes], b"".join(planes)


def ids_of(plane_bytes: list[int], payload: bytes) -> bytes:
    """The ids that :func:`planes_of` stored."""
    unpress = zstandard.ZstdDecompressor()
    ends = np.cumsum([0, *plane_bytes])
    planes = [np.frombuffer(unpress.decompress(payload[a:b]), dtype=np.uint8)
              for a, b in zip(ends, ends[1:])]
    return b"".join(np.stack(planes[k:k + 4], axis=1).tobytes() for k in range(0, len(planes), 4))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order and write them below ``path``.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Rows without a doc_id come first; rows that repeat a doc_id are all kept,
    ordered by text.  Other columns are ignored.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = wordwise_tokenizer(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        schema = pa.schema([("part", pa.int32()), ("start_in_part", pa.int64()),
                            ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("doc_lengths", pa.list_(pa.int64())),
                            ("plane_bytes", pa.list_(pa.int32())), ("payload", pa.binary())])
        part, start, doc_ids, lengths, held, size = TaskContext.get().partitionId(), 0, [], [], [], 0

        def segment() -> pa.RecordBatch:
            sizes, payload = planes_of(b"".join(held))
            return pa.RecordBatch.from_pylist([{
                "part": part, "start_in_part": start, "n_ids": size, "doc_ids": doc_ids,
                "doc_lengths": lengths, "plane_bytes": sizes, "payload": payload}], schema)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(batch["text"])):
                ids += end
                doc_ids.append(doc_id)
                lengths.append(len(ids) // 4)
                held.append(ids)
                size += len(ids) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    start, doc_ids, lengths, held, size = start + size, [], [], [], 0
        if doc_ids:
            yield segment()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(segments, SEGMENT_SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (ids before it), n_tokens, ids (32-bit, binary)."""
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = ids_of(row["plane_bytes"], row["payload"]), row["doc_lengths"]
                ends = np.cumsum([0, *lengths])
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(lengths), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["start_in_part"] + ends[:-1], pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                ], names=["part", "doc_id", "start_in_part", "n_tokens", "ids"])

    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per part
    parts = (stored.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
             .select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before")))
    docs = stored.mapInArrow(
        unpacked, "part int, doc_id long, start_in_part long, n_tokens long, ids binary")
    return docs.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def token_file_index(spark: SparkSession, data_dir: str, path: str | None = None,
                     tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Write all documents as token files and list them as read back, with a checksum of their ids.

    ``path`` defaults to a fresh folder in the shared scratch space.
    """
    path = path or scratch_path(spark, "token-files")
    write_token_files(documents(spark, data_dir), path,
                      tokenizer or tokenizer_path("byte_bpe_50k.json"), end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
