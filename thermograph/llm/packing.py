"""Packing by power-of-two decomposition: training sequences that never cross documents.

A document of n tokens is cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then the binary digits of the rest, longest
first.  Every piece is a sequence of its own.  Sequences of equal length form a
bucket, and a training batch takes all its sequences from one bucket, so no
sequence holds padding and attention never reaches into another document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.tables import documents
from thermograph.llm.tokenizing import tokenizer_path, wordwise_tokenizer

MAX_LENGTH = 4096


def piece_lengths(n_tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Lengths of a document's pieces, longest first; ``max_length`` is a power of two."""
    rest = n_tokens % max_length
    return [max_length] * (n_tokens // max_length) + [
        1 << k for k in reversed(range(max_length.bit_length())) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int,
                   max_length: int = MAX_LENGTH) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids (32-bit, binary), doc_tokens, sequence_id, offset.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Each document ends
    with ``end_id``; a null or empty text is that id alone.  Repeated rows and
    rows without a doc_id are packed like any other.  ``offset`` is 0, as each
    sequence holds one piece; ``length`` names its bucket.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = wordwise_tokenizer(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(batch["text"])):
                ids, start = ids + end, 0
                for length in piece_lengths(len(ids) // 4, max_length):
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)],
                                 len(ids) // 4))
                    start += length
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, (
                    pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                names=["doc_id", "start", "length", "ids", "doc_tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(pieces, "doc_id long, start long, length long, ids binary, doc_tokens long")
            .select("*", F.monotonically_increasing_id().alias("sequence_id"),
                    F.lit(0).cast("long").alias("offset")))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store packed sequences with a folder for each length, from which batches are drawn."""
    sequences.write.partitionBy("length").parquet(path)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                     end_id: int = 2) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens, with a checksum of each one's ids."""
    packed = pack_documents(documents(spark, data_dir),
                            tokenizer or tokenizer_path("word_bpe_49k.json"), end_id)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
