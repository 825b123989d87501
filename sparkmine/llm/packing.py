"""Pack documents into training sequences by powers of two.

A document of n tokens is cut into as many full sequences as it holds, then
into one piece for each binary digit of the rest. Every piece is a sequence of
its own, so no sequence mixes documents and none is padded; pieces of equal
length share a bucket, from which equal batches are drawn.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.storage import map_batches, written
from sparkmine.llm.tokenizing import ID_TYPE, encoded_texts

# Ends each document.
END_ID = 1
SEQUENCE_TOKENS = 2048

# in_task counts the pieces of the same length that the task has cut before.
_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, in_task long"
_PIECES_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("in_task", pa.int64()),
])
# Bytes of ids in one output batch.
_BATCH_BYTES = 8 << 20


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as full pieces of ``longest`` (a power of two), then falling
    powers of two."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(docs: DataFrame, vocabulary: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the tokens of every row of ``docs`` (doc_id, text) into sequences.

    Returns doc_id, start (its document's tokens before the piece), length,
    ids (little-endian unsigned 32-bit), doc_tokens and sequence_id. Sequences
    are numbered without gaps, the longest bucket first. An empty or null text
    has the end token alone. Rows that repeat an id are packed one by one.
    """
    end = np.array([END_ID], dtype=ID_TYPE).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held, cut_before = 0, Counter()
        for doc_id, ids in encoded_texts(batches, vocabulary):
            ids += end
            tokens, start = len(ids) // ID_TYPE.itemsize, 0
            for length in binary_lengths(tokens, longest):
                piece = ids[start * ID_TYPE.itemsize:(start + length) * ID_TYPE.itemsize]
                rows.append((doc_id, start, length, piece, tokens, cut_before[length]))
                cut_before[length] += 1
                start += length
            held += len(ids)
            if held > _BATCH_BYTES:
                yield _record_batch(rows)
                rows, held = [], 0
        if rows:
            yield _record_batch(rows)

    pieces = written(
        map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), cut, _PIECES)
        .withColumn("task", F.spark_partition_id()),
        "sequences", partition_by=("length",),
    )
    # A row for each task and power of two says where that task's numbers start. It is
    # stored, so that Spark knows its size and broadcasts it only if it is small.
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    longer = counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).select(
        "length", F.coalesce(F.sum("pieces").over(earlier.orderBy(F.desc("length"))), F.lit(0)).alias("longer"),
    )
    in_length = F.coalesce(F.sum("pieces").over(earlier.partitionBy("length").orderBy("task")), F.lit(0))
    firsts = written(
        counts.withColumn("before", in_length).join(longer, "length").select("length", "task", (F.col("longer") + F.col("before")).alias("first")),
        "sequence_starts",
    )
    return pieces.join(firsts, ["length", "task"]).select(
        "doc_id", "start", "length", "ids", "doc_tokens", (F.col("first") + F.col("in_task")).alias("sequence_id"),
    )


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES_ARROW)], schema=_PIECES_ARROW)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequences of all documents, with a checksum of each one's ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def pack_kept_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sequences of ``docs`` with their ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
