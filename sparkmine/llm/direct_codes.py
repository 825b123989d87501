"""Token files made of directly addressable codes.

A segment holds the ids of some documents. Each id is cut into 8-bit chunks; the
lowest chunks of all ids form the first level, and a bitmap beside each level
marks the ids that go on in the next one. The bitmap's rank directory tells where
an id's next chunk lies, so any token is read from a few bytes, without decoding
its neighbours.

A segment, all numbers little-endian: ``DAC1``; documents, tokens and levels as
uint32; the documents' ids (int64, the smallest for a null id); the end of each
document's tokens (uint32); then for each level its number of chunks (uint32),
the chunks, the bitmap (bit i of byte i // 8 first), and the marks before each
512 bits (uint32). Spark writes segments as rows of a Parquet table, in rising
order of document ids, together with their place in the corpus.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.storage import map_batches, written
from sparkmine.llm.tokenizing import ID_TYPE, encoded_texts

MAGIC = b"DAC1"
CHUNK_BITS = 8
RANK_BITS = 512
SEGMENT_TOKENS = 1 << 18

# Ends each document.
END_ID = 1
NULL_ID = np.iinfo(np.int64).min


def encode_segment(doc_ids: list[int | None], ends: list[int], tokens: np.ndarray) -> bytes:
    """The segment of documents whose tokens end at ``ends`` in ``tokens``."""
    levels = []
    rest = tokens.astype(np.uint32)
    while len(rest) or not levels:
        more = rest >> CHUNK_BITS > 0
        marks = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-len(more) // RANK_BITS) * RANK_BITS, dtype=bool)
        padded[:len(more)] = more
        counts = padded.reshape(-1, RANK_BITS).sum(axis=1)
        before = (np.cumsum(counts) - counts).astype("<u4")
        levels.append(b"".join([
            struct.pack("<I", len(rest)), (rest & 0xFF).astype(np.uint8).tobytes(), marks.tobytes(), before.tobytes(),
        ]))
        rest = rest[more] >> CHUNK_BITS
    ids = np.array([NULL_ID if i is None else i for i in doc_ids], dtype="<i8")
    return b"".join([
        MAGIC, struct.pack("<III", len(ids), len(tokens), len(levels)), ids.tobytes(),
        np.array(ends, dtype="<u4").tobytes(), *levels,
    ])


class Segment:
    """Reads one segment; the levels stay as stored."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token segment")
        documents, self.tokens, levels = struct.unpack_from("<III", data, 4)
        self._data, self._at = data, 16
        self.doc_ids = [None if i == NULL_ID else i for i in self._take("<i8", documents).tolist()]
        self.ends = self._take("<u4", documents)
        self._levels = []
        for _ in range(levels):
            count = int(self._take("<u4", 1)[0])
            self._levels.append((
                self._take(np.uint8, count), self._take(np.uint8, -(-count // 8)), self._take("<u4", -(-count // RANK_BITS)),
            ))

    def _take(self, kind, count: int) -> np.ndarray:
        found = np.frombuffer(self._data, dtype=kind, count=count, offset=self._at)
        self._at += found.nbytes
        return found

    def token(self, at: int) -> int:
        """The token at position ``at``, from one chunk a level."""
        value, shift = 0, 0
        for chunks, marks, before in self._levels:
            value |= int(chunks[at]) << shift
            if not marks[at >> 3] >> (at & 7) & 1:
                return value
            block = at // RANK_BITS
            first = block * RANK_BITS // 8
            inside = int.from_bytes(marks[first:(at >> 3) + 1].tobytes(), "little") & ((1 << at % RANK_BITS) - 1)
            at, shift = int(before[block]) + inside.bit_count(), shift + CHUNK_BITS
        raise ValueError("the last level goes on")

    def all_tokens(self) -> np.ndarray:
        values, places, shift = np.zeros(self.tokens, dtype=ID_TYPE), np.arange(self.tokens), 0
        for chunks, marks, _ in self._levels:
            values[places] |= chunks.astype(np.uint32) << np.uint32(shift)
            places = places[np.unpackbits(marks, count=len(chunks), bitorder="little").astype(bool)]
            shift += CHUNK_BITS
        return values


_SEGMENTS = "before long, tokens long, segment binary"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_segments(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every row of ``docs`` (doc_id, text) in rising order of doc_id and
    write the segments.

    Returns the written table: first (the corpus's tokens before the segment),
    tokens and segment. Null ids come first; rows that repeat an id follow each
    other, ordered by a hash of their texts. An empty or null text has the end
    token alone. A document lies in one segment.
    """
    end = np.array([END_ID], dtype=ID_TYPE).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, ends, parts, before, held = [], [], [], 0, 0

        def segment() -> pa.RecordBatch:
            data = encode_segment(doc_ids, ends, np.frombuffer(b"".join(parts), dtype=ID_TYPE))
            return pa.RecordBatch.from_pydict({"before": [before], "tokens": [held], "segment": [data]})

        for doc_id, ids in encoded_texts(batches, vocabulary):
            held += len(ids) // ID_TYPE.itemsize + 1
            doc_ids.append(doc_id)
            ends.append(held)
            parts += [ids, end]
            if held >= SEGMENT_TOKENS:
                yield segment()
                doc_ids, ends, parts, before, held = [], [], [], before + held, 0
        if doc_ids:
            yield segment()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order)
    segments = written(
        map_batches(ordered.sortWithinPartitions(*order).select("doc_id", "text"), encode, _SEGMENTS)
        .withColumn("part", F.spark_partition_id()), "tokens",
    )
    # One row for each range of ids that a task wrote.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("tokens").alias("_tokens")).select(
        "part", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_first"),
    )
    return segments.join(F.broadcast(parts), "part").select(
        (F.col("_first") + F.col("before")).alias("first"), "tokens", "segment",
    )


def read_documents(segments: DataFrame) -> DataFrame:
    """The documents of a segment table: doc_id, start (the corpus's tokens
    before it), n_tokens and ids_crc32 of its decoded ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data in zip(batch["first"].to_pylist(), batch["segment"], strict=True):
                segment = Segment(data.as_py())
                ids, ends = segment.all_tokens(), segment.ends.astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(segment.doc_ids, pa.int64()), "start": starts + first, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(ids[a:b].data) for a, b in zip(starts, ends, strict=True)],
                })

    return map_batches(segments.select("first", "segment"), decode, _DOCUMENTS)


def token_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents and list what they hold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return read_documents(write_token_segments(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
