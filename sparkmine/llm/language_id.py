"""Tell the language of whole texts with a recurrent network over their bytes.

The network learns from a bounded sample of labelled documents, a short excerpt
of each; it then labels every byte of every text, and a text's score for a
language is the mean of its bytes' probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sparkmine.functions.hashing import uniform
from sparkmine.llm.byte_network import WINDOW, ByteLabeller
from sparkmine.llm.hashing import text_slices
from sparkmine.llm.storage import map_batches

# Excerpts to learn from, at most so many of each language.
SAMPLE = 1500
UNITS = 8
ROUNDS = 300
BATCH = 192
RATE = 0.03
SEED = 7

# Windows labelled at once.
ROWS = 2048

UNKNOWN = "und"
# The pipeline keeps texts of a language whose score is at least this.
MIN_SCORE = 0.3

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def excerpts(docs: DataFrame, sample: int) -> list[tuple[str, str]]:
    """(lang, excerpt) of at most ``sample`` documents of each language, chosen
    and cut by hashes of their ids."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    # A little over the sample, so that the draw seldom falls short of it.
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 1.1 * sample / n)])
    draw, place = uniform(SEED, "doc_id"), uniform(SEED + 1, "doc_id")
    begin = 1 + F.floor(place * F.greatest(F.lit(1), F.length("text") - WINDOW)).cast("int")
    chosen = labelled.where(draw < shares[F.col("lang")]).select("lang", draw.alias("draw"), F.substr("text", begin, F.lit(WINDOW)).alias("part"))
    kept: dict[str, list[str]] = {lang: [] for lang in counts}
    for lang, _, part in sorted(chosen.collect()):
        if len(kept[lang]) < sample:
            kept[lang].append(part)
    return [(lang, part) for lang, parts in kept.items() for part in parts]


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], ByteLabeller | None]:
    """The languages of ``docs`` (doc_id, text, lang) and a network that tells
    them apart. Without labelled texts there is none."""
    examples = excerpts(docs, sample)
    languages = sorted({lang for lang, _ in examples})
    if not languages:
        return [], None
    windows = np.zeros((len(examples), WINDOW), dtype=np.uint8)
    for row, (_, part) in zip(windows, examples, strict=True):
        data = np.frombuffer(part.encode("utf-8")[:WINDOW], dtype=np.uint8)
        row[:len(data)] = data
    network = ByteLabeller(len(languages), UNITS, SEED)
    network.train(windows, np.array([languages.index(lang) for lang, _ in examples]), ROUNDS, BATCH, RATE, SEED)
    return languages, network


def pooled(network: ByteLabeller, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean label probabilities over the bytes of each text."""
    sizes = np.diff(offsets)
    rows = -(-sizes // WINDOW)
    first = np.concatenate([[0], np.cumsum(rows)])
    windows = np.zeros(int(first[-1]) * WINDOW, dtype=np.uint8)
    windows[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - offsets[:-1], sizes)] = data
    windows = windows.reshape(-1, WINDOW)
    labels = len(network.weights["bias"])
    sums = np.zeros((len(windows) + 1, labels))
    for begin in range(0, len(windows), ROWS):
        some = windows[begin:begin + ROWS]
        sums[begin + 1:begin + 1 + len(some)] = np.einsum("srl,rs->rl", network.label(some), (some != 0).astype(np.float32))
    sums = np.cumsum(sums, axis=0)
    totals = sums[first[1:]] - sums[first[:-1]]
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def has_letter(text: str | None, data: np.ndarray) -> bool:
    return bool(_LETTER[data].any()) or (bool((data > 127).any()) and any(map(str.isalpha, text)))


def identify_languages(docs: DataFrame, languages: list[str], network: ByteLabeller | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    A null text, one without letters, and every text when nothing was learnt get
    ``und`` and score 0. Only the text decides; other columns pass through,
    and any that already bear the two names are replaced.
    """
    others = [name for name in docs.columns if name not in ("lang_pred", "score")]
    plain = docs.select(*others)
    schema = StructType([*plain.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            if network is not None:
                for first, end, data, offsets in text_slices(batch["text"]):
                    probabilities = pooled(network, data, offsets)
                    best = probabilities.argmax(axis=1)
                    for row in range(first, end):
                        own = data[offsets[row - first]:offsets[row - first + 1]]
                        if len(own) and has_letter(batch["text"][row].as_py() if own.max() > 127 else None, own):
                            found[row] = languages[best[row - first]]
                            scores[row] = min(1.0, probabilities[row - first].max())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(scores)], names=[*batch.schema.names, "lang_pred", "score"],
            )

    return map_batches(plain, identify, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, as learnt from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_languages(docs.select("doc_id", "text"), *learn_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose text is in a language that the labels teach.

    Documents without text or without letters go. All columns stay as they are,
    whatever their names, and rows that repeat an id are judged one by one.
    """
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    found = identify_languages(rows, *learn_languages(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE)).select("row.*")
