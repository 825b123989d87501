"""Exact token counts of whole texts without building the tokens.

Byte-pair merging runs over ragged numpy arrays: all new pre-tokens of a group of
texts lie end to end, and each round merges the lowest-ranked pair of every
sequence at once. A merged symbol only takes part in merges of higher rank, so a
sequence ends as if its pairs had been merged one by one. What is left of a
sequence is its token count, which the worker keeps for the words it has met.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.storage import map_batches

# Unicode white space, and the byte-level vocabulary's pre-token pattern.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
WORD_BREAK = regex.compile(rf"(?<=[^{SPACE}]) ")

# Words kept by one worker (about 80 MB); a full cache takes no more, and starts
# afresh after this many times its size in misses.
CACHED_WORDS = 400_000
CACHED_LENGTH = 48
STALE = 8
# Characters of text counted at once; a longer text goes alone.
GROUP_LENGTH = 1 << 19
# Marks a word whose blanks do not break words, so that its text is split with care.
UNSAFE = -(1 << 60)

CONTEXT_TOKENS = 1024


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself where printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class TokenCounter:
    """Counts the tokens that a byte-level BPE file of ``tokenizers`` gives."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self._bytes = np.array([vocab[character] for character in byte_characters()], dtype=np.int64)
        special = [token["content"] for token in spec["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._special_starts = special
        self._inner: dict[str, int] = {}
        self._missed = 0

    def merge_counts(self, pre_tokens: list[str]) -> np.ndarray:
        """How many tokens each pre-token ends as."""
        encoded = [one.encode("utf-8") for one in pre_tokens]
        sizes = np.array([len(one) for one in encoded], dtype=np.int64)
        symbols = self._bytes[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
        counts, rows = sizes.copy(), np.arange(len(sizes))
        none = len(self._merged)
        while len(rows):
            starts = np.cumsum(sizes) - sizes
            keys = symbols[:-1] << 32 | symbols[1:]
            found = np.searchsorted(self._keys, keys)
            found[found == none] = 0
            ranks = np.full(len(symbols), none, dtype=np.int64)
            ranks[:-1] = np.where(self._keys[found] == keys, self._order[found], none)
            ranks[starts[1:] - 1] = none
            lowest = np.minimum.reduceat(ranks, starts)
            merging = (ranks == np.repeat(lowest, sizes)) & (ranks < none)
            # In a run such as "aaaa" the pairs overlap: every other one merges.
            places = np.flatnonzero(merging)
            opens = np.ones(len(places), dtype=bool)
            opens[1:] = np.diff(places) > 1
            run_starts = np.maximum.accumulate(np.where(opens, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - run_starts) % 2 == 0]
            symbols[places] = self._merged[ranks[places]]
            left = np.ones(len(symbols), dtype=bool)
            left[places + 1] = False
            sizes = np.add.reduceat(left.astype(np.int64), starts)
            counts[rows] = sizes
            going = (lowest < none) & (sizes > 1)
            symbols = symbols[left & np.repeat(going, np.diff(np.append(starts, len(left))))]
            sizes, rows = sizes[going], rows[going]
        return counts

    def _count_words(self, words: list[str], lead: str) -> dict[str, int]:
        """Tokens of each word when ``lead`` stands before it."""
        split = [PRE_TOKEN.findall(lead + word) for word in words]
        distinct = list({one for some in split for one in some})
        counts = dict(zip(distinct, self.merge_counts(distinct).tolist(), strict=True)) if distinct else {}
        return {word: sum(map(counts.__getitem__, some)) for word, some in zip(words, split, strict=True)}

    def _parts(self, text: str) -> tuple[list[str], int]:
        """The text between special tokens, and their number."""
        if self._special is None or not any(one in text for one in self._special_starts):
            return [text] if text else [], 0
        parts = self._special.split(text)
        return [part for part in parts if part], len(parts) - 1

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; a null text has none."""
        documents = [self._parts(text or "") for text in texts]
        split = [[part.split(" ") for part in parts] for parts, _ in documents]
        openings = self._count_words(list({words[0] for some in split for words in some}), "")
        fresh = {word for some in split for words in some for word in words[1:] if word not in self._inner}
        inner = self._count_words([word for word in fresh if word and not word[-1].isspace()], " ")
        inner.update((word, UNSAFE) for word in fresh if word not in inner)
        self._inner.update(inner)
        totals = []
        for (parts, special), some in zip(documents, split, strict=True):
            total = special
            for part, words in zip(parts, some, strict=True):
                known = openings[words[0]] + sum(map(self._inner.__getitem__, words[1:]))
                if known < 0 or words[0] == "" or words[0][-1].isspace():
                    opening, *later = WORD_BREAK.split(part)
                    known = self._count_words([opening], "")[opening] if opening else 0
                    counts = self._count_words(list(set(later)), " ")
                    known += sum(map(counts.__getitem__, later))
                total += known
            totals.append(total)
        self._forget(inner)
        return totals

    def _forget(self, added: dict[str, int]) -> None:
        full = len(self._inner) - len(added) >= CACHED_WORDS
        for word in added if full else [word for word in added if len(word) > CACHED_LENGTH]:
            del self._inner[word]
        self._missed += len(added) * full
        if self._missed > STALE * CACHED_WORDS:
            self._inner.clear()
            self._missed = 0


@lru_cache(maxsize=4)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Count the tokens of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more tokens than
    ``limit``). Null and empty texts have no bytes and no tokens. Repeated rows
    are counted one by one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends, first, counts = np.cumsum(sizes), 0, []
            while first < len(ends):
                done = ends[first - 1] if first else 0
                end = max(first + 1, int(np.searchsorted(ends, done + GROUP_LENGTH, side="right")))
                counts += counter.count(batch["text"].slice(first, end - first).to_pylist())
                first = end
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_bytes": sizes, "n_tokens": pa.array(counts, pa.int64())})

    counted = map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), count, "doc_id long, n_bytes long, n_tokens long",
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, against a context of 1,024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
