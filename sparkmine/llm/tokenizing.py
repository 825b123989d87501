"""Exact token ids of whole texts, word by word.

The vocabulary folds case, drops white space and never merges across it, so the
ids of a text are the ids of its blank-separated words in turn. Each Python
worker keeps the ids of the words it has met; only new words go through the
tokenizer.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import compress, repeat
from operator import is_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = np.dtype("<u4")

# Words kept by one worker (about 80 MB) and the longest word kept. A full cache
# takes no more words, and starts afresh after this many times its size in
# misses, when the texts have changed.
CACHED_WORDS = 400_000
CACHED_LENGTH = 48
STALE = 8

# Bytes of text encoded at once; a longer text goes alone.
TEXT_BYTES = 1 << 19

# Marks that close a word are a token run of their own. No bar, as that is part of
# the special tokens' names.
_MARKS = r"[!-/:-@\[-`{}~]"
_CLOSING = re.compile(rf"{_MARKS}(?<=[A-Za-z\u00df-\u00f6\u00f8-\u00ff].){_MARKS}*(?=[ \n]|\Z)")
# Latin letters up to here have one form each and one small letter; only the
# dotted capital I has two.
_LAST_LATIN = "\u017f"
_UNUSUAL = re.compile(r"[^\x00-\u012f\u0131-\u017f]")


def split_words(text: str | None) -> list[str]:
    """The text in parts whose ids, in turn, are those of the text.

    Latin texts fold their case here, so that fewer different words are left;
    but the name of a special token, which starts with "<", counts as written.
    """
    if not text:
        return []
    if "<" not in text and (text.isascii() or not _UNUSUAL.search(text)):
        text = text.lower()
    return _CLOSING.sub(r" \g<0>", text).replace("\n", " ").split(" ")


def is_plain(word: str) -> bool:
    """Whether a word is one run of small Latin letters."""
    return word.isalpha() and word.islower() and (word.isascii() or max(word) <= _LAST_LATIN)


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file whose normaliser folds case and
    whose pre-tokenizer drops white space. A null text counts as empty."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._tokenizer, self._plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        for tokenizer in (self._tokenizer, self._plain):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        # Plain words have nothing to normalise or split.
        self._plain.normalizer = normalizers.Sequence([])
        self._plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._known: dict[str, bytes] = {}
        self._missed = 0

    def _ids_of(self, words: set[str]) -> dict[str, bytes]:
        plain = set(filter(is_plain, words))
        ids = {}
        for tokenizer, some in ((self._plain, list(plain)), (self._tokenizer, list(words - plain))):
            found = tokenizer.encode_batch_fast(some, add_special_tokens=False)
            ids.update((word, array("I", one.ids).tobytes()) for word, one in zip(some, found, strict=True))
        return ids

    def _remember(self, ids: dict[str, bytes]) -> None:
        if len(self._known) < CACHED_WORDS:
            self._known.update((word, some) for word, some in ids.items() if len(word) <= CACHED_LENGTH)
            return
        self._missed += len(ids)
        if self._missed > STALE * CACHED_WORDS:
            self._known.clear()
            self._missed = 0

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = list(map(split_words, texts))
        found = [list(map(self._known.get, words)) for words in split]
        gaps = [list(compress(range(len(ids)), map(is_, ids, repeat(None)))) for ids in found]
        fresh = self._ids_of({words[at] for words, some in zip(split, gaps, strict=True) for at in some})
        for words, ids, some in zip(split, found, gaps, strict=True):
            for at in some:
                ids[at] = fresh[words[at]]
        self._remember(fresh)
        return list(map(b"".join, found))


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of one vocabulary file, made once in each Python worker."""
    return WordEncoder(path)


def encoded_texts(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[int | None, bytes]]:
    """The doc_id and the ids of each row of ``batches`` (doc_id, text)."""
    encoder = word_encoder(path)
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(ends):
            done = ends[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(ends, done + TEXT_BYTES, side="right")))
            some = batch.slice(first, end - first)
            yield from zip(some["doc_id"].to_pylist(), encoder.encode(some["text"].to_pylist()), strict=True)
            first = end
