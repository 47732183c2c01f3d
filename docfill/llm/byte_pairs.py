"""Byte-level BPE encoding and decoding, equal to the ``tokenizers`` library's.

A vocabulary file of that library is read; texts are split into words by its
pattern and each new word is encoded once. A word's parts and the ranks of its
adjacent pairs stand in two arrays. The pair of least rank is merged until none
is left: its right part is deleted and the ranks beside it are looked up anew.
Words of one length go through these steps together, as rows of a matrix.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docfill.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"
# How byte-level vocabularies split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts in Latin letters, ASCII digits and common marks, in a form that
# Python's own, faster patterns know; and any other character.
LATIN_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile("[^\t\n\r -~\u00a1-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u024f\u2013\u2014\u2018-\u201e\u2026]")
SHORT_WORD = 64                  # bytes; in longer words a heap finds the least rank
PART_CHARS = 1_000_000           # of text to encode at a time
REMEMBERED_WORDS = 300_000       # and their ids, before the rarer ones are forgotten
NO_PAIR = np.iinfo(np.int32).max


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it
    is printable, otherwise the next unused one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Encodes and decodes texts with the byte-level BPE vocabulary ``data``."""

    def __init__(self, data: str):
        stored = json.loads(data)
        model = stored["model"]
        if model["type"] != "BPE" or (stored["pre_tokenizer"] or {}).get("type") != "ByteLevel" or stored["normalizer"]:
            raise ValueError("not a byte-level BPE vocabulary")
        byte = _byte_letters()
        ids = model["vocab"]
        self.octets = {i: bytes(byte[c] for c in token) for token, i in ids.items()}
        self.byte_ids = np.array([ids[c] for c, _ in sorted(byte.items(), key=lambda x: x[1])], np.int32)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)  # by rank
        # strings that are one token wherever they stand
        self.added = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.octets |= {i: t.encode() for t, i in self.added.items()}
        self.token_bytes = pa.array([self.octets.get(i, b"") for i in range(max(self.octets) + 1)], pa.large_binary())
        self.splitter = Tokenizer.from_str(data).pre_tokenizer
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    # --- words ---------------------------------------------------------------

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def _encode_short(self, words: list[bytes]) -> list[bytes]:
        """The ids of words of one length, each word a row of ``parts``."""
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)]
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        row, done = np.arange(len(words)), [b""] * len(words)
        while True:
            place = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(row), np.int64)
            least = ranks[np.arange(len(row)), place] if ranks.shape[1] else np.full(len(row), NO_PAIR)
            more = least != NO_PAIR
            for i, ids in zip(row[~more].tolist(), parts[~more], strict=True):
                done[i] = ids.tobytes()
            row, parts, ranks, place, least = row[more], parts[more], ranks[more], place[more], least[more]
            if not len(row):
                break
            n, width = parts.shape
            at = np.arange(n)
            parts[at, place] = self.merged[least]
            parts = parts[np.arange(width) != place[:, None] + 1].reshape(n, width - 1)
            ranks = ranks[np.arange(width - 1) != place[:, None]].reshape(n, width - 2)
            for beside in (place - 1, place):   # the pairs that end and begin with the new part
                r = at[(beside >= 0) & (beside < width - 2)]
                ranks[r, beside[r]] = self._rank(parts[r, beside[r]], parts[r, beside[r] + 1])
        return done

    def _encode_long(self, word: bytes) -> bytes:
        """The same merges, with linked parts and a heap in place of repeated scans."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)]
        ranks = self._rank(parts[:-1], parts[1:])
        ids, after = parts.tolist(), list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap = [(rank, i) for i, rank in enumerate(ranks.tolist()) if rank != NO_PAIR]
        current = dict((i, rank) for rank, i in heap)
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if current.get(i) != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = int(self.merged[rank]), None, after[gone]
            current.pop(gone, None)
            if after[i] < len(ids):
                before[after[i]] = i
            for left in (before[i], i):
                current.pop(left, None)
                if left >= 0 and after[left] < len(ids):
                    found = int(self._rank(np.array([ids[left]]), np.array([ids[after[left]]]))[0])
                    if found != NO_PAIR:
                        current[left] = found
                        heapq.heappush(heap, (found, left))
        return np.array([i for i in ids if i is not None], np.int32).tobytes()

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of distinct words, as 32-bit numbers in a row."""
        by_length = defaultdict(lambda: ([], []))
        for word in words:
            octets = word.encode()
            names, coded = by_length[len(octets)]
            names.append(word)
            coded.append(octets)
        found = {}
        for length, (names, coded) in by_length.items():
            found.update(zip(names, map(self._encode_long, coded) if length > SHORT_WORD
                             else self._encode_short(coded), strict=True))
        return found

    # --- texts ---------------------------------------------------------------

    def words(self, text: str) -> list[str]:
        """``text`` in the words that are encoded apart."""
        if not NOT_LATIN.search(text):
            return LATIN_WORDS.findall(text)
        if _uncertain().search(text):
            # Unicode versions may class these characters differently
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return _words().findall(text)

    def _items(self, text: str) -> list[str | int]:
        """The words of ``text``, and the ids of the added tokens between them."""
        if not any(t in text for t in self.added):
            return self.words(text)
        added = "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
        return [w for piece in regex.split(f"({added})", text)
                for w in ([self.added[piece]] if piece in self.added else self.words(piece))]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as 32-bit numbers in a row; a null text has none."""
        part, size = [], 0
        for text in texts:
            part.append(text or "")
            size += len(part[-1])
            if size > PART_CHARS:
                yield from self._encode(part)
                part, size = [], 0
        yield from self._encode(part)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        words = [self._items(t) for t in texts]
        new = set().union(*words).difference(self.known)
        met = {w: self.older[w] for w in new if w in self.older}
        self.known |= met
        self.known |= {i: np.int32(i).tobytes() for i in new if isinstance(i, int)}
        self.known |= self.encode_words(w for w in new if w not in met and isinstance(w, str))
        for text in words:
            yield b"".join(map(self.known.__getitem__, text))
        if len(self.known) > REMEMBERED_WORDS:
            self.older, self.known = self.known, {}

    def decode(self, ids: Iterable[bytes | None]) -> Iterator[str | None]:
        """The texts of ids; bytes that form no character become U+FFFD, and
        null ids give a null text."""
        for own in ids:
            if own is None:
                yield None
                continue
            tokens = self.token_bytes.take(pa.array(np.frombuffer(own, "<i4")))
            yield str(memoryview(tokens.buffers()[2] or b""), "utf-8", "replace")


@lru_cache(maxsize=1)
def _words() -> regex.Pattern:
    return regex.compile(WORDS)


@lru_cache(maxsize=1)
def _uncertain() -> re.Pattern:
    """Characters beyond U+FFFF, and those that Python's Unicode tables don't know."""
    unknown = [unicodedata.category(chr(c)) == "Cn" for c in range(0x10000)]
    ends = [c for c in range(1, 0x10000) if unknown[c] != unknown[c - 1]]
    return re.compile("[" + "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(ends[::2], [*ends[1::2], 0x10000], strict=False))
                      + "\U00010000-\U0010ffff]")


@lru_cache(maxsize=2)
def _vocabulary(data: str) -> Vocabulary:
    return Vocabulary(data)


def _read(vocabulary_file: str | None) -> str:
    return Path(vocabulary_file or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)).read_text("utf-8")


def with_token_ids(docs: DataFrame, vocabulary_file: str | None = None, text: str = "text",
                   name: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text`` as little-endian 32-bit numbers in one
    binary value, an empty one for null and empty texts. ``vocabulary_file`` is
    read once, on the driver; by default it is the vocabulary in the folder
    that ``TOKENIZER_DIR`` names. All rows and other columns stay."""
    sent = docs.sparkSession.sparkContext.broadcast(_read(vocabulary_file))

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array(_vocabulary(sent.value).encode(t.as_py() for t in texts), pa.binary())

    return docs.withColumn(name, encoded(docs[text]))


def with_text(docs: DataFrame, vocabulary_file: str | None = None, ids: str = "token_ids",
              name: str = "decoded") -> DataFrame:
    """Add the text that ids as of :func:`with_token_ids` stand for, special
    tokens included; null for null ids."""
    sent = docs.sparkSession.sparkContext.broadcast(_read(vocabulary_file))

    @F.arrow_udf("string")
    def decoded(arrays: pa.Array) -> pa.Array:
        return pa.array(_vocabulary(sent.value).decode(a.as_py() for a in arrays), pa.string())

    return docs.withColumn(name, decoded(docs[ids]))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every stored document, and digests of its ids
    and of the text they decode to."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    coded = with_text(with_token_ids(docs).drop("text"))
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
