"""Benchmark passages inside documents, exact or with a few edits.

A passage of m bytes with at most e edits still shares m + 1 - q (e + 1) of its
q-grams with the original, and these lie on alignment diagonals at most e
apart (the q-gram lemma). So the documents' q-grams are looked up in those of
the benchmark, matches are counted in overlapping bands of diagonals, and only
bands with enough matches are aligned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfill.session import materialize
from docfill.sources.tables import table_path

EDIT_SHARE = 0.1           # edits allowed per byte of a benchmark text; less than 1 / Q
BLOCK_BYTES = 16_000_000   # benchmark text that tasks hold at a time
Q = 8                      # bytes in a q-gram, so that one is a 64-bit number
MATCHES = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
_BITS = 22


def fold(text: str | None) -> bytes:
    """Text as compared: lower-case ASCII, white space as spaces, each byte in place."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)


def qgrams(data: bytes) -> np.ndarray:
    """The q-gram at every position, as numbers."""
    grams = np.empty(max(0, len(data) - Q + 1), dtype=np.uint64)
    for k in range(min(Q, len(grams))):
        grams[k::Q] = np.frombuffer(data, dtype="<u8", offset=k, count=(len(data) - k) // Q)
    return grams


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)


def align(item: bytes, text: bytes, edits: int) -> tuple[int, int, int] | None:
    """The stretch of ``text`` with the fewest edits to ``item``: start, end,
    edits; None if it takes more than ``edits``. Only the band of diagonals
    that such an alignment can use is computed."""
    text = bytes(edits) + text                      # letters missing at the start are aligned with these
    width = len(text) - len(item) + edits + 1
    if len(text) < len(item):
        return None
    letters = np.frombuffer(text.ljust(len(item) + width, b"\0"), dtype=np.uint8)
    ramp = np.arange(width) << 32                   # a cell holds its cost above the bits of its start
    state = np.arange(width)                        # in row i, cell d aligns item[:i] with text up to i + d
    for i, letter in enumerate(item):
        changed = state + ((letters[i:i + width] != letter).astype(np.int64) << 32)
        changed[:-1] = np.minimum(changed[:-1], state[1:] + (1 << 32))
        state = np.minimum.accumulate(changed - ramp) + ramp
    state = state[:len(text) - len(item) + 1]
    best = int(state.argmin())
    found, start = int(state[best]) >> 32, int(state[best]) & 0xFFFFFFFF
    return (max(0, start - edits), len(item) + best - edits, found) if found <= edits else None


class PassageIndex:
    """Finds the passages of some benchmark texts in documents."""

    def __init__(self, items: Iterable[tuple[int, str]], edit_share: float = EDIT_SHARE):
        if not 0 <= edit_share < 1 / Q:
            raise ValueError(f"edit_share must be at least 0 and less than 1/{Q}: with more edits, no q-gram need be shared")
        folded = sorted((i, data) for i, data in {(i, fold(t).strip()) for i, t in items if i is not None}
                        if len(data) >= Q)
        self.ids = [i for i, _ in folded]
        self.texts = [data for _, data in folded]
        lengths = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.edits = np.minimum((lengths * edit_share).astype(np.int64), lengths // Q - 1)
        self.longest = int(lengths.max(initial=0))
        self.least = lengths + 1 - Q * (self.edits + 1)
        grams = np.concatenate([np.empty(0, np.uint64), *(qgrams(t) for t in self.texts)])
        order = np.argsort(grams, kind="stable")
        counts = np.maximum(lengths - Q + 1, 0)
        self.item = np.repeat(np.arange(len(lengths)), counts)[order]
        self.place = (np.arange(len(grams)) - np.repeat(np.cumsum(counts) - counts, counts))[order]
        self.grams, self.first, self.number = np.unique(grams[order], return_index=True, return_counts=True)
        self.present = np.zeros(1 << _BITS, dtype=bool)
        self.present[_slot(grams)] = True

    def regions(self, data: bytes) -> list[tuple[int, int]]:
        """Items, and where they may start, for each band of diagonals with
        enough shared q-grams. Bands are 2 (edits + 1) wide and overlap by half,
        so that some band holds all diagonals of a passage."""
        grams = qgrams(data)
        at = np.flatnonzero(self.present[_slot(grams)])
        if not len(at):
            return []
        gram = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[gram] == grams[at]
        at, gram = at[real], gram[real]
        number = self.number[gram]
        entry = np.repeat(self.first[gram] - np.cumsum(number) + number, number) + np.arange(number.sum())
        item, place = self.item[entry], self.place[entry]
        half = self.edits[item] + 1
        step = (np.repeat(at, number) - place + self.longest) // half
        found = []
        for shift in (0, 1):
            key = (item << 40) + (step + shift) // 2
            order = np.argsort(key)
            key = key[order]
            counts = np.diff(np.flatnonzero(np.r_[True, key[1:] != key[:-1], True]))
            full = np.repeat(counts, counts) >= self.least[key >> 40]
            if full.any():                          # then count each q-gram of a benchmark text once
                distinct = np.unique(np.stack([key[full], place[order][full]]), axis=1)[0]
                keys, counts = np.unique(distinct, return_counts=True)
                keys = keys[counts >= self.least[keys >> 40]]
                items, band = keys >> 40, keys & ((1 << 40) - 1)
                starts = (2 * band - shift) * (self.edits[items] + 1) - self.longest
                found += zip(items.tolist(), starts.tolist(), strict=True)
        return found

    def find_all(self, texts: Iterable[str | None]) -> Iterator[list[dict]]:
        """For each text its benchmark passages: ``item_id``, ``start`` and
        ``end`` in characters, ``edits``; of overlapping finds of one item, the
        closest. Texts are looked up together, about a megabyte at a time."""
        part, size = [], 0
        for text in texts:
            part.append(fold(text))
            size += len(part[-1])
            if size > 1 << 20:
                yield from self._find(part)
                part, size = [], 0
        yield from self._find(part)

    def _find(self, part: list[bytes]) -> list[list[dict]]:
        gap = bytes(Q)                              # no q-gram reaches from one text into the next
        data = gap.join(part)
        ends = np.cumsum([len(p) + Q for p in part])
        found: list[set] = [set() for _ in part]
        for item, start in self.regions(data):
            edits, target = int(self.edits[item]), self.texts[item]
            low, high = start - edits, start + len(target) + 3 * edits + 2
            first, last = np.searchsorted(ends, [max(0, low), max(0, high)], "right")
            for k in range(first, min(last, len(part) - 1) + 1):
                offset = int(ends[k]) - len(part[k]) - Q
                begin = max(0, low - offset)
                region = part[k][begin:max(0, high - offset)]
                exact = region.find(target)
                hit = (exact, exact + len(target), 0) if exact >= 0 else align(target, region, edits)
                if hit:
                    found[k].add((item, hit[2], begin + hit[0], begin + hit[1]))
        return [self._closest(data, finds) for data, finds in zip(part, found, strict=True)]

    def _closest(self, data: bytes, found: set[tuple[int, int, int, int]]) -> list[dict]:
        kept: list[tuple[int, int, int, int]] = []
        for item, edits, begin, end in sorted(found):
            if not any(item == k[0] and begin < k[3] and k[2] < end for k in kept):
                kept.append((item, edits, begin, end))
        chars = lambda k: len(data[:k].decode("utf-8", "replace"))
        return [{"item_id": self.ids[i], "start": chars(b), "end": chars(e), "edits": n} for i, n, b, e in kept]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in lists of at most ``block_bytes`` of text, or one text if longer."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(row.text) * 4 > block_bytes:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text) * 4
    if block:
        yield block


def with_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
                  block_bytes: int = BLOCK_BYTES, name: str = "passages") -> DataFrame:
    """Add to each row the benchmark passages that its ``text`` contains.

    ``benchmark`` has ``item_id`` and ``text``. A passage is a whole benchmark
    text with at most ``edit_share`` edits per byte, ignoring case and the kind
    of white space; a text of m bytes is allowed m / 8 - 1 edits at most, which
    makes one edit less for some texts under 32 bytes. The benchmark is read in
    blocks of bounded size. Each is sent to the tasks, which look for it in every
    document; what they found is written before the next block is read, so neither
    the driver nor a task ever holds two. Null and empty
    texts contain nothing; benchmark rows without an id or shorter than 8 bytes
    are not looked for; repeated ones are found once.
    """
    found, sent = docs.withColumn(name, F.expr(f"cast(array() as {MATCHES})")), None
    for block in _blocks(benchmark, block_bytes):
        if sent:
            found = materialize(found)
            sent.destroy()
        earlier, sent = sent, docs.sparkSession.sparkContext.broadcast(block)
        passages = _finder(sent, edit_share)(found["text"])
        found = found.withColumn(name, F.concat(name, passages) if earlier else passages)
    return found


def _finder(sent: Broadcast, edit_share: float):

    @F.pandas_udf(MATCHES)
    def passages(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(sent.value, edit_share)
        for texts in batches:
            yield pd.Series(list(index.find_all(texts)), dtype=object)

    return passages


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in the stored documents: document, item, place and edits."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return (with_passages(docs.select("doc_id", "text"), benchmark)
            .select("doc_id", F.explode("passages").alias("p")).select("doc_id", "p.*"))
