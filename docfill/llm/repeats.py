"""Long passages that several documents share, exactly, by runs of words.

Any run of words longer than a passage may be shared, and comparing them all
would cost a row for every word. So documents first compare minimisers: places
chosen by the text itself, so that equal passages choose equal places. Only
around the places that documents have in common is every run compared; runs
that follow each other in both documents are then joined to passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfill.session import materialize
from docfill.sources.tables import table_path

PASSAGE_WORDS = 50  # every shared passage of more words is found
WINDOW = 32         # places of which one is kept; a power of two
GRAM = 8            # words that decide which
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# a run's places in a document are one number: the first, the step between them (6 bits), how many follow (27 bits);
# it is negative unless they are the first places of the run there
_STEP_BITS, _COUNT_BITS = 6, 27


class _Hashes:
    """Hashes of all runs of words, each in constant time."""

    def __init__(self, text: str | None):
        words = (text or "").encode("utf-8", "surrogatepass").split()
        digest = xxhash.xxh64_intdigest
        one = np.array([digest(w) for w in words], dtype=np.uint64)
        self.words = len(words)
        self.inverse = np.cumprod(np.r_[np.uint64(1), np.full(len(words), _INVERSE)])
        self.sums = np.r_[np.uint64(0), np.cumsum(one * np.cumprod(np.r_[np.uint64(1), np.full(len(words), _BASE)])[:-1])]

    def runs(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.inverse[starts]


def _minimisers(hashes: _Hashes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places, and hashes of the words there, of which every run of ``length``
    words holds at least one, whole."""
    count = hashes.words - length + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams = hashes.runs(np.arange(hashes.words - GRAM + 1), GRAM)
    rank = grams * _BASE ^ (grams >> np.uint64(29))
    least, reach = rank, 1
    while reach < WINDOW:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    chosen = np.zeros(len(rank), dtype=bool)
    for shift in range(WINDOW):
        chosen[shift:shift + count] |= rank[shift:shift + count] == least[:count]
    places = np.flatnonzero(chosen)
    return places, hashes.runs(places, length - WINDOW + 1).view(np.int64)


def _runs(text: str, shared: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``length`` words around the ``shared`` minimisers: its hash
    and its places.

    Where text repeats itself on end, a run's places are evenly spaced and
    become one row."""
    hashes = _Hashes(text)
    places, keys = _minimisers(hashes, length)
    places = places[np.isin(keys, shared)]
    starts = np.unique((places[:, None] - np.arange(WINDOW)).ravel())
    starts = starts[(starts >= 0) & (starts + length <= hashes.words)]
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    runs = hashes.runs(starts, length).view(np.int64)
    order = np.argsort(runs, kind="stable")
    starts, runs = starts[order], runs[order]
    first = np.r_[True, runs[1:] != runs[:-1]]
    far = 1 << _STEP_BITS
    gaps = np.where(first, far, np.diff(starts, prepend=0))
    step = np.minimum.reduceat(gaps, np.flatnonzero(first))[np.cumsum(first) - 1]
    heads = first | (gaps != step) | (step >= far)
    heads[::1 << _COUNT_BITS] = True
    at = np.flatnonzero(heads)
    follow = np.diff(np.r_[at, len(starts)]) - 1
    packed = ((starts[at] << _STEP_BITS | np.minimum(step[at], far - 1)) << _COUNT_BITS) | follow
    return runs[at], np.where(first[at], packed, packed | np.iinfo(np.int64).min)


def _join(rows: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Passages from shared runs in order of document and start: runs are joined
    as long as the same other document goes on with the same words."""
    names = ["doc_id", "start_word", "end_word", "other_id"]
    doc = start = end = other = at = None
    for batch in rows:
        found = []
        for d, s, o, places in zip(*(batch[c].tolist() for c in ("doc_id", "start", "other_id", "other_places")), strict=True):
            first, step = places >> _STEP_BITS + _COUNT_BITS, places >> _COUNT_BITS & (1 << _STEP_BITS) - 1
            last = first + step * (places & (1 << _COUNT_BITS) - 1)
            if d == doc and o == other and s + length == end + 1 and first <= at + 1 <= last and (at + 1 - first) % step == 0:
                end, at = end + 1, at + 1
                continue
            if doc is not None:
                found.append((doc, start, end, other))
            doc, start, end, other, at = d, s, s + length, o, first
        yield pd.DataFrame(found, columns=names)
    if doc is not None:
        yield pd.DataFrame([(doc, start, end, other)], columns=names)


def shared_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of ``text`` that occur in documents with another ``doc_id``.

    Returns a row per passage: ``doc_id``, ``start_word`` and ``end_word``
    (exclusive) and ``other_id``, a document that holds all of it. Where parts of
    a passage are shared with different documents, each part has its row, and the
    rows overlap. Words are compared exactly, the white space between them is not. Every shared passage
    of more than ``passage_words`` words (at least 38) is found, from its first
    word to its last, and no shorter one. Null and short texts share nothing;
    rows without a ``doc_id`` are left out.
    """
    length = passage_words + 1
    if length < WINDOW + GRAM - 1:
        raise ValueError(f"passage_words must be at least {WINDOW + GRAM - 2}")
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.iloc[begin:begin + 500]
                found = [np.unique(_minimisers(_Hashes(t), length)[1]) for t in part["text"]]
                yield pd.DataFrame({"doc_id": np.repeat(part["doc_id"].to_numpy(), [len(f) for f in found]),
                                    "place": np.concatenate(found)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 100):
                part = batch.iloc[begin:begin + 100]
                found = [_runs(t, s, length) for t, s in zip(part["text"], part["shared"], strict=True)]
                runs, places = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pd.DataFrame({"doc_id": np.repeat(part["doc_id"].to_numpy(), [len(f[0]) for f in found]),
                                    "run": runs, "places": places})

    chosen = materialize(texts.mapInPandas(choose, "doc_id long, place long"))
    common = chosen.groupBy("place").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("place")
    around = chosen.join(common, "place").groupBy("doc_id").agg(F.collect_set("place").alias("shared"))
    # dealt once, for the groups and for the join with them
    runs = (texts.join(around, "doc_id").mapInPandas(compare, "doc_id long, run long, places long")
            .repartition("run"))
    # each document is matched with the one of the least id, and that one with the one of the greatest
    holder = F.when(F.col("places") >= 0, F.col("doc_id"))
    ends = runs.groupBy("run").agg(
        F.min(holder).alias("low"), F.min_by("places", holder).alias("low_places"),
        F.max(holder).alias("high"), F.max_by("places", holder).alias("high_places")).where("low < high")
    lowest = F.col("doc_id") == F.col("low")
    start = F.shiftright("places", _STEP_BITS + _COUNT_BITS).bitwiseAND(F.lit((1 << 30) - 1))
    step = F.shiftright("places", _COUNT_BITS).bitwiseAND(F.lit((1 << _STEP_BITS) - 1))
    follow = F.col("places").bitwiseAND(F.lit((1 << _COUNT_BITS) - 1))
    matched = runs.join(ends, "run").select(
        "doc_id", F.explode(F.sequence(start, start + step * follow, step)).alias("start"),
        F.when(lowest, F.col("high")).otherwise(F.col("low")).alias("other_id"),
        F.when(lowest, F.col("high_places")).otherwise(F.col("low_places")).alias("other_places"))
    return (matched.repartition("doc_id").sortWithinPartitions("doc_id", "start")
            .mapInPandas(lambda rows: _join(rows, length), "doc_id long, start_word int, end_word int, other_id long"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every long passage that stored documents share."""
    return shared_passages(spark.read.parquet(table_path(folder, "documents")))
