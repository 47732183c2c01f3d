"""Toxicity scores that see through disguised spelling.

Insults are often disguised: ``1d10t``, ``i d i o t``, ``idiooot``. Such
spellings are treated as letters sent over a noisy channel. Each stretch of
text that looks disguised becomes a lattice of what its characters may stand
for, and the likeliest path under a character language model of the whole
corpus is taken as the text meant (:meth:`Restorer.decode`). The restored text
is then scored by the pieces of words that set toxic documents apart.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfill.session import materialize
from docfill.sources.tables import table_path

SAMPLE_ROWS = 20_000   # labelled documents that a classifier is fitted on, at most
LEXICON = 50_000       # word pieces it may hold
PIECE = 5              # characters in a word piece, word ends included
MIN_DOCS = 4           # labelled toxic documents that must share a piece
SURE_WORDS = 200       # of clean text from which the share of words with a piece is believed

#: Letters that digits and signs are written for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou", "#": "aeiou", "€": "e", "£": "l"}
SIGN_COST, SKIP_COST = 1.0, 0.5    # of reading a sign as a letter, of skipping a separator
_SIGNS = re.escape("".join(STANDS_FOR))
DISGUISED = re.compile(
    rf"(?<![\w{_SIGNS}])[\w{_SIGNS}](?:(?:[^\w{_SIGNS}]+|_+)[\w{_SIGNS}]){{2,}}(?![\w{_SIGNS}])"      # spaced out
    rf"|(?<![\w{_SIGNS}])(?=[\w{_SIGNS}]*?(?:[{_SIGNS}][^\W\d_]|([^\W\d_])(?:[{_SIGNS}]|\1)))[\w{_SIGNS}]+")   # signs, repeats
_SPACED_BY_SIGN = re.compile(r"\w([^\w\s])\w(?:\1\w)+")


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its symbol (0: not a letter, 1-26: a-z with or
    without accents, above: other letters, folded) and whether it is a sign."""
    symbols, signs = np.zeros(1 << 16, dtype=np.uint8), np.zeros(1 << 16, dtype=bool)
    for code in range(1 << 16):
        letter = unicodedata.normalize("NFKD", chr(code).lower())[0]
        if "a" <= letter <= "z":
            symbols[code] = ord(letter) - 96
        elif letter.isalpha():
            symbols[code] = 27 + ord(letter) % 37
    for sign in STANDS_FOR:
        signs[ord(sign)] = True
    return symbols, signs


def _codes(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4"), 0xFFFF)


class Restorer:
    """Reads disguised words as the likeliest letters.

    ``counts`` has how often each three symbols follow each other, as one
    number of 6 bits a symbol.
    """

    def __init__(self, counts: dict[int, int]):
        n = np.zeros(1 << 18)
        n[list(counts)] = list(counts.values())
        n = n.reshape(64, 64, 64)
        pairs = (n.sum(axis=0) + 0.1) / (n.sum(axis=(0, 2))[:, None] + 6.4)
        self.logs = np.log((n + 2 * pairs[None]) / (n.sum(axis=2, keepdims=True) + 2)).astype(np.float32)
        # what a letter costs on average, so that readings of different lengths compare
        seen = n[:, :, 1:]
        self.letter_cost = -float((seen * self.logs[:, :, 1:]).sum() / max(seen.sum(), 1))
        self.decode = lru_cache(maxsize=100_000)(self._decode)

    def restore(self, text: str) -> str:
        """``text`` in lower case with disguised words restored."""
        return DISGUISED.sub(lambda m: self.decode(m[0]), text.lower())

    def _decode(self, written: str) -> str:
        """Viterbi search: the best reading for each last two symbols so far.

        Repeats may be left out for the cost of a letter, though words of three
        characters have none to spare, and signs at the end may be punctuation."""
        symbols, logs = _tables()[0], self.logs
        if _SPACED_BY_SIGN.fullmatch(written):
            written = written[::2]
        word_end = len(written.rstrip("!*#|"))
        best = {(0, 0): (0.0, "", "")}                            # score, reading, character last written
        for at, char in enumerate(written):
            code = min(ord(char), 0xFFFF)
            readings = [(char, 0.0)] if symbols[code] else [(c, SIGN_COST) for c in STANDS_FOR.get(char, "")]
            following: dict[tuple[int, int], tuple[float, str, str]] = {}
            for (a, b), (score, read, last) in best.items():
                steps = [(b, int(symbols[min(ord(c), 0xFFFF)]), score - cost, read + c) for c, cost in readings]
                steps = [(b2, c, s + float(logs[a, b2, c]), r) for b2, c, s, r in steps]
                if not readings or at >= word_end:
                    steps.append((a, b, score - SKIP_COST, read))
                elif len(written) > 3 and char == last:
                    steps.append((a, b, score - self.letter_cost - SKIP_COST, read))
                for first, second, total, reading in steps:
                    if total > following.get((first, second), (-np.inf,))[0]:
                        following[first, second] = (total, reading, char)
            best = following
        ends = [(score + float(logs[a, b, 0]), read) for (a, b), (score, read, _) in best.items()]
        return max(ends)[1] or written

    def pieces(self, text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
        """Word pieces of the restored text, as numbers, with how many different
        words hold each, and how many different words there are."""
        words = set(self.restore(text or "").split())
        symbols = _tables()[0][_codes(f" {' '.join(words)} ")].astype(np.int64)
        inner = np.ones(max(0, len(symbols) - PIECE + 1), dtype=bool)
        number = np.zeros(len(inner), dtype=np.int64)
        for k in range(PIECE):
            part = symbols[k:k + len(inner)]
            number = (number << 6) | part
            if 0 < k < PIECE - 1:
                inner &= part > 0
        return *np.unique(number[inner], return_counts=True), len(words)


@dataclass
class ToxicityModel:
    """What fitting learns; small enough to send to every task."""
    symbol_counts: dict[int, int]
    pieces: np.ndarray         # sorted
    odds: np.ndarray           # log of how much more toxic than clean documents have the piece
    toxic: np.ndarray          # share of words with it, in the toxic documents that have it
    clean: np.ndarray          # the same for clean documents
    coefficients: np.ndarray

    @cached_property
    def restorer(self) -> Restorer:
        return Restorer(self.symbol_counts)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "restorer"}

    def evidence(self, text: str | None) -> list[float]:
        """The constant 1, how much likelier the most telling piece is in a toxic
        text, and how many pieces are likelier there.

        A piece may well occur by chance in a long clean text, so what counts is
        how many of the words hold it."""
        found, n, words = self.restorer.pieces(text)
        if not len(self.pieces) or not len(found):
            return [1.0, 0.0, 0.0]
        at = np.minimum(np.searchsorted(self.pieces, found), len(self.pieces) - 1)
        known = self.pieces[at] == found
        at, n = at[known], n[known]
        likelier = (self.odds[at] + n * np.log(self.toxic[at] / self.clean[at])
                    - words * (self.toxic[at] - self.clean[at]))
        return [1.0, float(np.log1p(likelier.max(initial=0.0))), float(np.log1p((likelier > 0).sum()))]

    def score(self, texts: pd.Series) -> pd.Series:
        rows = np.array([self.evidence(t) for t in texts]).reshape(-1, 3)
        return pd.Series(1 / (1 + np.exp(-np.clip(rows @ self.coefficients, -30, 30))))


def symbol_counts(docs: DataFrame) -> dict[int, int]:
    """How often each three symbols follow each other in all texts: at most
    64 * 64 * 64 numbers, summed in the tasks first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols, total = _tables()[0], np.zeros(1 << 18, dtype=np.int64)

        def add(texts: list[str]) -> None:
            s = symbols[_codes("  ".join(["", *texts, ""]))].astype(np.int32)
            total[:] += np.bincount((s[:-2] << 12) | (s[1:-1] << 6) | s[2:], minlength=1 << 18)

        for batch in batches:
            part, size = [], 0
            for text in batch["text"]:
                part.append(text)
                size += len(text)
                if size > 1 << 20:
                    add(part)
                    part, size = [], 0
            add(part)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"three": found.astype(np.int32), "n": total[found]})

    counted = docs.select("text").where("text is not null").mapInPandas(count, "three int, n bigint")
    return {r.three: r.n for r in counted.groupBy("three").agg(F.sum("n").alias("n")).collect()}


def _logistic(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Coefficients of a lightly damped logistic regression, by Newton's method;
    without positive labels, some that score everything near 0."""
    w = np.zeros(rows.shape[1])
    if not labels.any():
        return np.append(-30.0, w[1:])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (labels - p) - 0.1 * w
        w = w + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(len(w)), slope)
    return w


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``.

    The language model takes in all texts. The classifier is fitted on at most
    ``sample_rows`` labelled documents, those with the least hashed ids: word
    pieces are weighed on three quarters, and how much they prove on the rest.
    """
    spark = docs.sparkSession
    counts = symbol_counts(docs)
    chosen = (labels.where("toxic is not null and doc_id is not null")
              .select(F.col("doc_id").alias("__id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("__id"), "toxic").limit(sample_rows))
    sample = materialize(
        docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id"))
        .select("text", "toxic", (F.pmod(F.xxhash64("__id", F.lit(1)), F.lit(4)) > 0).alias("weighs")))
    sent = spark.sparkContext.broadcast(counts)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(sent.value)
        for batch in batches:
            # a few at a time, as a document has thousands of pieces
            for (toxic, _), texts in batch.groupby(["toxic", np.arange(len(batch)) // 500])["text"]:
                found, n, words = zip(*[restorer.pieces(t) for t in texts], strict=True)
                part = pd.DataFrame({"piece": np.concatenate(found), "n": np.concatenate(n), "docs": 1,
                                     "words": np.repeat(words, [len(f) for f in found])})
                yield part.groupby("piece", as_index=False).sum().assign(toxic=toxic)

    def total(column: str, toxic: int):
        return F.sum(F.when(F.col("toxic") == toxic, F.col(column)).otherwise(0))

    columns = ("n", "docs", "words")
    counted = (sample.where("weighs").select("text", "toxic")
               .mapInPandas(weigh, "piece bigint, n bigint, docs bigint, words bigint, toxic int")
               .groupBy("piece").agg(*[total(c, 1).alias(c) for c in columns], *[total(c, 0).alias(f"clean_{c}") for c in columns]))
    totals = {r.toxic: r.n for r in sample.where("weighs").groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    rate = F.col("n") / F.col("words")
    # a few documents may share a piece by chance, so two of them do not count
    toxic_share = (F.col("docs") - 2) / F.lit(totals.get(1, 0) + 1)
    clean_share = (F.col("clean_docs") + 0.5) / F.lit(totals.get(0, 0) + 1)
    telling = (counted.where(F.col("docs") >= MIN_DOCS).select(
        "piece", F.log(toxic_share / clean_share).alias("odds"),
        rate.alias("toxic"), ((F.col("clean_n") + rate * SURE_WORDS) / (F.col("clean_words") + SURE_WORDS)).alias("clean"))
        .withColumn("weight", F.col("odds") + F.log(F.col("toxic") / F.col("clean"))).where("weight > 1 and toxic >= clean")
        .orderBy(F.desc("weight"), "piece").limit(LEXICON).toPandas().sort_values("piece"))
    model = ToxicityModel(counts, telling["piece"].to_numpy(np.int64),
                          *[telling[c].to_numpy(np.float64) for c in ("odds", "toxic", "clean")], np.zeros(3))
    shared = spark.sparkContext.broadcast(model)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([shared.value.evidence(t) for t in batch["text"]]).reshape(-1, 3)
            yield pd.DataFrame(rows, columns=["a", "b", "c"]).assign(toxic=batch["toxic"].to_numpy())

    judged = sample.where("not weighs").select("text", "toxic").mapInPandas(
        judge, "a double, b double, c double, toxic int").toPandas()
    return replace(model, coefficients=_logistic(judged[["a", "b", "c"]].to_numpy(), judged["toxic"].to_numpy()))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 for each text; null texts score as empty ones."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield sent.value.score(texts)

    return docs.withColumn(name, score(docs[text]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored document; a fifth of the labels, by a checksum of the
    id, is held out from fitting to measure the scores on."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, labels.where(~held_out))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
