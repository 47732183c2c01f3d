"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint sums up a document's word shingles in 64 bits; documents whose
fingerprints differ in few bits share most of their shingles. Only distinct
fingerprints are compared, so copies cost nothing. Two fingerprints within
``radius`` bits agree on at least one of ``radius + 1`` bands of bits
(pigeonhole), so those that share a band's leading bits are compared, and no
others. The comparison itself is bit-sliced: see :func:`close_pairs`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfill.llm.components import Forest, connected_components
from docfill.session import materialize
from docfill.sources.tables import table_path

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
GROUP_ROWS = 1000   # fingerprints to expect in a group that shares leading bits
BLOCK_ROWS = 8192   # a larger group is compared in blocks of this many, each pair of blocks in a task of its own
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes.

    Only A-Z are lower-cased; words are split at ASCII white space. A text of
    fewer words is one shingle; one without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 14):
        octets = hashes[part:part + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text",
                     name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` as a signed long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, of(text))


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``left`` and ``right`` of fingerprints within ``radius`` bits.

    ``right`` is stored as 64 bit planes, one bit of 64 fingerprints in each
    word. A step of the loop adds one plane's differences to the distances of
    all 64 at once, in counters of a few bits each, held as words and added
    with carry-save logic. A word is left as soon as all its distances exceed
    the radius.
    """
    words = -(-len(right) // 64)
    padded = np.zeros(words * 64, dtype=np.uint64)
    padded[:len(right)] = right
    planes = np.stack([np.packbits((padded >> np.uint64(p)).astype(np.uint8) & 1, bitorder="little").view("<u8")
                       for p in range(64)])
    unused = np.packbits(np.arange(words * 64) >= len(right), bitorder="little").view("<u8")
    for start in range(0, len(left), 512):
        part = left[start:start + 512]
        row, word = (a.ravel() for a in np.indices((len(part), words)))
        counter = np.zeros((radius.bit_length(), len(row)), dtype=np.uint64)
        over = unused[word]
        for p in range(64):
            flipped = np.where((part >> np.uint64(p)) & np.uint64(1), _FULL, np.uint64(0))
            carry = planes[p][word] ^ flipped[row]
            for c in counter:
                c ^= carry
                carry &= ~c
            over |= carry
            if p % 8 == 7:
                far, equal = over.copy(), np.full(len(over), _FULL)
                for k in range(len(counter) - 1, -1, -1):
                    if radius >> k & 1:
                        equal &= counter[k]
                    else:
                        far |= equal & counter[k]
                        equal &= ~counter[k]
                open_ = far != _FULL
                row, word, over, counter, far = row[open_], word[open_], over[open_], counter[:, open_], far[open_]
                if not len(row):
                    break
        if len(row):
            cell, lane = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield start + row[cell], word[cell] * 64 + lane


def _links(radius: int):
    def of(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("fingerprint")
        values = group["fingerprint"].to_numpy()
        own = (group["block"] == group["left"]).to_numpy()
        other = (group["block"] == group["right"]).to_numpy()
        at_left, at_right = np.flatnonzero(own), np.flatnonzero(other)
        forest = Forest(len(values))
        bits = values.view(np.uint64)
        for i, j in close_pairs(bits[own], bits[other], radius):
            forest.link(at_left[i], at_right[j])
        u, v = forest.edges(values)
        return pd.DataFrame({"u": u, "v": v})

    return of


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``u``, ``v`` that connect all distinct ``fingerprint`` values
    within ``radius`` bits of each other: a spanning forest of each compared
    group, not all its pairs."""
    expected = max(1, fingerprints.count() / GROUP_ROWS)
    bands = radius + 1
    width = min(64 // bands, math.ceil(math.log2(expected)))
    band = F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.col("fingerprint").bitwiseAND(((1 << width) - 1) << (b * (64 // bands))).alias("bits"))
        for b in range(bands)]))
    grouped = fingerprints.select("fingerprint", band.alias("k")).select("fingerprint", "k.*")
    large = (grouped.groupBy("band", "bits").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > BLOCK_ROWS)
             .select("band", "bits", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (grouped.join(large, ["band", "bits"], "left")
              .withColumn("block", F.pmod(F.xxhash64("fingerprint"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")))
    return (placed.select("fingerprint", "band", "bits", "block", "left", "right")
            .groupBy("band", "bits", "left", "right").applyInPandas(_links(radius), "u long, v long"))


def _grouped(docs: DataFrame, shingle_words: int, radius: int, doc_id: str, text: str) -> DataFrame:
    """:func:`near_duplicates` with ``root``, a fingerprint that names the group."""
    marked = materialize(with_fingerprint(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words)
        .select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"))
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), radius))
    rooted = (classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = materialize(rooted.join(named, "root").select("fingerprint", "root", "component_id"))
    return marked.join(components, "fingerprint", "left").select(
        "doc_id", "text_hash", "fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in a chain.

    Returns a row for each row of ``docs``: ``doc_id``, ``text_hash`` (of the
    exact text), ``fingerprint`` (long) and ``component_id``, the least
    ``doc_id`` of its group. Null and empty texts have the fingerprint 0 and so
    form a group. Rows without a ``doc_id`` join groups but name none; a group
    of only such rows has a null ``component_id``. Repeated rows each return.
    """
    return _grouped(docs, shingle_words, radius, doc_id, text).drop("root")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Keep one row of each group of :func:`near_duplicates`: that of its least
    ``doc_id``, or a row without one if the group has no other. Texts that
    differ keep a row each even where they share an id or have none. ``docs``
    may not have columns named ``__text_hash`` or ``__copy``."""
    kept = (_grouped(docs, shingle_words, radius, "doc_id", "text")
            .groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
            .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")))
    hashed = docs.withColumn("__text_hash", F.xxhash64("text"))
    found = hashed.join(kept, hashed["doc_id"].eqNullSafe(kept["kept_id"])
                        & (hashed["__text_hash"] == kept["kept_hash"]), "left_semi")
    copies = Window.partitionBy("doc_id", "__text_hash").orderBy("doc_id")
    return (found.withColumn("__copy", F.row_number().over(copies)).where("__copy = 1")
            .drop("__copy", "__text_hash"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
