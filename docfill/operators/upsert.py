"""Upserts into a keyed collection and classification of the changes.

A collection holds one document per key. An upsert inserts new keys, replaces
the whole document of known keys and deletes nothing, which is what writing
documents by id into a search index does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_key(target: DataFrame | None, updates: DataFrame, key: str = "doc_id") -> DataFrame:
    """The collection after writing ``updates`` (unique on ``key``) into
    ``target``. A missing target counts as empty. Applying the same updates
    twice gives the same state as applying them once."""
    if target is None:
        return updates
    kept = target.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def combine_feeds(feeds: Sequence[DataFrame], key: str = "doc_id") -> DataFrame:
    """Union feeds that share one id space; on a key clash the later feed's
    row is kept whole, as when the later run overwrites the document."""
    if not feeds:
        raise ValueError("no feeds")
    result = feeds[-1]
    for earlier in reversed(feeds[:-1]):
        result = upsert_by_key(earlier, result, key)
    return result


def overlay(layers: Sequence[DataFrame], key: str, layer: str) -> DataFrame:
    """The rows of several tables, each unique on ``key``; of rows with one
    key, that of the last table. ``layer`` tells which table (from 0) a row is
    from. Every table is evaluated once, and shuffled together with the others."""
    columns = layers[0].columns
    rows = layers[0].withColumn(layer, F.lit(0))
    for n, table in enumerate(layers[1:], 1):
        rows = rows.unionByName(table.select(*columns).withColumn(layer, F.lit(n)))
    rest = [c for c in columns if c != key]
    last = rows.groupBy(key).agg(F.max_by(F.struct(*rest), layer).alias("_row"), F.max(layer).alias(layer))
    return last.select(*[key if c == key else F.col("_row")[c].alias(c) for c in columns], layer)


def classify_changes(current: DataFrame, updates: DataFrame, key: str,
                     compare: Sequence[str], keep_old: dict[str, str] | None = None) -> DataFrame:
    """One row per update with ``action``: insert, same or update.

    'same' needs every ``compare`` column equal, NULL equal to NULL and text
    compared byte for byte. ``keep_old`` maps output names to columns of the
    current document to carry along (NULL for inserts).
    """
    keep_old = keep_old or {}
    old = current.select(
        F.col(key), F.lit(True).alias("_present"),
        *[F.col(c).alias(f"_old_{c}") for c in compare],
        *[F.col(src).alias(f"_keep_{dst}") for dst, src in keep_old.items()])
    joined = updates.join(old, key, "left")
    same = None
    for c in compare:
        term = F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        same = term if same is None else same & term
    action = (F.when(F.col("_present").isNull(), F.lit("insert"))
              .when(same if same is not None else F.lit(True), F.lit("same"))
              .otherwise(F.lit("update")))
    return joined.select(F.col(key), action.alias("action"),
                         *[F.col(f"_keep_{dst}").alias(dst) for dst in keep_old])
