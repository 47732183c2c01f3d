"""Connected components of links between rows, without gathering a component.

:class:`Forest` reduces the links found inside one task to a spanning forest;
:func:`connected_components` joins the forests of all tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfill.session import materialize


class Forest:
    """Merges linked positions 0..n-1; keeps one tree per group of links."""

    def __init__(self, n: int):
        self.labels = np.arange(n)

    def link(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Link ``rows[i]`` with ``columns[i]`` for every i."""
        order = np.argsort(rows, kind="stable")
        rows, columns = rows[order], columns[order]
        starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else []
        for row, others in zip(rows[starts], np.split(columns, starts[1:]), strict=True) if len(rows) else ():
            found = self.labels[np.append(others, row)]
            least = found.min()
            if found.max() != least:
                self.labels[np.isin(self.labels, found)] = least

    def edges(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each position that is not its tree's root, with that root."""
        child = np.flatnonzero(self.labels != np.arange(len(self.labels)))
        return ids[child], ids[self.labels[child]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``u`` long, ``v`` long) with the least
    node it reaches: ``node``, ``root``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then itself and its smaller neighbours, to the least of them.
    Both keep a node's neighbours in separate rows, so a node with very many
    links is an ordinary skewed join, and the number of rounds grows with the
    logarithm of the longest chain. Null ends and self-links are ignored.
    """
    def normal(df: DataFrame) -> DataFrame:
        return df.where("u != v").select(
            F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = materialize(normal(edges))
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("least"))
        larger = normal(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")))
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = materialize(normal(smaller.union(least.select("u", F.col("least").alias("v")))))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())
