"""Near-duplicate embeddings: every pair above a cosine, by cover trees.

Unit vectors with a high cosine lie close together. They are dealt out to the
nearest of some centres, the top of the tree; below, each cell is cut into
nested nodes whose radii halve from level to level (:func:`_tree`). Two trees
are then walked together, and a pair of nodes is left as soon as their centres
are further apart than their covering radii and the threshold allow. What
remains is compared in double precision, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfill.llm.components import Forest, connected_components
from docfill.session import materialize
from docfill.sources.tables import table_path

COSINE = 0.95
CELL_ROWS = 4096    # vectors to expect in a cell; larger cells are cut into blocks of this many
CENTRES = 1024      # at most, so that they fit into every task
LEVELS = 3          # of nodes below a cell
_SLACK = 1e-9       # for rounding in distances, never in the cosine itself


def _unit(arrays: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(a, dtype=np.float64) for a in arrays])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _tree(rows: np.ndarray, reach: float) -> np.ndarray:
    """For each row and level the row at the centre of its node. Nodes of a
    level lie within those of the level above and have half their radius."""
    nodes = np.zeros((LEVELS + 1, len(rows)), dtype=np.int64)
    for level in range(1, LEVELS + 1):
        radius = 4 * reach / 2 ** level
        for parent in np.unique(nodes[level - 1]):
            left = np.flatnonzero(nodes[level - 1] == parent) if level > 1 else np.arange(len(rows))
            while len(left):
                near = rows[left] @ rows[left[0]] >= 1 - radius ** 2 / 2
                near[0] = True
                nodes[level, left[near]] = left[0]
                left = left[~near]
    return nodes[1:]


class _Walk:
    """Compares two sets of rows of one group by walking their trees together."""

    def __init__(self, rows: np.ndarray, nodes: np.ndarray, copies: np.ndarray, cosine: float):
        self.rows, self.nodes, self.copies, self.cosine = rows, nodes, copies, cosine
        self.reach = math.sqrt(2 - 2 * cosine) + _SLACK
        self.links = np.zeros(len(rows), dtype=np.int64)
        self.forest = Forest(len(rows))

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link all rows ``a`` with all rows ``b`` that are similar enough."""
        for start in range(0, len(a), 1024):
            part = a[start:start + 1024]
            i, j = np.nonzero(self.rows[part] @ self.rows[b].T >= self.cosine)
            i, j = part[i], b[j]
            apart = i != j
            np.add.at(self.links, i[apart], self.copies[j[apart]])
            self.forest.link(i[apart], j[apart])

    def visit(self, a: np.ndarray, b: np.ndarray, level: int = 0) -> None:
        if level == len(self.nodes) or len(a) * len(b) <= 256:
            self.compare(a, b)
            return
        (centres_a, of_a, radii_a), (centres_b, of_b, radii_b) = self._cover(a, level), self._cover(b, level)
        near = (_distances(self.rows[centres_a], self.rows[centres_b])
                <= radii_a[:, None] + radii_b + self.reach)
        order_b = np.argsort(of_b, kind="stable")
        bounds_b = np.searchsorted(of_b[order_b], np.arange(len(centres_b) + 1))
        order_a = np.argsort(of_a, kind="stable")
        bounds_a = np.searchsorted(of_a[order_a], np.arange(len(centres_a) + 1))
        for k in np.flatnonzero(near.any(axis=1)):
            own = a[order_a[bounds_a[k]:bounds_a[k + 1]]]
            others = np.concatenate([b[order_b[bounds_b[n]:bounds_b[n + 1]]] for n in np.flatnonzero(near[k])])
            if len(own) > 1 or len(others) > 1 or own[0] != others[0]:
                self.visit(own, others, level + 1)

    def _cover(self, rows: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        centres, of = np.unique(self.nodes[level][rows], return_inverse=True)
        away = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", self.rows[rows], self.rows[centres[of]]), 0))
        radii = np.zeros(len(centres))
        np.maximum.at(radii, of, away)
        return centres, of, radii + _SLACK


def _grow(cosine: float):
    def of(block: pd.DataFrame) -> pd.DataFrame:
        rows = _unit(block["embedding"])
        nodes = _tree(rows, math.sqrt(2 - 2 * cosine))
        ids = block["id"].to_numpy()
        return block.assign(nodes=list(ids[nodes].T))

    return of


def _join(cosine: float):
    def of(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids = group["id"].to_numpy()
        nodes = np.searchsorted(ids, np.stack(group["nodes"]).T)
        walk = _Walk(_unit(group["embedding"]), nodes, group["copies"].to_numpy(), cosine)
        place = group["place"].to_numpy()
        left, right = np.flatnonzero(place == key[0]), np.flatnonzero(place == key[1])
        walk.visit(left, right)
        if key[0] != key[1]:
            walk.visit(right, left)
        found = walk.links > 0
        return pd.DataFrame({"id": ids[found], "links": walk.links[found], "root": ids[walk.forest.labels[found]]})

    return of


def near_duplicates(vectors: DataFrame, cosine: float = COSINE, centres: int = CENTRES) -> DataFrame:
    """Count and group the links of ``vectors`` (``vec_id``, ``embedding``).

    Returns a row per vector: ``vec_id``, ``n_links`` (other vectors with at
    least this cosine, copies included), ``component_id`` (the least ``vec_id``
    reached by links) and ``kept`` (whether that is its own). Vectors that are
    null, empty, zero or hold null or non-finite components link with nothing;
    vectors of different lengths do not link. Repeated rows count as vectors.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding")
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    points = materialize(vectors.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        # rows that repeat an id with other components still need ids of their own here
        .withColumn("first_id", F.col("id")).withColumn("id", F.monotonically_increasing_id()))
    parts = []
    for size, count in sorted((r.size, r["count"]) for r in points.groupBy(F.size("embedding").alias("size")).count().collect()):
        parts.append(_links(spark, points.where(F.size("embedding") == size), count, cosine, centres))
    links = parts[0] if parts else spark.createDataFrame([], "id long, links long, root long")
    for part in parts[1:]:
        links = links.union(part)
    links = materialize(links)
    roots = connected_components(links.select(F.col("id").alias("u"), F.col("root").alias("v")))
    counted = (points.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(roots.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("root", F.coalesce("root", "id")))
    named = counted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = materialize(counted.join(named, "root").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    component = F.when(usable, F.col("component_id")).otherwise(F.col("vec_id"))
    return vectors.join(known, "embedding", "left").select(
        "vec_id", F.coalesce(F.when(usable, F.col("n_links")), F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _links(spark: SparkSession, points: DataFrame, count: int, cosine: float, centres: int) -> DataFrame:
    chosen = points.orderBy(F.xxhash64("id")).limit(min(centres, math.ceil(count / CELL_ROWS))).toPandas()
    middle = spark.sparkContext.broadcast(_unit(chosen["embedding"]))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = _unit(batch["embedding"]) @ middle.value.T
                cell = near.argmax(axis=1)
                away = np.sqrt(np.maximum(2 - 2 * near[np.arange(len(cell)), cell], 0))
                yield batch[["id", "copies", "embedding"]].assign(cell=cell, away=away)

    placed = points.mapInPandas(place, "id long, copies long, embedding array<double>, cell int, away double")
    cells = {r.cell: (r.away, math.ceil(r.n / CELL_ROWS)) for r in placed.groupBy("cell").agg(
        F.max("away").alias("away"), F.count(F.lit(1)).alias("n")).collect()}
    apart = _distances(middle.value, middle.value)
    reach = math.sqrt(2 - 2 * cosine) + _SLACK
    first = dict(zip(cells, np.cumsum([0, *(blocks for _, blocks in cells.values())]).tolist(), strict=False))
    sizes = spark.createDataFrame([(c, first[c], n) for c, (_, n) in cells.items()], "cell int, first int, blocks int")
    # pairs of cells, whose number is bounded; the blocks in them are only listed in tasks
    partners = spark.createDataFrame(
        [(a, [(first[b], first[b] + blocks - 1) for b, (away, blocks) in cells.items()
              if apart[a, b] <= cells[a][0] + away + reach]) for a in cells], "cell int, near array<struct<first:int,last:int>>")
    trees = (placed.join(F.broadcast(sizes), "cell")
             .withColumn("place", F.col("first") + F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .select("id", "copies", "embedding", "cell", "place").groupBy("place")
             .applyInPandas(_grow(cosine), "id long, copies long, embedding array<double>, cell int, place int, nodes array<long>"))
    return (materialize(trees).join(F.broadcast(partners), "cell")
            .withColumn("other", F.explode(F.flatten(F.transform("near", lambda n: F.sequence(n["first"], n["last"])))))
            .select("id", "copies", "embedding", "nodes", "place", F.least("place", "other").alias("left"),
                    F.greatest("place", "other").alias("right"))
            .groupBy("left", "right").applyInPandas(_join(cosine), "id long, links long, root long"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every stored embedding, whatever its label."""
    return near_duplicates(spark.read.parquet(table_path(folder, "embeddings")))
