"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves
of the tree whose root stands for the whole dataset. Every node is labelled with
the interval of leaf ranks it covers. Level by level from the top, nodes are
joined to the parent whose interval contains theirs; only nodes of one bucket of
ranks can meet. What the parent's interval covers besides a node's own are the
node's siblings, which its proof consists of.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfill.session import materialize

FANOUT = 3
SMALL_LEVEL = 10_000   # nodes that one task holds, and that are sent to all others
NO_STEPS = "CAST(array() AS array<struct<before: binary, after: binary>>)"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256, in hex, of a row's values: each ``-`` if null, otherwise its size
    in bytes, a colon and the value as text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _together(nodes: Column) -> Column:
    """The digests of an array of nodes in a row."""
    return F.aggregate(nodes, F.lit(b""), lambda all_, node: F.concat(all_, node["digest"]))


def _numbered(rows: DataFrame) -> DataFrame:
    """Add the number of ``leaves`` of each row's ``tree`` and the interval ``lo``
    to ``hi``, the row's rank by ``place`` and digest. Rows are numbered where
    they lie after a range partitioning, so a large tree is spread over tasks."""
    order = ["tree", "place", "digest"]
    staged = materialize(materialize(rows).repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}))
    parts = staged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", F.sum("n").over(tree).alias("leaves"),
                         (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("offset"))
    rank = F.col("at") + F.col("offset")
    return (staged.join(parts, ["tree", "part"]).withColumns({"lo": rank, "hi": rank})
            .drop("part", "at", "offset", "place"))


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], int]:
    """The nodes of all trees, leaves first, and the first level of at most
    ``SMALL_LEVEL`` nodes. A tree ends with its first level of a single node.
    Nodes above the leaves hold their ``children``."""
    levels, span, first_small = [leaves], 1, None
    largest = leaves.agg(F.max("leaves")).first()[0] or 0
    while span < largest:
        below, span = levels[-1].where(F.col("leaves") > span), span * FANOUT
        child = F.struct("lo", "hi", "digest")
        nodes = below.groupBy("tree", "leaves", F.expr(f"lo div {span}").alias("bucket")).agg(
            F.sort_array(F.collect_list(child)).alias("children"))
        nodes = materialize(nodes.select(
            "tree", "leaves", "bucket", "children", F.col("children")[0]["lo"].alias("lo"),
            F.element_at("children", -1)["hi"].alias("hi"),
            F.unhex(F.sha2(_hex(_together(F.col("children"))), 256)).alias("digest")))
        if first_small is None and nodes.count() <= SMALL_LEVEL:
            nodes, first_small = nodes.coalesce(1), len(levels)
        levels.append(nodes)
    return levels, len(levels) if first_small is None else first_small


def _proved(rows: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add to ``rows`` (``tree``, ``place``, ``digest`` and others) the ``steps``
    from each to the root of all. ``above`` adds them to the roots of the trees,
    given as ``tree`` and ``digest``."""
    levels, first_small = _levels(_numbered(rows))
    tops = [nodes.where(F.col("leaves") <= FANOUT ** level) for level, nodes in enumerate(levels)]
    roots = tops[0].select("tree", "digest")
    for top in tops[1:]:
        roots = roots.unionByName(top.select("tree", "digest"))
    roots = above(roots).select("tree", "subroot", "root", "steps")
    found = None
    for level in reversed(range(len(levels))):
        nodes = levels[level].drop("bucket")
        top = tops[level].drop("bucket").join(roots, "tree")
        if found is None:
            found = top
            continue
        parents = found.select("tree", F.expr(f"lo div {FANOUT ** (level + 1)}").alias("bucket"),
                               *[F.col(c).alias(f"parent_{c}") for c in ("lo", "hi", "children", "steps")],
                               "subroot", "root")
        if level + 1 >= first_small:
            parents = F.broadcast(parents)
        inside = nodes.where(F.col("leaves") > FANOUT ** level).withColumn(
            "bucket", F.expr(f"lo div {FANOUT ** (level + 1)}")).join(parents, ["tree", "bucket"]).where(
            "parent_lo <= lo AND hi <= parent_hi")
        step = F.struct(
            _together(F.filter("parent_children", lambda c: c["hi"] < F.col("lo"))).alias("before"),
            _together(F.filter("parent_children", lambda c: c["lo"] > F.col("hi"))).alias("after"))
        found = top.unionByName(inside.withColumn("steps", F.concat(F.array(step), "parent_steps")).select(top.columns))
    return found


def _whole(roots: DataFrame) -> DataFrame:
    return roots.select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.expr(NO_STEPS).alias("steps"))


def _grouped(roots: DataFrame) -> DataFrame:
    """The steps of the groups' roots, which are the leaves of one more tree."""
    rows = roots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest")
    return materialize(_proved(rows.withColumn("group", F.col("place")), _whole).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "steps"))


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """Add to each row the root of its ``group`` (``subroot``), the ``root`` of
    the dataset, and its proof (``steps``).

    ``leaf`` holds the row's digest in hex, as :func:`row_digest` gives it. The
    leaves of a group ascend by ``order``, null first, then by digest; each run
    of three becomes a node, the last run of a level may be shorter, until one
    node is left. The groups, null first, then by their text's bytes, are
    combined likewise. A step holds the digests before and after the row's own
    in its run. Repeated rows are leaves of their own. An empty table gives none.
    All columns of ``rows`` stay, but for any named like the new ones.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "steps")]
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    found = _proved(rows.select(named.alias("tree"), F.col(order).alias("place"), F.unhex(leaf).alias("digest"),
                                F.struct(*kept).alias("row")), _grouped)
    return found.select("row.*", _hex(F.col("subroot")).alias("subroot"), _hex(F.col("root")).alias("root"), "steps")


def folded(leaf: str | Column, steps: str = "steps") -> Column:
    """The dataset's root that follows from a row's digest and its proof; the
    row is as it was if this is the true root."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, leaf, lambda own, step: F.sha2(F.concat(_hex(step["before"]), own, _hex(step["after"])), 256))


def proof_digest(steps: str = "steps") -> Column:
    """SHA-256, in hex, of the digests in a proof, from the row to the root."""
    return F.sha2(_hex(F.aggregate(steps, F.lit(b""), lambda all_, s: F.concat(all_, s["before"], s["after"]))), 256)
