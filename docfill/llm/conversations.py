"""Conversations as a tree of their common beginnings.

A node stands for one sequence of first turns. The tree is found from its
deepest level up: at each depth the conversations that end there are merged with
the nodes left over from the level below, which lose their last turn first.
Grouping them by what remains finds the nodes of that depth and sums up their
subtrees at once. Texts are replaced by digests before anything is shuffled, and
equal conversations are merged before the first level. The deepest levels, which
only few conversations reach, are peeled in one task.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfill.operators.joins import lookup_join
from docfill.session import work_folder

DIGEST_BYTES, SIZE_BYTES = 16, 8
TURN_BYTES = DIGEST_BYTES + SIZE_BYTES  # of a path, for each turn
ID_RANGE = 100_000                      # conversation ids that one row lists at most
HOT_PARENT = 1_000_000                  # children of a node that one task looks up
DEEP_BYTES = 16_000_000                 # of the longest paths, whose levels one task peels by itself
NODE = ("path binary, key binary, parent binary, conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
NO_ENDS = hashlib.sha256().hexdigest()


def _turn_key() -> F.Column:
    """A turn in a path: a digest of role and text, and the text's size in bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    size = F.lpad(F.hex(F.octet_length(text).cast("long")), 2 * SIZE_BYTES, "0")
    return F.concat(F.substring(F.unhex(F.sha2(whole, 256)), 1, DIGEST_BYTES), F.unhex(size))


def _list_digests(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per path, with the digest of its lists in order; a path's rows
    come one after another, so a task holds one digest at a time."""
    path, conv_id, n_convs, ends = None, 0, 0, hashlib.sha256()
    for batch in rows:
        done = []
        for at, first, n, ids in zip(batch["path"], batch["conv_id"], batch["n_convs"], batch["ids"], strict=True):
            if at != path:
                if path is not None:
                    done.append((path, conv_id, n_convs, ends.hexdigest()))
                path, conv_id, n_convs, ends = at, first, 0, hashlib.sha256()
            else:
                ends.update(b",")
            ends.update(ids.encode())
            n_convs += n
        yield pd.DataFrame(done, columns=["path", "conv_id", "n_convs", "ends_sha256"])
    if path is not None:
        yield pd.DataFrame([(path, conv_id, n_convs, ends.hexdigest())],
                           columns=["path", "conv_id", "n_convs", "ends_sha256"])


def _distinct_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each distinct path to the end of a conversation, with how many there are
    (``n_convs``), the least (``conv_id``) and the digest of all their ids."""
    keys = turns.select("conv_id", "turn", _turn_key().alias("key"))
    if conversations is not None:
        keys = keys.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = keys.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.coalesce(
        F.expr("listagg(key) WITHIN GROUP (ORDER BY turn NULLS FIRST, key)"), F.lit(b"")).alias("path"))
    lists = (paths.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("part"))
             .agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
                  F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    return (lists.repartition("path").sortWithinPartitions("path", "part")
            .mapInPandas(_list_digests, "path binary, conv_id long, n_convs long, ends_sha256 string"))


def _key(path: F.Column) -> F.Column:
    return F.substring(F.unhex(F.sha2(path, 256)), 1, DIGEST_BYTES)


def _peeled_to(last: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """All levels down to depth ``last`` in one task, for the few longest
    conversations. Only nodes of depth ``last`` keep their path."""
    def key(path: bytes) -> bytes:
        return hashlib.sha256(path).digest()[:DIGEST_BYTES]

    def peel(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ended = defaultdict(list)
        for row in (r for batch in rows for r in batch.itertuples(index=False)):
            ended[len(row.path) // TURN_BYTES].append((bytes(row.path), row.conv_id, row.n_convs, 0, 0, 0, row.ends_sha256))
        level = []
        for depth in range(max(ended, default=last - 1), last - 1, -1):
            nodes = {}
            for path, conv_id, n_convs, n_children, n_leaves, saved, ends in ended.pop(depth, []) + level:
                old = nodes.get(path, (conv_id, 0, 0, 0, 0, None))
                nodes[path] = (min(old[0], conv_id), old[1] + n_convs, old[2] + n_children, old[3] + n_leaves,
                               old[4] + saved, old[5] or ends)
            level, found = [], []
            for path, (conv_id, n_convs, n_children, n_leaves, saved, ends) in nodes.items():
                saved += (n_convs - 1) * int.from_bytes(path[-SIZE_BYTES:])
                above, n_leaves = path[:-TURN_BYTES], max(n_leaves, 1)
                found.append((path if depth == last else None, key(path), key(above), conv_id, n_convs, n_children,
                              n_leaves, saved, ends, depth))
                level.append((above, conv_id, n_convs, 1, n_leaves, saved, None))
            yield pd.DataFrame(found, columns=[c.split()[0] for c in f"{NODE}, depth".split(", ")])

    return peel


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree that ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``) form, one row each:

    * ``conv_id``: the least conversation that begins with the node's turns,
      ``depth``: how many turns these are, and ``parent_conv_id``: the same as
      ``conv_id`` for the node one turn shorter, null for the root;
    * ``n_convs``: conversations that begin so, ``n_children``, and ``n_leaves``:
      nodes without children in the subtree, which includes its top;
    * ``saved_tokens``: bytes of text that need not be stored again when each
      node of the subtree is stored once;
    * ``ends_sha256``: digest of the ids, ascending and joined by commas, of the
      conversations that end here.

    Turns are ordered by ``turn``, null first; turns with one number by their
    content, and a repeated row is a turn of its own. A null role or text equals
    an empty one. Turns without a ``conv_id`` are left out. Conversations that
    only ``conversations`` (``conv_id``) lists have no turns and end at the
    root. Without any conversation there is no root. Other columns are ignored.
    A conversation's digests, not its texts, are held in one row.
    """
    spark = turns.sparkSession
    folder = work_folder(spark, "conversation-tree")
    ended = f"{folder}/ended"
    _distinct_conversations(turns, conversations).withColumn("depth", (F.octet_length("path") / TURN_BYTES).cast("int")).write.partitionBy("depth").parquet(ended)
    ended = spark.read.schema("path binary, conv_id long, n_convs long, ends_sha256 string, depth int").parquet(ended)
    none = F.lit(0).cast("long")
    sizes = ended.groupBy("depth").agg(F.sum(F.octet_length("path"))).orderBy(F.desc("depth")).collect()  # one row a depth
    if not sizes:
        return spark.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, "
                                         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    level, taken = sizes[0][0] + 1, 0
    for depth, size in sizes:
        taken += size
        if taken > DEEP_BYTES or depth == 0:
            break
        level = depth
    nodes, below = f"{folder}/nodes", None
    if level <= sizes[0][0]:
        (ended.where(F.col("depth") >= level).drop("depth").coalesce(1).mapInPandas(_peeled_to(level), f"{NODE}, depth int")
         .write.partitionBy("depth").parquet(nodes))
        below = spark.read.schema(NODE).parquet(f"{nodes}/depth={level}")
    for depth in range(level - 1, -1, -1):
        found = ended.where(F.col("depth") == depth).withColumns(
            {"n_children": none, "n_leaves": none, "saved_tokens": none}).drop("depth")
        if below is not None:
            found = found.unionByName(below.select(
                F.substring("path", 1, depth * TURN_BYTES).alias("path"), "conv_id", "n_convs",
                F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                F.lit(None).cast("string").alias("ends_sha256")))
        size = F.conv(F.hex(F.substring("path", -SIZE_BYTES, SIZE_BYTES)), 16, 10).cast("long") if depth else none
        above = _key(F.substring("path", 1, (depth - 1) * TURN_BYTES)) if depth else F.lit(None)
        found.groupBy("path").agg(
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            F.max("ends_sha256").alias("ends_sha256")).select(
            "path", _key(F.col("path")).alias("key"), above.cast("binary").alias("parent"), "conv_id", "n_convs", "n_children",
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            (F.col("saved_tokens") + (F.col("n_convs") - 1) * size).alias("saved_tokens"), "ends_sha256",
        ).write.parquet(f"{nodes}/depth={depth}")
        below = spark.read.schema(NODE).parquet(f"{nodes}/depth={depth}")
    nodes = spark.read.schema(f"{NODE}, depth long").parquet(nodes).drop("path")
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return lookup_join(nodes, parents, "parent", "left",
                       spread_by=["key"], hot_key_rows=HOT_PARENT).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
