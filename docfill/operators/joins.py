"""Equi-joins, and an explicit split of keys that hold very many rows.

Adaptive execution (enabled by :func:`docfill.session.tuned_conf`) splits a
skewed partition of a sort-merge join by itself, at every size. Where it
cannot, as in a stream's micro-batches, :func:`lookup_join` can spread a hot
key's rows over tasks explicitly. The result is exactly the plain join's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(facts: DataFrame, key: str, min_rows: int) -> DataFrame:
    """The non-NULL keys holding at least ``min_rows`` rows, each with the
    number of tasks (``_salts``) that gives a task about that many rows."""
    return (facts.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") >= min_rows)
            .select(key, F.ceil(F.col("_rows") / F.lit(min_rows)).alias("_salts")))


def lookup_join(facts: DataFrame, dim: DataFrame, on: str, how: str = "inner",
                spread_by: Sequence[str] | None = None,
                hot_key_rows: int | None = None) -> DataFrame:
    """Join ``facts`` to ``dim`` on equal ``on`` values (NULL matches nothing).

    ``how`` is one of inner, left, left_semi, left_anti. Unmatched fact rows
    drop out of an inner join and duplicate dimension keys multiply rows, as
    in any equi-join.

    With ``hot_key_rows`` and ``spread_by`` set, keys of ``facts`` holding at
    least ``hot_key_rows`` rows are split into parts of about that many by a hash
    of the ``spread_by`` columns (rows equal in those columns stay together). Rows
    with a NULL key are spread by that hash, too.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if hot_key_rows is None or not spread_by:
        return facts.join(dim, on, how)
    # At most one key for every hot_key_rows rows. Sent to every task, as a shuffle
    # by key would bring a hot key's rows together before they are split.
    hot = F.broadcast(hot_keys(facts, on, hot_key_rows))
    salts = F.coalesce("_salts", F.lit(1).cast("long"))
    spread = F.xxhash64(*spread_by)
    salted_facts = (facts.join(hot, on, "left")
                    .withColumn("_salt", F.when(F.col(on).isNull(), spread).otherwise(F.pmod(spread, salts)))
                    .drop("_salts"))
    salted_dim = (dim.join(hot, on, "left")
                  .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts - 1))).drop("_salts"))
    return salted_facts.join(salted_dim, [on, "_salt"], how).drop("_salt")
