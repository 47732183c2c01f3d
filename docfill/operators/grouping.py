"""Grouped operators: counts, a representative row per key, and removal of
whole groups.

All of them aggregate with a partial (map-side) step before the shuffle, so a
key holding a large share of the rows costs one row per map task on the wire,
not all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfill.operators.joins import lookup_join


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def conditional_count(df: DataFrame, key: str, predicate: Column,
                      name: str = "matches", having: Column | None = None) -> DataFrame:
    """Per key, the number of rows where ``predicate`` is true.

    A NULL predicate counts as false and a NULL key forms one group.
    ``having`` filters the groups on the count column.
    """
    out = df.groupBy(key).agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))
    return out.where(having) if having is not None else out


def _pick_per_key(df: DataFrame, key: str, order: str, columns: Sequence[str] | None,
                  pick) -> DataFrame:
    cols = list(columns) if columns is not None else df.columns
    if key not in cols:
        cols = [key] + cols
    row = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(key).agg(pick(row, F.col(order)).alias("_row")).select(
        *[F.col("_row")[c].alias(c) for c in cols])


def first_per_key(df: DataFrame, key: str, order: str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The whole row with the lowest ``order`` value of each key.

    ``order`` must be unique within a key, or tied rows must be identical.
    A NULL key forms one group. ``columns`` limits the row to what later steps
    read, which keeps the shuffled aggregation buffers small.
    """
    return _pick_per_key(df, key, order, columns, F.min_by)


def latest_per_key(df: DataFrame, key: str, order: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The whole row with the highest ``order`` value of each key."""
    return _pick_per_key(df, key, order, columns, F.max_by)


def null_safe_key(key: str) -> Column:
    """A never-NULL stand-in for ``key`` under which NULL is one value: equal
    stand-ins mean equal keys or both NULL, and joins on it stay equi-joins."""
    return F.struct(F.col(key).isNull().alias("is_null"),
                    F.coalesce(F.col(key).cast("string"), F.lit("")).alias("value"))


def exclude_groups(df: DataFrame, key: str, predicate: Column, source: DataFrame | None = None,
                   spread_by: Sequence[str] | None = None,
                   hot_key_rows: int | None = None) -> DataFrame:
    """Remove every row of a key if any of its rows matches ``predicate``.

    NULL keys form one group; a NULL predicate does not match. Written as a
    left anti join against the matching keys, which carries one row per key.
    ``source`` is where matching rows are looked for, ``df`` itself by default;
    a stored table there lets the predicate reach its files.
    With ``spread_by`` and ``hot_key_rows``, a key holding many rows (the NULL
    group, say) is checked by several tasks (see ``lookup_join``).
    """
    matching = ((df if source is None else source).where(predicate)
                .select(null_safe_key(key).alias("_k")).distinct())
    keyed = df.withColumn("_k", null_safe_key(key))
    return lookup_join(keyed, matching, "_k", "left_anti",
                       spread_by=spread_by, hot_key_rows=hot_key_rows).drop("_k")
