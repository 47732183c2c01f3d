"""Row positions, pages and batches computed without a single-task sort.

A global row number (``row_number() OVER (ORDER BY ...)``) moves every row
through one task. Here rows are range-partitioned and sorted within their
partitions; each partition counts its rows, a prefix sum over the per-
partition counts (one row per partition) gives each partition's offset, and a
row's position is its offset plus its index within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfill.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _stage(df: DataFrame, order: Sequence[str] | None, partitions: int | None) -> DataFrame:
    staged = df
    if order:
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        staged = staged.repartitionByRange(n, *order).sortWithinPartitions(*order)
    staged = staged.withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    })
    staged = materialize(staged)
    return staged.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)).drop("_mid")


def _offsets(staged: DataFrame, weight: Column) -> DataFrame:
    """Per partition, the sum of ``weight`` over all earlier partitions."""
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "_pid", F.coalesce(F.sum(weight).over(earlier), F.lit(0)).cast("long").alias("_offset"))


def with_global_position(df: DataFrame, order: Sequence[str] | None = None,
                         name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based position; in ``order`` when given (which should be
    unique, or ties are numbered arbitrarily)."""
    staged = _stage(df, order, partitions)
    offsets = _offsets(staged, F.col("_n"))
    return (staged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def with_pages(df: DataFrame, order: Sequence[str], size: int,
               name: str = "page", partitions: int | None = None) -> DataFrame:
    """Number pages of ``size`` rows in ``order``: position // size."""
    positioned = with_global_position(df, order, "_position", partitions)
    return positioned.withColumn(
        name, F.floor(F.col("_position") / F.lit(size)).cast("int")).drop("_position")


def with_batches(df: DataFrame, size: int, name: str = "batch") -> DataFrame:
    """Group rows into numbered batches of at most ``size`` rows.

    Batches never span partitions, so a writer task sends its own batches.
    None is empty and numbers run 0, 1, 2, ... without gaps.
    """
    staged = _stage(df, None, None)
    offsets = _offsets(staged, F.ceil(F.col("_n") / F.lit(size)))
    return (staged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.floor(F.col("_local") / F.lit(size))).cast("int"))
            .drop("_pid", "_local", "_offset"))


def _key_at(df: DataFrame, key: str, position: int, low: int, high: int, buckets: int = 10_000) -> tuple[int, int]:
    """The key at a 0-based ``position`` in ascending order, and how many rows
    have a lower one. Counts rows per key range and goes on within the range that
    holds the position, so that only ``buckets`` counts at a time are collected."""
    below = 0
    while low < high:
        width = (high - low) // buckets + 1
        counts = (df.where(F.col(key).between(low, high))
                  .groupBy(F.expr(f"({key} - {low}) div {width}").alias("bucket")).count().collect())
        for bucket, n in sorted(map(tuple, counts)):
            if below + n > position:
                break
            below += n
        low, high = low + bucket * width, min(high, low + (bucket + 1) * width - 1)
    return low, below


def key_page(df: DataFrame, key: str, page: int, size: int) -> DataFrame:
    """Page number ``page`` of the rows in ascending order of an integer ``key``,
    ``size`` rows a page; negative numbers count from the last page.

    However deep the page lies, only its own rows are sorted. Rows with one key
    may stand in any order, and a page may begin or end among them. Rows without
    a key are on no page, and a page past the end is empty.
    """
    low, high, rows = df.agg(F.min(key), F.max(key), F.count(key)).first()
    page = page if page >= 0 else page + -(-rows // size)
    first, last = page * size, min((page + 1) * size, rows)
    if not 0 <= first < last:
        return df.limit(0)
    start, below = _key_at(df, key, first, low, high)
    end, _ = _key_at(df, key, last - 1, low, high)
    return df.where(F.col(key).between(start, end)).orderBy(key).offset(first - below).limit(last - first)


def page_slice(df: DataFrame, order: Sequence[str | Column], offset: int, size: int) -> DataFrame:
    """One page: ``size`` rows from ``offset`` in a required order."""
    if not order:
        raise ValueError("a page needs an order")
    return df.orderBy(*order).offset(offset).limit(size)
