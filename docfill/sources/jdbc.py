"""Reading relational tables and query results over JDBC.

:func:`ranged_scan` extracts a table, or the result of a query, in parallel
ranges of a key that hold about equally many rows. The database itself names the
first key of every range, in its own order and in one sorted pass, so ranges
follow the data: a gap in the key costs none and a crowded stretch is split. The
key may be text; whatever rules the database compares it by, each row lies in
exactly one range.

:func:`partitioned_scan` reads a whole table by an integer key, in ranges of
equal width by default, which needs only the key's bounds.

Rows come back with their stored values: text byte for byte and times as
zone-less wall-clock values (``preferTimestampNTZ``).
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FETCH_SIZE = 10000


def _reader(spark: SparkSession, url: str, options: Mapping[str, str] | None):
    reader = (spark.read.format("jdbc").option("url", url)
              .option("fetchsize", str(DEFAULT_FETCH_SIZE))
              .option("preferTimestampNTZ", "true"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader


def jdbc_scan(spark: SparkSession, url: str, table: str | None = None,
              query: str | None = None, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a table, or the result of a query, in one task.

    Filters written in ``query`` run in the database; filters applied to the
    returned DataFrame are also pushed into the generated SQL when possible.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = _reader(spark, url, options)
    reader = reader.option("dbtable", table) if table is not None else reader.option("query", query)
    return reader.load()


class KeyBounds(NamedTuple):
    lower: int | None
    upper: int | None
    rows: int


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               options: Mapping[str, str] | None = None) -> KeyBounds:
    """Minimum and maximum of an integer key and the table's row count, in
    one query. ``key`` and ``table`` are used as written, so quote them as
    the database needs."""
    row = jdbc_scan(spark, url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT(*) AS n FROM {table}",
                    options=options).first()
    return KeyBounds(row[0], row[1], int(row[2]))


def _literal(value: object, url: str) -> str:
    """``value`` as the database of ``url`` writes it in SQL."""
    if isinstance(value, (int, Decimal)):
        return str(value)
    if isinstance(value, str):
        if url.startswith(("jdbc:mysql", "jdbc:mariadb")):
            value = value.replace("\\", "\\\\")
        return "'" + value.replace("'", "''") + "'"
    raise TypeError(f"cannot cut ranges of a {type(value).__name__} key")


def cut_points(spark: SparkSession, url: str, source: str, key: str, rows_per_range: int,
               options: Mapping[str, str] | None = None) -> list:
    """The first key of every range of ``rows_per_range`` rows of ``source``, in
    the database's order; NULL keys are left out.

    Ranges of a unique key hold exactly that many rows, but for the last. Rows
    that share a key stay together. One key per range reaches the driver.
    """
    keys = f"SELECT {key} AS k FROM {source} WHERE {key} IS NOT NULL"
    if url.startswith("jdbc:derby"):  # numbers rows as they come, and knows no order there
        numbered = f"SELECT k, ROW_NUMBER() OVER () AS n FROM ({keys} ORDER BY {key}) a"
    else:
        numbered = f"SELECT k, ROW_NUMBER() OVER (ORDER BY k) AS n FROM ({keys}) a"
    query = f"SELECT k, n FROM ({numbered}) b WHERE MOD(n - 1, {rows_per_range}) = 0"
    firsts = sorted(jdbc_scan(spark, url, query=query, options=options).collect(), key=lambda r: r[1])
    return [r[0] for i, r in enumerate(firsts) if i == 0 or r[0] != firsts[i - 1][0]]


def ranged_scan(spark: SparkSession, url: str, key: str, table: str | None = None, query: str | None = None,
                rows_per_range: int = 10000, options: Mapping[str, str] | None = None,
                quoted_key: str | None = None, quoted_table: str | None = None,
                range_column: str | None = None) -> DataFrame:
    """Read a table, or the result of ``query``, in parallel ranges of ``key``
    with about ``rows_per_range`` rows each (see :func:`cut_points`).

    ``range_column`` adds the number of the range each row was read in: 0, 1, 2,
    ... ascending with the key; rows with a NULL key come last, in a range of
    their own. Every range runs the query with a condition on the key. If that
    is a grouping key, the database can read only the range's groups.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    key = quoted_key or key
    source = table if query is None else f"({query}) q"
    cuts = cut_points(spark, url, quoted_table or source, key, rows_per_range, options)
    edges = [_literal(c, url) for c in cuts[1:]]
    ranges = [" AND ".join(([f"{key} >= {low}"] if low else []) + ([f"{key} < {high}"] if high else []))
              or f"{key} IS NOT NULL" for low, high in zip([None, *edges], [*edges, None], strict=True)]
    properties = {"fetchsize": str(DEFAULT_FETCH_SIZE), "preferTimestampNTZ": "true", **(options or {})}
    found = spark.read.jdbc(url, source, predicates=[*ranges, f"{key} IS NULL"], properties=properties)
    return found if range_column is None else found.withColumn(range_column, F.spark_partition_id())


def partitioned_scan(spark: SparkSession, url: str, table: str, key: str,
                     rows_per_partition: int = 10000,
                     options: Mapping[str, str] | None = None,
                     quoted_key: str | None = None, quoted_table: str | None = None,
                     balance: bool = False) -> DataFrame:
    """Read a whole table in parallel ranges of an integer key, about
    ``rows_per_partition`` rows each.

    The first range also takes NULL keys and keys below the bounds, the last
    keys above them. The ranges are equally wide, so that gaps in the key make
    uneven tasks; with ``balance`` they follow the data (:func:`ranged_scan`).
    """
    if balance:
        return ranged_scan(spark, url, key, table=table, rows_per_range=rows_per_partition, options=options,
                           quoted_key=quoted_key, quoted_table=quoted_table)
    bounds = key_bounds(spark, url, quoted_table or table, quoted_key or key, options)
    reader = _reader(spark, url, options).option("dbtable", table)
    if bounds.rows == 0 or bounds.lower is None:
        return reader.load()
    parts = max(1, math.ceil(bounds.rows / rows_per_partition))
    if bounds.upper == bounds.lower:
        parts = 1
    return (reader.option("partitionColumn", key)
            .option("lowerBound", str(bounds.lower))
            .option("upperBound", str(bounds.upper + 1))
            .option("numPartitions", str(parts))
            .load())


def extract_table(df: DataFrame, path: str) -> DataFrame:
    """Write an extract as Parquet at a new ``path`` and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
