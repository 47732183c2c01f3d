"""Row-level operators: projection, filters, key guards, constant fields and
reject splitting. Each is a plain DataFrame transformation that Catalyst can
push into the scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_fields(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select and rename columns: ``{output_name: source column or name}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(dst)
                       for dst, src in mapping.items()])


def filter_equals(df: DataFrame, conditions: Mapping[str, Any]) -> DataFrame:
    """Keep rows where every column equals its value; a NULL fails the test."""
    if not conditions:
        return df
    pred = None
    for name, value in conditions.items():
        term = F.col(name) == F.lit(value)
        pred = term if pred is None else pred & term
    return df.where(pred)


def require_key(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose key is NULL or ''. No trimming: ' ' stays."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != ""))


def _typed_literal(value: Any) -> Column:
    if isinstance(value, tuple) and len(value) == 2 and isinstance(value[1], T.DataType):
        return F.lit(value[0]).cast(value[1])
    if value is None:
        return F.lit(None).cast("string")
    return F.lit(value)


def with_constants(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Stamp constant fields on every row.

    A value may be a ``(value, DataType)`` pair to fix its type; a bare None
    becomes a NULL string.
    """
    return df.withColumns({k: _typed_literal(v) for k, v in values.items()})


def reject_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """The first failing check's reason, or NULL when all checks pass.

    ``checks`` are ``(reason, ok)`` pairs tested in order; an ``ok`` that is
    NULL counts as a failure.
    """
    expr = None
    for reason, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def split_rejects(df: DataFrame, checks: Sequence[tuple[str, Column]],
                  reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(valid, rejects)``; rejects carry a reason column.

    Every row lands in exactly one of the two outputs.
    """
    tagged = df.withColumn(reason_col, reject_reason(checks))
    valid = tagged.where(F.col(reason_col).isNull()).drop(reason_col)
    rejects = tagged.where(F.col(reason_col).isNotNull())
    return valid, rejects
