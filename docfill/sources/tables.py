"""Reading source tables and collections.

The stored schema is checked first, so a renamed or unusable column stops the
job before it writes. Tables come from a folder of Parquet files, which must have
the declared columns and types, or (:func:`read_source`) from a relational
database over JDBC when the location is a ``jdbc:`` URL. Databases have types of
their own and may lack columns that no job needs; :func:`as_declared` brings the
columns they have to the declared types.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfill.schemas import AMOUNTS, TABLES, UNUSED_COLUMNS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise unless every declared column is present with the declared type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMES = (T.TimestampNTZType, T.TimestampType, T.DateType)


def _converted(name: str, stored: T.DataType, declared: T.DataType) -> Column | None:
    """The column in its declared type, or None if the stored type can't hold
    such values. Nothing is rounded: a number beyond the declared type stops the
    job, except in an amount, which becomes NULL and is rejected as unreadable."""
    column = F.col(name)
    whole = isinstance(stored, _WHOLE) or isinstance(stored, T.DecimalType) and stored.scale == 0
    if stored == declared:
        return column
    if isinstance(declared, (T.IntegerType, T.LongType)) and (whole or isinstance(stored, T.BooleanType)):
        return column.try_cast(declared) if name in AMOUNTS else column.cast(declared)
    if isinstance(declared, T.TimestampNTZType) and isinstance(stored, _TIMES):
        return column.cast(declared)
    if isinstance(declared, T.StringType):
        if isinstance(stored, _TIMES):
            return column.cast(T.TimestampNTZType()).cast(declared)
        if whole or isinstance(stored, (T.StringType, T.DecimalType)):
            return column.cast(declared)
    return None


def as_declared(df: DataFrame, name: str) -> DataFrame:
    """Source table ``name`` with the declared columns it has, in their declared
    types. Whole numbers may be stored in any integer, decimal or boolean type,
    and times and amounts as text or in a type of their own. Raises
    :class:`SchemaMismatch` if a column that the jobs use is missing, or if a
    column's type can't be converted. Other columns are left out."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    columns, problems = [], []
    for field in TABLES[name].fields:
        if field.name not in stored:
            if field.name not in UNUSED_COLUMNS.get(name, ()):
                problems.append(f"missing column {field.name}")
            continue
        column = _converted(field.name, stored[field.name], field.dataType)
        if column is None:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, not usable as {field.dataType.simpleString()}")
        else:
            columns.append(column.alias(field.name))
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*columns)


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and return its declared columns."""
    declared = schema or TABLES[name]
    df = spark.read.parquet(table_path(folder, name))
    check_schema(df.schema, declared, name)
    return df.select(*[f.name for f in declared.fields])


def read_collection(spark: SparkSession, folder: str, name: str,
                    schema: T.StructType | None = None,
                    jdbc_options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a stored collection; a missing one is an empty collection. With
    a ``jdbc:`` location the collection is read as a database table."""
    declared = schema or TABLES[name]
    if folder.startswith("jdbc:"):
        from docfill.sources.jdbc import jdbc_scan
        df = jdbc_scan(spark, folder, table=name, options=jdbc_options)
        check_schema(df.schema, declared, name)
        return df.select(*[f.name for f in declared.fields])
    try:
        return read_table(spark, folder, name, declared)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], declared)


def read_source(spark: SparkSession, location: str, name: str,
                jdbc_options: Mapping[str, str] | None = None, quote: str = "",
                rows_per_partition: int = 100_000) -> DataFrame:
    """Read table ``name`` from ``location``: a Parquet folder, or a database
    given by a ``jdbc:`` URL. A database table is extracted in parallel
    ranges of its ``id`` key that hold about equally many rows (each stored row
    exactly once) and converted by :func:`as_declared`; ``quote`` wraps the key's
    name where the database needs it (for example ``"`` for case-sensitive names)."""
    if not location.startswith("jdbc:"):
        return read_table(spark, location, name)
    from docfill.sources.jdbc import ranged_scan
    return as_declared(ranged_scan(spark, location, "id", table=name, rows_per_range=rows_per_partition,
                                   options=jdbc_options, quoted_key=f"{quote}id{quote}"), name)
