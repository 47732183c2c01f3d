"""Snapshots and the end-to-end backfill runners."""

from pathlib import Path

import pytest
from pyspark.sql import types as T
from docfill.sources.tables import SchemaMismatch, read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_schema_is_checked_before_reading(spark, tmp_path):
    bad = tmp_path / "src"
    spark.createDataFrame([(1, 2)], "id BIGINT, wallet_no BIGINT").write.parquet(str(bad / "user_account.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(bad), "user_account")
