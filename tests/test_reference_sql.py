"""Each job against its reference SQL in DuckDB, on the smallest tables and on
the copy with NULLs, repeated rows and repeated keys."""

import pytest

from docfill import jobs
from docfill.plans import reference_sql
from tests.compare import diff, duck

CASES = sorted(name[:-4].lower() for name in dir(reference_sql) if name.endswith("_SQL"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    sql = getattr(reference_sql, name.upper() + "_SQL")
    problem = diff(getattr(jobs, name)(spark, folder), duck(folder), sql)
    assert problem is None, problem


def test_hot_key_split_gives_the_same_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    con = duck(folder)
    spark.conf.set("spark.docfill.hotKeyRows", "3")
    try:
        for name in ("topup_invoices", "ledger_with_owner", "invoice_backfill", "unrefunded_ledger_rows",
                     "invoice_unknown_users",
                     "orphan_topups", "topup_owner_fanout", "topup_join_count"):
            sql = getattr(reference_sql, name.upper() + "_SQL")
            assert diff(getattr(jobs, name)(spark, folder), con, sql) is None, name
    finally:
        spark.conf.unset("spark.docfill.hotKeyRows")
