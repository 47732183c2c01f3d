"""Laws that tie the jobs together, on the smallest tables and the odd copy."""

import pytest
from pyspark.sql import functions as F

from docfill import jobs
from docfill.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def one(df, col):
    return df.first()[col]


def test_feed_rows_add_up(spark, folder):
    summary = {r["form"]: r for r in jobs.invoice_feed_summary(spark, folder).collect()}
    top = summary["wallet_account_record"]
    assert top["documents"] == top["candidates"] - top["bad_time"] - top["bad_amount"]
    for r in summary.values():
        assert r["bad_time"] + r["bad_amount"] <= r["candidates"]
        assert r["documents"] <= r["candidates"] - r["bad_time"] - r["bad_amount"]
    rejects = jobs.invoice_rejects(spark, folder).groupBy("form").count().collect()
    for r in rejects:
        s = summary[r["form"]]
        assert r["count"] == s["bad_time"] + s["bad_amount"]


def test_combined_documents_count(spark, folder):
    clashes = jobs.invoice_id_clashes(spark, folder).count()
    total = jobs.topup_invoices(spark, folder).count() + jobs.payment_invoices(spark, folder).count()
    assert jobs.invoice_documents(spark, folder).count() == total - clashes


def test_backfill_counts(spark, folder):
    current = read_table(spark, folder, "invoice_index").count()
    inserts = jobs.invoice_change_set(spark, folder).where(F.col("action") == "insert").count()
    assert jobs.invoice_backfill(spark, folder).count() == current + inserts
    dir_current = read_table(spark, folder, "wallet_user_index").count()
    dir_inserts = jobs.wallet_directory_changes(spark, folder).where(F.col("action") == "insert").count()
    assert jobs.wallet_directory_backfill(spark, folder).count() == dir_current + dir_inserts


def test_counts_agree(spark, folder):
    assert one(jobs.topup_eligible_count(spark, folder), "count") == jobs.eligible_topups(spark, folder).count()
    users = read_table(spark, folder, "user_account")
    holders = users.where(F.col("wallet_no").isNotNull()).count()
    assert one(jobs.wallet_owner(spark, folder).agg(F.sum("users").alias("s")), "s") == holders
    assert jobs.wallet_directory(spark, folder).count() == users.where(
        F.col("wallet_no").isNotNull() & (F.col("wallet_no") != "")).count()
    assert one(jobs.user_account_count(spark, folder), "count") == users.count()


def test_unrefunded_rows_have_no_refunds(spark, folder):
    kept = jobs.unrefunded_ledger_rows(spark, folder).select("pay_no").distinct()
    refunded = jobs.ledger_refund_counts(spark, folder).select("pay_no")
    assert kept.join(refunded, kept["pay_no"].eqNullSafe(refunded["pay_no"])).count() == 0


def test_results_do_not_depend_on_partitioning(spark, folder):
    def snapshot():
        return sorted(map(tuple, jobs.invoice_backfill(spark, folder).collect()), key=repr)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert few == many
