"""Plan shape: no Python in the document jobs, one scan of each source,
filters pushed into the Parquet scans, and only the needed columns read."""

import re

import pytest

from docfill import jobs


def plan_text(spark, df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def scans_of(text: str, table: str) -> list[str]:
    return [block for block in text.split("\n\n") if "Scan parquet" in block and f"/{table}.parquet" in block]


@pytest.mark.parametrize("name", ["wallet_directory", "topup_invoices", "payment_invoices",
                                  "invoice_documents", "invoice_backfill"])
def test_document_jobs_run_without_python(spark, data_dir, capsys, name):
    text = plan_text(spark, getattr(jobs, name)(spark, f"{data_dir}/sf0.001"), capsys)
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas", text)


def test_topup_feed_scans_the_ledger_once_with_pushed_filters(spark, data_dir, capsys):
    text = plan_text(spark, jobs.topup_invoices(spark, f"{data_dir}/sf0.001"), capsys)
    ledger_scans = scans_of(text, "wallet_account_record")
    assert len(ledger_scans) == 1
    scan = ledger_scans[0]
    assert "IsNotNull(pay_no)" in scan and "Not(EqualTo(pay_no,))" in scan
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "remark" not in read and "create_time" not in read
    assert "Arguments: hashpartitioning(pay_no" in text


def test_payment_feed_pushes_its_codes_into_the_scan(spark, data_dir, capsys):
    text = plan_text(spark, jobs.payment_invoices(spark, f"{data_dir}/sf0.001"), capsys)
    (scan,) = scans_of(text, "pay_record")
    assert "EqualTo(pay_biz,4)" in scan and "EqualTo(status,2)" in scan
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "subject" not in read and "channel" not in read


def test_hot_key_split_adds_a_salted_join(spark, data_dir, capsys):
    spark.conf.set("spark.docfill.hotKeyRows", "5")
    try:
        text = plan_text(spark, jobs.topup_invoices(spark, f"{data_dir}/sf0.001"), capsys)
    finally:
        spark.conf.unset("spark.docfill.hotKeyRows")
    assert "_salt" in text
    assert "TakeOrderedAndProject" not in text  # no limit on the number of such keys


def test_refund_codes_reach_the_ledger_scan(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.001"
    (scan,) = scans_of(plan_text(spark, jobs.ledger_refund_counts(spark, folder), capsys), "wallet_account_record")
    assert "EqualTo(operate_type,4)" in scan
    scans = scans_of(plan_text(spark, jobs.unrefunded_ledger_rows(spark, folder), capsys), "wallet_account_record")
    assert sorted("EqualTo(operate_type,4)" in s for s in scans) == [False, True]


def test_skewed_owner_join_is_split_at_run_time(spark):
    """A wallet with half of the ledger is split by adaptive execution."""
    from docfill.operators import lookup_join
    facts = spark.range(0, 40_000, 1, 8).selectExpr("id", "if(id % 2 = 0, 'hot', concat('k', id % 997)) key", "repeat('x', 50) note")
    dim = spark.range(0, 997).selectExpr("concat('k', id) key", "id attr").union(spark.sql("select 'hot', 1L"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    saved = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = lookup_join(facts, dim, "key")
        assert len(joined.collect()) == 40_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


BATCH_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == "docfill.jobs"
              and not n.endswith("_stream") and n not in ("invoice_backfill_strict",)]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_job_plans_a_cross_product(spark, data_dir, capsys, name):
    text = plan_text(spark, getattr(jobs, name)(spark, f"{data_dir}/sf0.001"), capsys)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
