"""The streaming feeds equal the batch jobs whatever the arrival order, and a
restart from the checkpoint neither loses nor repeats rows."""

import pytest
from pyspark.sql import functions as F

from docfill import jobs
from docfill.schemas import PAY_RECORD, WALLET_ACCOUNT_RECORD
from docfill.sources.tables import read_table
from docfill.streaming import feeds
from docfill.streaming.changelog import stream_source


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def spill(df, path, parts, order):
    """Write ``df`` as ``parts`` files in the given order, appending."""
    df.repartitionByRange(parts, order).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    return folder, read_table(spark, folder, "wallet_account_record"), read_table(spark, folder, "pay_record")


def test_payment_stream_equals_batch(spark, tables, tmp_path):
    folder, _, payments = tables
    src = str(tmp_path / "pay")
    # newest rows first, so lower ids of a transaction arrive late
    spill(payments, src, 6, F.col("id").desc())
    state = feeds.new_state(spark, "test-payments")
    feeds.run_payment_stream(stream_source(spark, src, PAY_RECORD, max_files_per_trigger=1), state, compact_every=2)
    assert rows(feeds.payment_documents(spark, state)) == rows(jobs.payment_invoices(spark, folder))
    expected_rejects = jobs.invoice_rejects(spark, folder).where(F.col("form") == "pay_record")
    assert rows(feeds.payment_rejects(spark, state)) == rows(expected_rejects)


@pytest.mark.parametrize("compact_every", [None, 1, 2])
def test_topup_stream_equals_batch_with_late_refunds(spark, tables, tmp_path, compact_every):
    folder, ledger, _ = tables
    users = read_table(spark, folder, "user_account")
    src = str(tmp_path / "ledger")
    # first top-up rows first and refunds last, then the other rows in reverse id order
    refund = F.coalesce(F.col("operate_type") == 4, F.lit(False))
    spill(ledger.where(~refund), src, 4, F.col("id").desc())
    spill(ledger.where(refund), src, 2, F.col("id"))
    state = feeds.state_at(str(tmp_path / "state"))
    feeds.run_topup_stream(stream_source(spark, src, WALLET_ACCOUNT_RECORD, max_files_per_trigger=1),
                           users, state, compact_every=compact_every)
    bases = len(list(tmp_path.glob("state/documents_base/through-*")))
    assert bases == {None: 0, 1: 5, 2: 2}[compact_every]
    assert not list(tmp_path.glob("state/documents_batch-*"))   # what a batch staged is removed
    assert rows(feeds.topup_documents(spark, state)) == rows(jobs.topup_invoices(spark, folder))
    expected_rejects = jobs.invoice_rejects(spark, folder).where(F.col("form") == "wallet_account_record")
    assert rows(feeds.topup_rejects(spark, state)) == rows(expected_rejects)


def test_restart_resumes_from_checkpoint(spark, tables, tmp_path):
    folder, ledger, payments = tables
    users = read_table(spark, folder, "user_account")
    lsrc, psrc = str(tmp_path / "ledger"), str(tmp_path / "pay")
    first, rest = ledger.where(F.col("id") % 2 == 0), ledger.where(F.col("id") % 2 == 1)
    spill(first, lsrc, 3, F.col("id"))
    spill(payments.where(F.col("id") % 3 == 0), psrc, 2, F.col("id"))
    top, pay = feeds.new_state(spark, "test-topups"), feeds.new_state(spark, "test-payments")

    def run():
        feeds.run_topup_stream(stream_source(spark, lsrc, WALLET_ACCOUNT_RECORD), users, top)
        feeds.run_payment_stream(stream_source(spark, psrc, PAY_RECORD), pay)

    run()
    feeds.compact_topups(spark, top)
    feeds.compact_payments(spark, pay)
    spill(rest, lsrc, 3, F.col("id"))
    spill(payments.where(F.col("id") % 3 != 0), psrc, 2, F.col("id"))
    run()
    run()  # nothing new: changes nothing
    feeds.compact_topups(spark, top)
    start = read_table(spark, folder, "invoice_index")
    state = feeds.collection_state(spark, start, top, pay)
    assert rows(state) == rows(jobs.invoice_backfill(spark, folder))


def test_a_busy_wallet_is_looked_up_by_several_tasks(spark, monkeypatch):
    """Made-up payments, a third of them of one wallet and a third of none. Micro-batches
    run without adaptive execution, which would split such a wallet."""
    monkeypatch.setattr(feeds, "HOT_WALLET", 100)
    groups = spark.range(3000).selectExpr(
        "concat('P', id) pay_no", "id", "CASE id % 3 WHEN 0 THEN 'busy' WHEN 1 THEN concat('W', id) END wallet_no",
        "'5' amount", "'2021-01-01 00:00:00' booked_time", "2 pay_status", "1 operate_type", "'首次充值' operate_des",
        "false _refunded")
    owners = spark.createDataFrame([("busy", 7), ("W1", 8)], "wallet_no STRING, owner_id BIGINT")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    saved = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        decided = feeds.topup_decisions(groups, owners, "Asia/Shanghai", dict((f.name, f.dataType) for f in groups.schema))
        found = decided.select("source_id", "op", "userId", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert {r.source_id: (r.op, r.userId) for r in found} == {
        i: ("upsert", "7") if i % 3 == 0 else ("upsert", "8") if i == 1 else ("delete", None) for i in range(3000)}
    assert len(found) == 3000
    for rest in (0, 2):   # the busy wallet's payments, and those without a wallet
        assert len({r.task for r in found if r.source_id % 3 == rest}) > 3


def test_continuous_trigger(spark, tables, tmp_path):
    folder, _, payments = tables
    src = str(tmp_path / "pay")
    spill(payments.where(F.col("id") % 2 == 0), src, 2, F.col("id"))
    state = feeds.state_at(str(tmp_path / "state"))
    queries = feeds.start_payment_stream(stream_source(spark, src, PAY_RECORD), state, every="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        spill(payments.where(F.col("id") % 2 == 1), src, 2, F.col("id"))
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    assert rows(feeds.payment_documents(spark, state)) == rows(jobs.payment_invoices(spark, folder))


def test_stream_jobs_read_tables_of_several_files(spark, data_dir, tmp_path):
    """A table may be a folder of part files; streams then give the batch result."""
    from docfill import jobs
    for name in ("wallet_account_record", "pay_record", "user_account", "invoice_index"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for stream, batch in ((jobs.payment_invoices_stream, jobs.payment_invoices),
                          (jobs.topup_invoices_stream, jobs.topup_invoices),
                          (jobs.invoice_backfill_stream, jobs.invoice_backfill)):
        got, want = stream(spark, str(tmp_path)), batch(spark, str(tmp_path))
        assert want.count() > 0 and got.count() == want.count()
        assert got.select(*want.columns).exceptAll(want).count() == 0
