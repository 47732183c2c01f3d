"""The document jobs on the hand-sized fixture, with results worked out by hand."""

import json

import pytest
from docfill.plans import directory, invoices, ledger as ledger_plans, payments as payment_plans
from docfill.plans import topups as topup_plans
from tests import fixtures as fx


@pytest.fixture(scope="module")
def tables(spark):
    return fx.ledger(spark), fx.users(spark), fx.payments(spark)


def docs(df):
    return sorted((r["doc_id"], r["userId"], r["costCount"], r["payTime"], r["form"])
                  for r in df.collect())


def test_wallet_directory(tables):
    _, users, _ = tables
    got = sorted(tuple(r) for r in directory.wallet_directory(users).collect())
    assert got == [("1", "1", "W1"), ("2", "2", "W2"), ("3", "3", "W2")]


def test_eligible_topups(tables):
    ledger, _, _ = tables
    ids = sorted(r["id"] for r in ledger_plans.eligible_topups(ledger).collect())
    assert ids == [1, 4, 6, 10, 11, 12, 13, 14, 15, 17, 19]


@pytest.mark.parametrize("hot", [None, 1])
def test_topup_invoices(tables, hot):
    ledger, users, _ = tables
    got = docs(topup_plans.topup_invoices(ledger, users, hot_key_rows=hot))
    w = "wallet_account_record"
    assert got == [("A", "1", 100, fx.T_MS, w), ("C", "1", 300, fx.T_MS, w), ("D", "1", 400, 0, w),
                   ("F", "3", 600, fx.T_MS, w), ("K", "5", 800, fx.T_MS, w), ("M", "1", 5, fx.T_MS, w)]


def test_payment_invoices(tables):
    _, _, payments = tables
    got = docs(payment_plans.payment_invoices(payments))
    p = "pay_record"
    assert got == [("A", "2", 80, fx.T_MS, p), ("S", None, 10, 0, p), ("X", "1", 50, fx.T_MS, p),
                   ("Y", "2", 61, 0, p), ("pay_record:4", "1", 70, fx.T_MS, p)]


def test_bulk_request_body(tables):
    _, _, payments = tables
    requests = invoices.bulk_requests(payment_plans.payment_invoices(payments), size=2)
    bodies = {r["_id"]: r["_source"] for r in requests.collect()}
    assert bodies["S"] == ('{"costCount":10,"costType":1,"form":"pay_record","payTime":0,'
                           '"status":0,"tradeNo":"S","version":"1"}')
    assert json.loads(bodies["pay_record:4"]).get("tradeNo") is None


def test_backfill_replaces_whole_documents(spark, tables):
    ledger, users, payments = tables
    current = spark.createDataFrame(
        [("A", "APP1", "9", 1, 1, 1, "A", 2, "wallet_account_record", "1"),
         ("OLD", None, "9", 1, 2, 1, "OLD", 0, "toll_record", "2")],
        "doc_id STRING, applicationId STRING, userId STRING, costCount BIGINT, costType INT, "
        "payTime BIGINT, tradeNo STRING, status INT, form STRING, version STRING")
    documents = invoices.invoice_feeds(ledger, users, payments).documents
    state = {r["doc_id"]: r for r in invoices.invoice_backfill(current, documents).collect()}
    assert len(state) == 11
    assert state["A"]["applicationId"] is None and state["A"]["status"] == 0
    assert state["OLD"]["form"] == "toll_record"
    losses = [tuple(r) for r in invoices.overwrite_losses(current, documents).collect()]
    assert losses == [("A", 2, "APP1", "pay_record")]
    again = invoices.invoice_backfill(invoices.invoice_backfill(current, documents), documents)
    assert sorted(map(tuple, again.collect())) == sorted(tuple(r) for r in state.values())


def test_owner_reports(tables):
    ledger, users, _ = tables
    fanout = [tuple(r) for r in topup_plans.owner_fanout(ledger, users).collect()]
    assert fanout == [("F", 2, 3)]
    orphans = [tuple(r) for r in topup_plans.orphan_topups(ledger, users).collect()]
    assert orphans == [("G", "W9", 11)]
    pairs = topup_plans.join_pairs(ledger, users).first()["pairs"]
    assert pairs == 11  # 8 groups on W1 (NULL and '' pay_no included), F twice, K on ''
