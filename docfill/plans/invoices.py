"""The shared invoice collection: both feeds combined, upserted into the
current collection, and the reports around that upsert.

The top-up feed is written first and the payment feed second, so on a
document id both produce the payment document replaces the top-up one.
Upserting replaces whole documents and deletes nothing: a rerun resets
``status`` to 0 and erases ``applicationId``, and documents of top-ups
refunded since an earlier run stay. The reports below make those effects
visible before a run.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfill.operators import classify_changes, combine_feeds, lookup_join, upsert_by_key, with_batches
from docfill.plans.ledger import refunded_pay_nos
from docfill.plans.payments import payment_doc_id, payment_feed
from docfill.plans.documents import Feed
from docfill.plans.topups import topup_feed
from docfill.sinks.bulk import to_documents
from docfill.schemas import (
    BATCH_SIZE,
    DEFAULT_ZONE,
    FORM_LEDGER,
    INVOICE_BODY_FIELDS,
    INVOICE_FIELDS,
    INVOICE_INDEX,
    STATUS_REFUNDED,
)
from docfill.session import materialize


class InvoiceFeeds(NamedTuple):
    topups: Feed
    payments: Feed

    @property
    def documents(self) -> DataFrame:
        """Both feeds' documents, one per id; the payment feed wins a clash."""
        return combine_feeds([self.topups.documents, self.payments.documents], "doc_id")

    @property
    def rejects(self) -> DataFrame:
        """Rejected source rows of both feeds: form, source_id, reason."""
        return self.topups.rejects.unionByName(self.payments.rejects)


def invoice_feeds(ledger: DataFrame, users: DataFrame, payments: DataFrame,
                  zone: str = DEFAULT_ZONE, hot_key_rows: int | None = None) -> InvoiceFeeds:
    return InvoiceFeeds(topup_feed(ledger, users, zone, hot_key_rows), payment_feed(payments, zone))


def invoice_backfill(current: DataFrame | None, documents: DataFrame) -> DataFrame:
    """The invoice collection after upserting ``documents``."""
    return upsert_by_key(current, documents.select(*INVOICE_FIELDS), "doc_id")


def id_clashes(feeds: InvoiceFeeds) -> DataFrame:
    """Document ids both feeds produce, with both versions' user and cost."""
    top = feeds.topups.documents.select(
        "doc_id", F.col("userId").alias("topup_user"), F.col("costCount").alias("topup_cost"))
    pay = feeds.payments.documents.select(
        "doc_id", F.col("userId").alias("payment_user"), F.col("costCount").alias("payment_cost"))
    return top.join(pay, "doc_id", "inner")


def stale_refunded(current: DataFrame, ledger: DataFrame) -> DataFrame:
    """Top-up documents in the collection whose payment now has a blocking
    refund; the upsert leaves them in place."""
    refunded = refunded_pay_nos(ledger).withColumnRenamed("pay_no", "doc_id")
    return (current.where(F.col("form") == FORM_LEDGER)
            .join(refunded, "doc_id", "left_semi")
            .select("doc_id", "status", "applicationId", "costCount"))


def mark_refunded(collection: DataFrame, ledger: DataFrame) -> DataFrame:
    """The collection with the top-up documents of refunded payments marked as
    refunded, which an upsert leaves as they are. All else is unchanged."""
    refunded = refunded_pay_nos(ledger).select(F.col("pay_no").alias("doc_id"), F.lit(True).alias("_refunded"))
    marked = F.when(F.col("_refunded") & (F.col("form") == FORM_LEDGER), STATUS_REFUNDED).otherwise(F.col("status"))
    return collection.join(refunded, "doc_id", "left").withColumn("status", marked).select(*INVOICE_FIELDS)


def changed_ids(ledger: DataFrame, payments: DataFrame, since: str) -> DataFrame:
    """The distinct document ids with a source row stored at or after ``since``."""
    recent = F.col("create_time") >= F.lit(since).cast("timestamp_ntz")
    return (ledger.where(recent & F.col("pay_no").isNotNull()).select(F.col("pay_no").alias("doc_id"))
            .union(payments.where(recent).select(payment_doc_id())).distinct())


def changed_feeds(ledger: DataFrame, users: DataFrame, payments: DataFrame, since: str,
                  zone: str = DEFAULT_ZONE, hot_key_rows: int | None = None) -> InvoiceFeeds:
    """Both feeds over the payments that changed at or after ``since``, each
    judged by all its rows, older ones included."""
    changed = materialize(changed_ids(ledger, payments, since))
    return invoice_feeds(
        ledger.join(changed.withColumnRenamed("doc_id", "pay_no"), "pay_no", "left_semi"), users,
        payments.withColumn("doc_id", payment_doc_id()).join(changed, "doc_id", "left_semi").drop("doc_id"),
        zone, hot_key_rows)


def overwrite_losses(current: DataFrame, documents: DataFrame) -> DataFrame:
    """Current documents with invoicing progress that the upsert replaces."""
    progressed = current.where(
        F.coalesce(F.col("status") != 0, F.lit(True)) | F.col("applicationId").isNotNull())
    return progressed.join(documents.select("doc_id", F.col("form").alias("new_form")),
                           "doc_id", "inner").select(
        "doc_id", F.col("status").alias("old_status"),
        F.col("applicationId").alias("old_application_id"), "new_form")


def change_set(current: DataFrame, documents: DataFrame) -> DataFrame:
    """insert / same / update per new invoice document."""
    return classify_changes(current, documents, "doc_id", INVOICE_BODY_FIELDS)


def reconciliation(collection: DataFrame) -> DataFrame:
    """Documents and summed cost per form of a collection state."""
    return collection.groupBy("form").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("costCount").alias("cost_total"))


def pending_totals(collection: DataFrame) -> DataFrame:
    """Per user, the documents still awaiting an invoice and their cost."""
    return (collection.where((F.col("status") == 0) & F.col("userId").isNotNull())
            .groupBy("userId")
            .agg(F.count(F.lit(1)).alias("documents"), F.sum("costCount").alias("cost_total")))


def index_documents(documents: DataFrame) -> DataFrame:
    """The documents as the invoice collection stores them."""
    return to_documents(documents, INVOICE_INDEX, "doc_id", INVOICE_BODY_FIELDS)


def bulk_requests(documents: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Bulk index requests for the invoice collection, in batches of at most
    ``size`` documents."""
    return with_batches(index_documents(documents), size)


def unknown_users(documents: DataFrame, users: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Documents whose userId is NULL or names no user: payments of unknown
    users are invoiced as they are, so they need a look before invoicing.
    A few users can hold many documents, hence the hot-key split."""
    known = users.select(F.col("id").cast("string").alias("userId"))
    return lookup_join(documents.select("doc_id", "userId", "form"), known, "userId", "left_anti",
                       spread_by=["doc_id"], hot_key_rows=hot_key_rows).select("doc_id", "userId", "form")


def nonpositive_amounts(documents: DataFrame) -> DataFrame:
    """Documents whose amount is zero or negative."""
    return documents.where(F.col("costCount") <= 0).select("doc_id", "userId", "costCount", "form")
