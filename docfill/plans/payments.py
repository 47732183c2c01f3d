"""Invoice documents for paid payments of the invoiceable business type.

Every paid row of business type 4 reaches conversion; there is no refund
check. A payment's document id is its transaction number, or
``pay_record:<row id>`` when that is NULL or '' so reruns keep a stable id.
Of several valid rows with one id, the highest row id wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfill.functions import as_text, epoch_millis, strict_long
from docfill.operators import filter_equals, latest_per_key, reject_reason
from docfill.plans.documents import Feed, invoice_fields
from docfill.schemas import (
    BAD_AMOUNT,
    BAD_TIME,
    DEFAULT_ZONE,
    FORM_PAYMENT,
    INVOICE_FIELDS,
    INVOICEABLE_BIZ,
    PAYMENT_PAID,
)


def payment_doc_id(form: str = FORM_PAYMENT) -> Column:
    """trade_no when it is neither NULL nor '', else '<form>:<row id>'."""
    return F.coalesce(F.nullif(F.col("trade_no"), F.lit("")),
                      F.concat(F.lit(form + ":"), F.col("id").cast("string")))


def paid_invoiceable(payments: DataFrame) -> DataFrame:
    """Paid rows of the invoiceable business type; NULL codes fail."""
    return filter_equals(payments, {"pay_biz": INVOICEABLE_BIZ, "status": PAYMENT_PAID})


def typed_values(payments: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each distinct payment row's time, amount and user in document types."""
    schema = payments.schema
    return payments.select(
        "id",
        epoch_millis("pay_time", schema["pay_time"].dataType, zone).alias("pay_ms"),
        strict_long("fee_amount", schema["fee_amount"].dataType).alias("fee_value"),
        as_text("user_id").alias("user_text"),
    ).dropDuplicates(["id"])


def payment_feed(payments: DataFrame, zone: str = DEFAULT_ZONE) -> Feed:
    """The payment invoice feed: candidates, documents and rejects."""
    schema = payments.schema
    candidates = paid_invoiceable(payments).select(
        F.col("id").alias("source_id"),
        payment_doc_id().alias("doc_id"),
        "trade_no",
        as_text("user_id").alias("userId"),
        epoch_millis("pay_time", schema["pay_time"].dataType, zone).alias("payTime"),
        strict_long("fee_amount", schema["fee_amount"].dataType).alias("costCount"),
    ).withColumn("reason", reject_reason([
        (BAD_TIME, F.col("payTime").isNotNull()),
        (BAD_AMOUNT, F.col("costCount").isNotNull()),
    ]))
    return payment_outputs(candidates)


def payment_outputs(candidates: DataFrame) -> Feed:
    """Documents (latest valid row per document id) and rejects (once per
    row id) of payment candidates."""
    valid = candidates.where(F.col("reason").isNull())
    latest = latest_per_key(valid, "doc_id", "source_id",
                            ["doc_id", "source_id", "trade_no", "userId", "payTime", "costCount"])
    documents = latest.select(*invoice_fields(
        F.col("doc_id"), F.col("userId"), F.col("costCount"), F.col("payTime"),
        F.col("trade_no"), FORM_PAYMENT))
    rejects = (candidates.where(F.col("reason").isNotNull())
               .select(F.lit(FORM_PAYMENT).alias("form"), "source_id", "reason")
               .dropDuplicates(["source_id"]))
    return Feed(candidates, documents.select(*INVOICE_FIELDS), rejects)


def payment_invoices(payments: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One invoice document per document id of the paid invoiceable payments."""
    return payment_feed(payments, zone).documents


def eligible_count(payments: DataFrame) -> DataFrame:
    """The number of distinct paid invoiceable payment rows, as one row."""
    return paid_invoiceable(payments).agg(F.count_distinct("id").alias("count"))


def duplicate_trade_numbers(payments: DataFrame) -> DataFrame:
    """Transaction numbers with several paid invoiceable rows, and the row
    whose document survives (the highest id with an amount)."""
    paid = paid_invoiceable(payments).where(
        F.col("trade_no").isNotNull() & (F.col("trade_no") != ""))
    per_trade = paid.groupBy("trade_no").agg(
        F.count_distinct("id").alias("row_count"),
        F.max(F.when(F.col("fee_amount").isNotNull(), F.col("id"))).alias("kept_id"))
    return per_trade.where(F.col("row_count") >= 2)


def latest_per_trade(payments: DataFrame) -> DataFrame:
    """The highest-id row of each transaction number, all columns."""
    return latest_per_key(payments, "trade_no", "id", payments.columns)
