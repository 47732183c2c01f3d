"""Pieces shared by the invoice feeds: the feed result and the document
columns with the constant fields of a new document."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfill.schemas import COST_TYPE_SERVICE_FEE, DOCUMENT_VERSION, STATUS_AWAITING_INVOICE


class Feed(NamedTuple):
    """One invoice feed: rows that reached conversion (with a NULL or set
    ``reason``), the resulting documents and the rejected rows."""
    candidates: DataFrame
    documents: DataFrame
    rejects: DataFrame


def invoice_fields(doc_id, user_id, cost, pay_time, trade_no, form: str) -> list:
    """The invoice document columns in collection order, with the constant
    fields of a new document."""
    return [
        doc_id.alias("doc_id"),
        F.lit(None).cast("string").alias("applicationId"),
        user_id.alias("userId"),
        cost.alias("costCount"),
        F.lit(COST_TYPE_SERVICE_FEE).cast("int").alias("costType"),
        pay_time.alias("payTime"),
        trade_no.alias("tradeNo"),
        F.lit(STATUS_AWAITING_INVOICE).cast("int").alias("status"),
        F.lit(form).alias("form"),
        F.lit(DOCUMENT_VERSION).alias("version"),
    ]
