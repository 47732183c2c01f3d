"""The invoice feeds kept up to date while their sources are read as streams.

Rows may arrive in any order and in any batches, and a stored row may arrive
twice. The written state after all rows are processed equals the batch jobs'
result over the whole tables.

* Payments: a streaming aggregation keeps, per document id, the valid row
  with the highest id (a late lower id cannot replace it); rejected rows go
  to a quarantine log, once per row id.
* Top-ups: a streaming aggregation keeps, per payment number, the lowest-id
  row and whether any blocking refund has arrived. Each micro-batch re-decides
  only the payments it touched (attribute the owner from the static user
  table, convert, reject) and logs an upsert, a delete (a refund arrived, an
  earlier row now stands for the payment, or no owner) or a reject.
* The collection: the current collection overlaid with both feeds' states, so
  a document the stream wrote and later undid gives back the earlier row.

State lives in Spark's state store under the checkpoint, so a restart resumes
from the last committed batch.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docfill.functions import as_text, epoch_millis, strict_long
from docfill.operators import combine_feeds, lookup_join, reject_reason, require_key
from docfill.plans.directory import wallet_owners
from docfill.plans.documents import invoice_fields
from docfill.plans.invoices import invoice_backfill
from docfill.plans.ledger import is_first_top_up, payment_groups
from docfill.plans.payments import payment_feed
from docfill.plans.topups import FIRST_ROW_COLUMNS
from docfill.schemas import (
    BAD_AMOUNT,
    BAD_TIME,
    DEFAULT_ZONE,
    FORM_LEDGER,
    INVOICE,
    INVOICE_FIELDS,
    REJECTS,
)
from docfill.session import materialize, work_folder
from docfill.streaming.changelog import (
    DELETE,
    REJECT,
    UPSERT,
    Compaction,
    compact,
    log_state,
    run_to_end,
    start,
)

_DOC_LOG = T.StructType(list(INVOICE.fields) + [T.StructField("op", T.StringType())])
_REJECT_LOG = T.StructType(list(REJECTS.fields) + [T.StructField("op", T.StringType())])
_TOPUP_LOG = T.StructType(
    [T.StructField("pay_no", T.StringType()), T.StructField("op", T.StringType())]
    + [f for f in INVOICE.fields if f.name != "doc_id"] + [T.StructField("doc_id", T.StringType())]
    + [T.StructField("source_id", T.LongType()), T.StructField("reason", T.StringType())])

HOT_WALLET = 100_000   # payments of a wallet that one task looks up in a micro-batch

_TOPUPS = (_TOPUP_LOG, "pay_no", [f.name for f in _TOPUP_LOG.fields])


class StreamState(NamedTuple):
    """Where one feed's stream keeps its logs and checkpoints."""
    documents_log: str
    rejects_log: str
    checkpoints: str


def state_at(base: str) -> StreamState:
    """The logs and checkpoints of one feed under the folder ``base``; the
    same folder resumes the feed where it stopped."""
    base = base.rstrip("/")
    return StreamState(f"{base}/documents", f"{base}/rejects", f"{base}/checkpoints")


def new_state(spark: SparkSession, prefix: str) -> StreamState:
    """A fresh feed state under the session's checkpoint folder."""
    return state_at(work_folder(spark, prefix))


# --- payments ---------------------------------------------------------------

def _compaction(every: int | None, *log) -> Compaction | None:
    return None if every is None else Compaction(every, *log)


def start_payment_stream(payments: DataFrame, state: StreamState, zone: str = DEFAULT_ZONE,
                         every: str | None = None, compact_every: int | None = None) -> list[StreamingQuery]:
    """Start the payment feed: documents and rejects, each its own query, with
    their logs compacted after every ``compact_every`` micro-batches if given."""
    feed = payment_feed(payments, zone)
    return [
        start(feed.documents.withColumn("op", F.lit(UPSERT)), state.documents_log,
              f"{state.checkpoints}/documents", "update", every=every,
              compaction=_compaction(compact_every, _DOC_LOG, "doc_id", INVOICE_FIELDS)),
        start(feed.rejects.withColumn("op", F.lit(REJECT)), state.rejects_log,
              f"{state.checkpoints}/rejects", "append", every=every,
              compaction=_compaction(compact_every, _REJECT_LOG, "source_id", ["form", "source_id", "reason"])),
    ]


def run_payment_stream(payments: DataFrame, state: StreamState, zone: str = DEFAULT_ZONE,
                       compact_every: int | None = None) -> None:
    """Process every available payment row into the feed's logs, which are
    compacted after every ``compact_every`` micro-batches if given."""
    feed = payment_feed(payments, zone)
    run_to_end(feed.documents.withColumn("op", F.lit(UPSERT)), state.documents_log,
               f"{state.checkpoints}/documents", "update",
               compaction=_compaction(compact_every, _DOC_LOG, "doc_id", INVOICE_FIELDS))
    run_to_end(feed.rejects.withColumn("op", F.lit(REJECT)), state.rejects_log,
               f"{state.checkpoints}/rejects", "append",
               compaction=_compaction(compact_every, _REJECT_LOG, "source_id", ["form", "source_id", "reason"]))


def payment_documents(spark: SparkSession, state: StreamState) -> DataFrame:
    docs = log_state(spark, state.documents_log, _DOC_LOG, "doc_id", INVOICE_FIELDS)
    return docs.where(F.col("op") == UPSERT).select(*INVOICE_FIELDS)


def payment_rejects(spark: SparkSession, state: StreamState) -> DataFrame:
    rej = log_state(spark, state.rejects_log, _REJECT_LOG, "source_id", ["form", "source_id", "reason"])
    return rej.where(F.col("op") == REJECT).select("form", "source_id", "reason")


def compact_payments(spark: SparkSession, state: StreamState) -> None:
    """Compact the payment feed's logs (see ``changelog.compact``)."""
    compact(spark, state.documents_log, _DOC_LOG, "doc_id", INVOICE_FIELDS)
    compact(spark, state.rejects_log, _REJECT_LOG, "source_id", ["form", "source_id", "reason"])


# --- top-ups ----------------------------------------------------------------

def topup_decisions(groups: DataFrame, owners: DataFrame, zone: str, dtypes: dict) -> DataFrame:
    """For the payments touched in one micro-batch: the change to log.

    ``groups`` holds one row per touched payment number with its lowest-id
    row so far and the refund flag; ``owners`` one row per wallet number.
    """
    # Only the owners of the wallets this batch touched; the semi join can
    # broadcast the touched wallets, so the owner table is scanned, not
    # shuffled, in every batch.
    touched = owners.join(groups.select("wallet_no").distinct(), "wallet_no", "left_semi")
    with_owner = lookup_join(groups, touched, "wallet_no", "left", spread_by=["pay_no"], hot_key_rows=HOT_WALLET)
    accepted = ~F.col("_refunded") & F.coalesce(is_first_top_up(), F.lit(False)) & F.col("owner_id").isNotNull()
    pay_time = epoch_millis("booked_time", dtypes["booked_time"], zone)
    cost = strict_long("amount", dtypes["amount"])
    typed = with_owner.select(
        "pay_no", F.col("id").alias("source_id"), "owner_id", accepted.alias("_ok"),
        pay_time.alias("payTime"), cost.alias("costCount"),
    ).withColumn("reason", reject_reason([
        (BAD_TIME, F.col("payTime").isNotNull()),
        (BAD_AMOUNT, F.col("costCount").isNotNull()),
    ]))
    op = (F.when(~F.col("_ok"), F.lit(DELETE))
          .when(F.col("reason").isNotNull(), F.lit(REJECT))
          .otherwise(F.lit(UPSERT)))
    fields = invoice_fields(F.col("pay_no"), as_text("owner_id"), F.col("costCount"),
                            F.col("payTime"), F.col("pay_no"), FORM_LEDGER)
    return typed.select("pay_no", op.alias("op"), *fields[1:], fields[0], "source_id", "reason")


def _topup_parts(ledger: DataFrame, users: DataFrame, zone: str):
    dtypes = {f.name: f.dataType for f in ledger.schema.fields}
    # The user table is static: resolve wallet owners once, not per batch.
    owners = materialize(wallet_owners(users).select("wallet_no", "owner_id"))
    groups = payment_groups(require_key(ledger, "pay_no"), FIRST_ROW_COLUMNS)
    return groups, (lambda batch: topup_decisions(batch, owners, zone, dtypes))


def start_topup_stream(ledger: DataFrame, users: DataFrame, state: StreamState,
                       zone: str = DEFAULT_ZONE, every: str | None = None,
                       compact_every: int | None = None) -> StreamingQuery:
    """Start the top-up feed. ``users`` is a static table read whole."""
    groups, decide = _topup_parts(ledger, users, zone)
    return start(groups, state.documents_log, f"{state.checkpoints}/documents", "update",
                 transform=decide, every=every, compaction=_compaction(compact_every, *_TOPUPS))


def run_topup_stream(ledger: DataFrame, users: DataFrame, state: StreamState,
                     zone: str = DEFAULT_ZONE, compact_every: int | None = None) -> None:
    """Process every available ledger row into the feed's log, which is compacted
    after every ``compact_every`` micro-batches if given. ``users`` is a static
    table read whole."""
    groups, decide = _topup_parts(ledger, users, zone)
    run_to_end(groups, state.documents_log, f"{state.checkpoints}/documents", "update",
               transform=decide, compaction=_compaction(compact_every, *_TOPUPS))


def topup_state(spark: SparkSession, state: StreamState) -> DataFrame:
    return log_state(spark, state.documents_log, _TOPUP_LOG, "pay_no",
                     [f.name for f in _TOPUP_LOG.fields])


def compact_topups(spark: SparkSession, state: StreamState) -> None:
    """Compact the top-up feed's log (see ``changelog.compact``)."""
    compact(spark, state.documents_log, _TOPUP_LOG, "pay_no", [f.name for f in _TOPUP_LOG.fields])


def topup_documents(spark: SparkSession, state: StreamState) -> DataFrame:
    return topup_state(spark, state).where(F.col("op") == UPSERT).select(*INVOICE_FIELDS)


def topup_rejects(spark: SparkSession, state: StreamState) -> DataFrame:
    return topup_state(spark, state).where(F.col("op") == REJECT).select(
        F.lit(FORM_LEDGER).alias("form"), "source_id", "reason")


# --- the collection -----------------------------------------------------------

def collection_state(spark: SparkSession, start: DataFrame, topups: StreamState,
                     payments: StreamState) -> DataFrame:
    """The starting collection overlaid with both feeds' current documents;
    the payment feed wins a clash."""
    documents = combine_feeds([topup_documents(spark, topups), payment_documents(spark, payments)])
    return invoice_backfill(start, documents)
