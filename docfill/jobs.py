"""Ready-to-run jobs, each taking a session and the location of the source
tables and returning a lazy DataFrame. The location is a folder holding
``<table>.parquet`` files, or a ``jdbc:`` URL of the database holding the
tables (source tables are then extracted in balanced key ranges, current
collections read as tables).

Settings read from the session:

* ``spark.docfill.zone`` - zone of stored wall-clock times (default +08:00).
* ``spark.docfill.hotKeyRows`` - rows from which a join key is split over
  several tasks explicitly (default ``off``: adaptive execution splits skewed
  joins).
* ``spark.checkpoint.dir`` - shared folder used to cut lineage, needed by the
  jobs that number pages or batches.
* ``spark.docfill.jdbcQuote`` - identifier quote for the key-bounds queries
  of a ``jdbc:`` location (default none), and ``spark.docfill.jdbc.<option>``
  - JDBC reader options (credentials are better given in the runner API or
  the URL than in session settings).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfill.backfill import BackfillReport, RejectedRows, strict_documents, write_directory, write_invoices
from docfill.operators import count_rows, key_page
from docfill.plans import directory, invoices, ledger, payments, topups
from docfill.schemas import BATCH_SIZE, DEFAULT_ZONE, FORM_LEDGER, FORM_PAYMENT, INVOICE, INVOICE_INDEX, WALLET_USER, WALLET_USER_INDEX
from docfill.session import work_folder
from docfill.sinks import read_current, replay_delivery, write_snapshot
from docfill.sources.tables import read_collection, read_source

_log = logging.getLogger(__name__)


def _zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.docfill.zone", DEFAULT_ZONE)


def _hot_rows(spark: SparkSession) -> int | None:
    """Rows from which a join key is split explicitly, if the session asks for it."""
    value = spark.conf.get("spark.docfill.hotKeyRows", "off")
    return None if value.lower() == "off" else int(value)


FILES_PER_BATCH = 1000  # that a stream reads at most at a time
_JDBC_PREFIX = "spark.docfill.jdbc."


def _jdbc_options(spark: SparkSession) -> dict[str, str]:
    return {k[len(_JDBC_PREFIX):]: v for k, v in spark.conf.getAll.items() if k.startswith(_JDBC_PREFIX)}


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if not folder.startswith("jdbc:"):
        return read_source(spark, folder, name)
    return read_source(spark, folder, name, _jdbc_options(spark),
                       spark.conf.get("spark.docfill.jdbcQuote", ""))


def _users(spark, folder):
    return _read(spark, folder, "user_account")


def _ledger(spark, folder):
    return _read(spark, folder, "wallet_account_record")


def _payments(spark, folder):
    return _read(spark, folder, "pay_record")


def _feeds(spark, folder) -> invoices.InvoiceFeeds:
    return invoices.invoice_feeds(_ledger(spark, folder), _users(spark, folder), _payments(spark, folder),
                                  _zone(spark), _hot_rows(spark))


def _invoice_state(spark, folder) -> DataFrame:
    return read_collection(spark, folder, "invoice_index", jdbc_options=_jdbc_options(spark))


def _directory_state(spark, folder) -> DataFrame:
    return read_collection(spark, folder, "wallet_user_index", jdbc_options=_jdbc_options(spark))


# --- the three document jobs ------------------------------------------------

def wallet_directory(spark: SparkSession, folder: str) -> DataFrame:
    """User-to-wallet directory documents."""
    return directory.wallet_directory(_users(spark, folder))


def topup_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice documents of paid, unrefunded first top-ups."""
    return topups.topup_invoices(_ledger(spark, folder), _users(spark, folder), _zone(spark), _hot_rows(spark))


def topup_invoices_collated(spark: SparkSession, folder: str) -> DataFrame:
    """topup_invoices with text compared as a case-insensitive database compares it."""
    return topups.topup_feed(_ledger(spark, folder), _users(spark, folder), _zone(spark), _hot_rows(spark),
                             alike=topups.loosely).documents


def payment_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice documents of paid payments of the invoiceable business type."""
    return payments.payment_invoices(_payments(spark, folder), _zone(spark))


def invoice_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Both invoice feeds combined; the payment document wins a clash."""
    return _feeds(spark, folder).documents


def invoice_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows of both feeds set aside for an unreadable time or amount."""
    return _feeds(spark, folder).rejects


def invoice_feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates, rejects and documents per invoice feed, counted while a backfill writes them."""
    return invoice_backfill_run_report(spark, folder).drop("written")


# --- collection upserts and their reports ----------------------------------

def _new_run(spark: SparkSession) -> tuple[str, str]:
    """New folders for the collection and the rejects of a run."""
    folder = work_folder(spark, "invoice-run")
    return f"{folder}/collection", f"{folder}/rejects"


def _planned_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.invoice_backfill(_invoice_state(spark, folder), _feeds(spark, folder).documents)


def _write(spark: SparkSession, feeds: invoices.InvoiceFeeds, run: tuple[str, str], start: DataFrame,
           buckets: int | None = None) -> BackfillReport:
    return write_invoices(spark, {FORM_LEDGER: feeds.topups, FORM_PAYMENT: feeds.payments}, *run, start=start,
                          buckets=buckets)


def invoice_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice collection after upserting today's documents, written as a new snapshot."""
    run = _new_run(spark)
    _write(spark, _feeds(spark, folder), run, _invoice_state(spark, folder))
    return read_current(spark, run[0], INVOICE)


def invoice_backfill_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the counts that a backfill takes while it writes the collection."""
    report = _write(spark, _feeds(spark, folder), _new_run(spark), _invoice_state(spark, folder))
    return spark.createDataFrame(
        [(form, c.candidates, c.bad_time, c.bad_amount, c.documents, c.written) for form, c in report.feeds.items()],
        "form string, candidates long, bad_time long, bad_amount long, documents long, written long")


def invoice_backfill_incremental(spark: SparkSession, folder: str, since: str = "2023-01-01 00:00:00",
                                 buckets: int = 16) -> DataFrame:
    """The invoice collection after upserting only the payments with a row
    stored at or after ``since``; other documents keep their progress. The
    collection is kept in ``buckets`` buckets, so that later runs of this kind
    write only those that changed."""
    run = _new_run(spark)
    feeds = invoices.changed_feeds(_ledger(spark, folder), _users(spark, folder), _payments(spark, folder), since,
                                   _zone(spark), _hot_rows(spark))
    _write(spark, feeds, run, _invoice_state(spark, folder), buckets)
    return read_current(spark, run[0], INVOICE)


def invoice_backfill_yearly_runs(spark: SparkSession, folder: str,
                                 until: tuple[str | None, ...] = ("2022-01-01", "2023-01-01", None)) -> DataFrame:
    """The invoice collection after one backfill per entry of ``until``, each
    over the rows stored before then (None: all) and upon the one before it."""
    run = _new_run(spark)
    for end in until:
        seen = F.lit(True) if end is None else F.col("create_time") < F.lit(end).cast("timestamp_ntz")
        feeds = invoices.invoice_feeds(_ledger(spark, folder).where(seen), _users(spark, folder),
                                       _payments(spark, folder).where(seen), _zone(spark), _hot_rows(spark))
        _write(spark, feeds, run, _invoice_state(spark, folder))
    return read_current(spark, run[0], INVOICE)


def invoice_refund_marking(spark: SparkSession, folder: str) -> DataFrame:
    """The collection after the upsert, with the documents of refunded top-ups
    marked as refunded in a further snapshot."""
    run = _new_run(spark)
    _write(spark, _feeds(spark, folder), run, _invoice_state(spark, folder))
    write_snapshot(invoices.mark_refunded(read_current(spark, run[0], INVOICE), _ledger(spark, folder)), run[0])
    return read_current(spark, run[0], INVOICE)


def wallet_directory_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The wallet_user_id collection after upserting the directory, written as a new snapshot."""
    collection = work_folder(spark, "directory-run")
    write_directory(_users(spark, folder), collection, _directory_state(spark, folder))
    return read_current(spark, collection, WALLET_USER)


def invoice_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """insert / same / update for each of today's invoice documents against the current collection."""
    return invoices.change_set(_invoice_state(spark, folder), _feeds(spark, folder).documents)


def wallet_directory_changes(spark: SparkSession, folder: str) -> DataFrame:
    """insert / same / update for each directory document, with the wallet number it replaces."""
    return directory.directory_changes(_directory_state(spark, folder),
                                       directory.wallet_directory(_users(spark, folder)))


def invoice_overwrite_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Current invoice documents with invoicing progress that today's upsert will reset."""
    return invoices.overwrite_losses(_invoice_state(spark, folder), _feeds(spark, folder).documents)


def stale_refunded_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Top-up documents in the current collection whose payment now has a blocking refund."""
    return invoices.stale_refunded(_invoice_state(spark, folder), _ledger(spark, folder))


def stale_wallet_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Current directory documents the directory no longer produces, with the reason."""
    users = _users(spark, folder)
    return directory.stale_directory(_directory_state(spark, folder),
                                     directory.wallet_directory(users), users)


def invoice_id_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Document ids both invoice feeds produce, with both versions' user and cost."""
    return invoices.id_clashes(_feeds(spark, folder))


def invoice_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and total cost per form of the collection after the upsert."""
    return invoices.reconciliation(_planned_backfill(spark, folder))


def pending_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the documents still awaiting an invoice after the upsert, and their cost."""
    return invoices.pending_totals(_planned_backfill(spark, folder))


def invoice_unknown_users(spark: SparkSession, folder: str) -> DataFrame:
    """Today's invoice documents attributed to no existing user."""
    ledger_rows, payment_rows = _ledger(spark, folder), _payments(spark, folder)
    feeds = invoices.invoice_feeds(ledger_rows, _users(spark, folder), payment_rows, _zone(spark),
                                   _hot_rows(spark))
    return invoices.unknown_users(feeds.documents, _users(spark, folder),
                                  _hot_rows(spark))


def invoice_nonpositive_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Today's invoice documents with a zero or negative amount."""
    return invoices.nonpositive_amounts(_feeds(spark, folder).documents)


# --- bulk requests ----------------------------------------------------------

def invoice_bulk_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Today's invoice documents as bulk index requests of at most 10,000 documents."""
    return invoices.bulk_requests(_feeds(spark, folder).documents)


def wallet_directory_bulk_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The directory documents as bulk index requests of at most 10,000 documents."""
    return directory.directory_bulk_requests(directory.wallet_directory(_users(spark, folder)))


def invoice_index_delivery_replay(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each invoice document, by the search service's recorded answers."""
    documents = invoices.index_documents(_feeds(spark, folder).documents)
    return replay_delivery(documents, _read(spark, folder, "search_responses"), INVOICE_INDEX,
                           work_folder(spark, "invoice-delivery"))


def wallet_directory_delivery_replay(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each directory document, by the search service's recorded answers."""
    documents = directory.index_documents(directory.wallet_directory(_users(spark, folder)))
    return replay_delivery(documents, _read(spark, folder, "search_responses"), WALLET_USER_INDEX,
                           work_folder(spark, "directory-delivery"))


# --- ledger and payment views -----------------------------------------------

def ledger_refund_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment number, the distinct blocking refund rows (only payments that have any)."""
    return ledger.refund_counts(_ledger(spark, folder))


def unrefunded_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row, once per id, of the payments without a blocking refund."""
    rows = _ledger(spark, folder)
    return ledger.unrefunded_rows(rows, _hot_rows(spark))


def ledger_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The lowest-id ledger row of each payment number."""
    return ledger.first_rows(_ledger(spark, folder))


def ledger_latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-id ledger row of each payment number."""
    return ledger.latest_rows(_ledger(spark, folder))


def ledger_last_page(spark: SparkSession, folder: str) -> DataFrame:
    """The newest ledger rows: the last page of 10,000 in id order."""
    return key_page(_ledger(spark, folder), "id", -1, BATCH_SIZE)


def eligible_topups(spark: SparkSession, folder: str) -> DataFrame:
    """First rows of unrefunded payments that are paid first top-ups, before owner attribution."""
    return ledger.eligible_topups(_ledger(spark, folder))


def repeated_first_topups(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted first top-ups whose wallet had an earlier paid top-up."""
    return ledger.repeated_first_topups(_ledger(spark, folder), _hot_rows(spark))


def ledger_typed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger row's booking time and amount converted, with flags for failures."""
    return ledger.typed_values(_ledger(spark, folder), _zone(spark))


def payment_typed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment row's time, amount and user in document types."""
    return payments.typed_values(_payments(spark, folder), _zone(spark))


def payment_latest_per_trade(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-id payment row of each transaction number."""
    return payments.latest_per_trade(_payments(spark, folder))


def duplicate_trade_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction numbers with several paid invoiceable rows, and the row kept."""
    return payments.duplicate_trade_numbers(_payments(spark, folder))


def ledger_with_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct ledger row paired with every user holding its wallet number."""
    rows = _ledger(spark, folder)
    return topups.ledger_with_owner(rows, _users(spark, folder), _hot_rows(spark))


def topup_owner_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted top-ups on wallets with several owners, and the owner attributed."""
    rows = _ledger(spark, folder)
    return topups.owner_fanout(rows, _users(spark, folder), _hot_rows(spark))


def orphan_topups(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted top-ups whose wallet number no user holds."""
    rows = _ledger(spark, folder)
    return topups.orphan_topups(rows, _users(spark, folder), _hot_rows(spark))


# --- wallets and users --------------------------------------------------------

def wallet_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Per wallet number, the owner (highest user id) and the number of holders."""
    return directory.wallet_owners(_users(spark, folder)).select("wallet_no", "owner_id", "users")


def shared_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Wallet numbers held by two or more users, with the owner and the others."""
    return directory.shared_wallets(_users(spark, folder))


def user_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every user with its page of 10,000 in id order."""
    return directory.user_pages(_users(spark, folder))


# --- counts -------------------------------------------------------------------

def topup_eligible_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of accepted top-up payments before the owner join."""
    return topups.eligible_count(_ledger(spark, folder))


def topup_join_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of (accepted payment, owner) pairs the owner join returns."""
    rows = _ledger(spark, folder)
    return topups.join_pairs(rows, _users(spark, folder), _hot_rows(spark))


def payment_eligible_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of distinct paid invoiceable payment rows."""
    return payments.eligible_count(_payments(spark, folder))


def user_account_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of users."""
    return count_rows(_users(spark, folder))


# --- fail-fast backfill -------------------------------------------------------

def invoice_backfill_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice collection after a fail-fast run: if any source row is
    rejected the run stops before writing (the error, with the reject count,
    is logged) and the collection is returned exactly as it was."""
    current = _invoice_state(spark, folder)
    try:
        documents = strict_documents(_feeds(spark, folder))
    except RejectedRows as err:
        _log.error("%s", err)
        return current
    return invoices.invoice_backfill(current, documents)


# --- streams ------------------------------------------------------------------

def _stream(spark, folder, name):
    from docfill.schemas import TABLES
    from docfill.streaming.changelog import stream_source
    # a pattern matches the table stored as one file as well as a folder of files
    return stream_source(spark, f"{folder.rstrip('/')}/{name}.parque[t]", TABLES[name],
                         max_files_per_trigger=FILES_PER_BATCH)


def payment_invoices_stream(spark: SparkSession, folder: str) -> DataFrame:
    """payment_invoices maintained by a stream over the arriving pay_record
    rows; returns the written state once every available row is processed."""
    from docfill.streaming import feeds
    state = feeds.new_state(spark, "payment-invoices")
    feeds.run_payment_stream(_stream(spark, folder, "pay_record"), state, _zone(spark))
    return feeds.payment_documents(spark, state)


def topup_invoices_stream(spark: SparkSession, folder: str) -> DataFrame:
    """topup_invoices maintained by a stream over the arriving ledger rows,
    with user_account read whole."""
    from docfill.streaming import feeds
    state = feeds.new_state(spark, "topup-invoices")
    feeds.run_topup_stream(_stream(spark, folder, "wallet_account_record"),
                           _users(spark, folder), state, _zone(spark))
    return feeds.topup_documents(spark, state)


def invoice_backfill_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice collection kept up to date from both sources read as
    streams, starting from the current collection."""
    from docfill.streaming import feeds
    topup_state = feeds.new_state(spark, "topup-invoices")
    payment_state = feeds.new_state(spark, "payment-invoices")
    feeds.run_topup_stream(_stream(spark, folder, "wallet_account_record"),
                           _users(spark, folder), topup_state, _zone(spark))
    feeds.run_payment_stream(_stream(spark, folder, "pay_record"), payment_state, _zone(spark))
    return feeds.collection_state(spark, _invoice_state(spark, folder), topup_state, payment_state)
