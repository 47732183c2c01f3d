"""Command-line runner, for ``spark-submit`` or ``python -m docfill``.

The job is chosen by the source table it backfills from:

* ``user_account`` - the wallet_user_id directory,
* ``wallet_account_record`` - invoice documents of first top-ups,
* ``pay_record`` - invoice documents of payments,
* ``invoice`` - both invoice feeds in one run (payments win a clash).

Each run upserts into a collection snapshot folder, sets rejected rows aside
in a quarantine folder, and can also write bulk request files or deliver the
documents to a search service.

With ``--stream`` the invoice feeds run continuously instead: new Parquet
files arriving in ``--sources/<table>/`` (or, with ``--flat``, files named
``<table>*`` directly in ``--sources``) are processed every ``--every``
interval into the feeds' change logs under ``--state``, resuming from their
checkpoints after a stop (read the collection with ``docfill.streaming.feeds``).
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from docfill.backfill import RejectedRows, run_directory_backfill, run_invoice_backfill
from docfill.plans import directory, invoices
from docfill.schemas import DEFAULT_ZONE, FORM_LEDGER, FORM_PAYMENT, INVOICE_INDEX, WALLET_USER_INDEX
from docfill.session import build_session
from docfill.sinks.bulk import HttpTransport, deliver, write_bulk_files
from docfill.sinks.snapshots import write_snapshot

JOBS = ("user_account", "wallet_account_record", "pay_record", "invoice")


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="docfill", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--table", required=True, choices=JOBS, help="source table, which picks the job")
    p.add_argument("--sources", required=True,
                   help="folder of <table>.parquet source tables, or a jdbc: URL of the database")
    p.add_argument("--jdbc-user", help="database user, with a jdbc: URL")
    p.add_argument("--jdbc-password-env", help="environment variable holding the database password")
    p.add_argument("--jdbc-option", action="append", default=[], metavar="KEY=VALUE",
                   help="extra JDBC reader option, e.g. driver=com.example.Driver (repeatable)")
    p.add_argument("--jdbc-quote", default="", help='identifier quote for the key-bounds query, e.g. \'"\'')
    p.add_argument("--collection", required=True, help="snapshot folder of the target collection")
    p.add_argument("--quarantine", help="snapshot folder for rejected rows (invoice jobs)")
    p.add_argument("--strict", action="store_true", help="stop before writing if any row is rejected")
    p.add_argument("--zone", default=DEFAULT_ZONE, help="zone of stored wall-clock times")
    p.add_argument("--hot-key-rows", type=int,
                   help="split a wallet with more rows over tasks in the owner join; by default "
                        "adaptive execution splits skewed joins")
    p.add_argument("--bulk-files", help="also write the documents as NDJSON bulk requests here")
    p.add_argument("--deliver-to", help="comma-separated host:port list of a search service")
    p.add_argument("--user", help="user for the search service")
    p.add_argument("--password-env", help="environment variable holding the password")
    p.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                   help="Spark setting for the session (repeatable); for --stream, "
                        "spark.sql.shuffle.partitions fixes the state partitions at the first run")
    p.add_argument("--stream", action="store_true", help="run the invoice feeds continuously")
    p.add_argument("--every", default="1 minute", help="micro-batch interval with --stream")
    p.add_argument("--state", help="folder of the feeds' logs and checkpoints with --stream")
    p.add_argument("--users", help="location of user_account with --stream (default: --sources)")
    p.add_argument("--flat", action="store_true",
                   help="with --stream, the tables' files lie directly in --sources")
    return p.parse_args(argv)


def run_streams(spark, args) -> int:
    from docfill.schemas import TABLES
    from docfill.sources.tables import read_source
    from docfill.streaming import feeds
    from docfill.streaming.changelog import stream_source

    base = (args.state or f"{args.collection.rstrip('/')}_stream").rstrip("/")
    root = args.sources.rstrip("/")

    def arriving(name):
        if args.flat:
            return stream_source(spark, root, TABLES[name], file_glob=f"{name}*")
        return stream_source(spark, f"{root}/{name}", TABLES[name])

    queries = []
    if args.table in ("pay_record", "invoice"):
        payments = arriving("pay_record")
        queries += feeds.start_payment_stream(payments, feeds.state_at(f"{base}/payments"),
                                              args.zone, every=args.every)
    if args.table in ("wallet_account_record", "invoice"):
        ledger = arriving("wallet_account_record")
        users = read_source(spark, args.users or root, "user_account")
        queries.append(feeds.start_topup_stream(ledger, users, feeds.state_at(f"{base}/topups"),
                                                args.zone, every=args.every))
    if not queries:
        print("--stream runs the invoice feeds only", file=sys.stderr)
        return 2
    spark.streams.awaitAnyTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = build_session(app_name=f"docfill-{args.table}",
                          conf=dict(opt.split("=", 1) for opt in args.conf))
    if args.stream:
        return run_streams(spark, args)
    jdbc = dict(opt.split("=", 1) for opt in args.jdbc_option)
    if args.jdbc_user:
        jdbc["user"] = args.jdbc_user
    if args.jdbc_password_env:
        jdbc["password"] = os.environ.get(args.jdbc_password_env, "")
    if args.table == "user_account":
        report = run_directory_backfill(spark, args.sources, args.collection, jdbc, args.jdbc_quote)
        requests = directory.directory_bulk_requests(report.documents)
    else:
        quarantine = args.quarantine or f"{args.collection.rstrip('/')}_rejects"
        forms = {"wallet_account_record": (FORM_LEDGER,), "pay_record": (FORM_PAYMENT,)}.get(
            args.table, (FORM_LEDGER, FORM_PAYMENT))
        try:
            report = run_invoice_backfill(spark, args.sources, args.collection, quarantine,
                                          strict=args.strict, zone=args.zone,
                                          hot_key_rows=args.hot_key_rows, forms=forms,
                                          jdbc_options=jdbc, quote=args.jdbc_quote)
        except RejectedRows as err:
            print(str(err), file=sys.stderr)
            return 2
        requests = invoices.bulk_requests(report.documents)
    if args.bulk_files:
        write_bulk_files(requests, args.bulk_files)
    if args.deliver_to:
        hosts = args.deliver_to.split(",")
        password = os.environ.get(args.password_env) if args.password_env else None
        index = WALLET_USER_INDEX if args.table == "user_account" else INVOICE_INDEX
        refused = deliver(requests, lambda: HttpTransport(hosts, args.user, password), indices=[index])
        # One action sends everything; the refused documents land beside the collection.
        refused_at = write_snapshot(refused, f"{args.collection.rstrip('/')}_refused")
        delivery = {"refused": refused_at, "refused_documents": spark.read.parquet(refused_at).count()}
    else:
        delivery = None
    print(json.dumps({"snapshot": report.snapshot, "rows": report.rows_written,
                      "quarantine": report.quarantine, "delivery": delivery,
                      "feeds": {k: vars(v) for k, v in report.feeds.items()}}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
