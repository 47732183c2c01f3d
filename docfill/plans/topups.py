"""Invoice documents for paid, unrefunded first top-ups in the wallet ledger.

Steps: group the ledger by payment number once (first row and refund flag in
one aggregation), keep the accepted payments, attribute each to its wallet's
owner (the highest user id holding that wallet number), convert time and
amount, set unconvertible rows aside, and emit one document per payment.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfill.functions import as_text, epoch_millis, strict_long
from docfill.operators import lookup_join, reject_reason, require_key
from docfill.plans.directory import wallet_owners
from docfill.plans.ledger import eligible_topups
from docfill.plans.documents import Feed, invoice_fields
from docfill.schemas import (
    BAD_AMOUNT,
    BAD_TIME,
    DEFAULT_ZONE,
    FORM_LEDGER,
    INVOICE_FIELDS,
)

# The ledger columns the top-up job reads from a payment's first row.
FIRST_ROW_COLUMNS = ["id", "pay_no", "wallet_no", "amount", "booked_time",
                     "pay_status", "operate_type", "operate_des"]


def loosely(text: str) -> Column:
    """``text`` without what a case-insensitive database ignores in comparisons:
    the case of A to Z, and spaces at the end."""
    return F.rtrim(F.translate(text, ascii_uppercase, ascii_lowercase))


def accepted_with_owner(ledger: DataFrame, users: DataFrame, hot_key_rows: int | None = None,
                        alike: Callable[[str], Column] | None = None) -> DataFrame:
    """Accepted top-ups with a usable payment number, each joined to its
    wallet's owner. The payment-number guard runs before the grouping, which
    is safe because it is the group key and drops the NULL and '' groups.

    With ``alike``, texts count as equal if it makes them so. The guard then
    looks at the number of a payment's first row, which keeps its spelling.
    """
    if alike is None:
        accepted = eligible_topups(require_key(ledger, "pay_no"), FIRST_ROW_COLUMNS)
    else:
        compared = {c: alike(c) for c in ("pay_no", "wallet_no", "operate_des")}
        groups = eligible_topups(ledger.withColumn("stored_no", F.col("pay_no")).withColumns(compared),
                                 [*FIRST_ROW_COLUMNS, "stored_no"])
        accepted = require_key(groups, "stored_no").drop("pay_no").withColumnRenamed("stored_no", "pay_no")
        users = users.withColumn("wallet_no", alike("wallet_no"))
    owners = wallet_owners(users).select("wallet_no", "owner_id")
    return lookup_join(accepted, owners, "wallet_no", "inner",
                       spread_by=["pay_no"], hot_key_rows=hot_key_rows)


def topup_feed(ledger: DataFrame, users: DataFrame, zone: str = DEFAULT_ZONE,
               hot_key_rows: int | None = None, alike: Callable[[str], Column] | None = None) -> Feed:
    """The top-up invoice feed: candidates, documents and rejects. Text is
    compared byte for byte, or as ``alike`` says (such as :func:`loosely`)."""
    schema = ledger.schema
    joined = accepted_with_owner(ledger, users, hot_key_rows, alike)
    pay_time = epoch_millis("booked_time", schema["booked_time"].dataType, zone)
    cost = strict_long("amount", schema["amount"].dataType)
    candidates = joined.select(
        F.col("id").alias("source_id"), "pay_no", "owner_id",
        pay_time.alias("payTime"), cost.alias("costCount"),
    ).withColumn("reason", reject_reason([
        (BAD_TIME, F.col("payTime").isNotNull()),
        (BAD_AMOUNT, F.col("costCount").isNotNull()),
    ]))
    return topup_outputs(candidates)


def topup_outputs(candidates: DataFrame) -> Feed:
    """Documents and rejects of top-up candidates (one row per payment)."""
    documents = candidates.where(F.col("reason").isNull()).select(*invoice_fields(
        F.col("pay_no"), as_text("owner_id"), F.col("costCount"), F.col("payTime"),
        F.col("pay_no"), FORM_LEDGER))
    rejects = candidates.where(F.col("reason").isNotNull()).select(
        F.lit(FORM_LEDGER).alias("form"), "source_id", "reason")
    return Feed(candidates, documents.select(*INVOICE_FIELDS), rejects)


def topup_invoices(ledger: DataFrame, users: DataFrame, zone: str = DEFAULT_ZONE,
                   hot_key_rows: int | None = None) -> DataFrame:
    """One invoice document per paid, unrefunded first top-up with an owner."""
    return topup_feed(ledger, users, zone, hot_key_rows).documents


def owner_fanout(ledger: DataFrame, users: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Accepted top-ups whose wallet has several owners, with the owner the
    invoice is attributed to."""
    accepted = eligible_topups(require_key(ledger, "pay_no"), ["id", "pay_no", "wallet_no"])
    owners = wallet_owners(users).where(F.col("users") >= 2)
    return lookup_join(accepted, owners, "wallet_no", "inner", spread_by=["pay_no"],
                       hot_key_rows=hot_key_rows).select(
        "pay_no", F.col("users").alias("owners"), F.col("owner_id").alias("user_id"))


def orphan_topups(ledger: DataFrame, users: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Accepted top-ups whose wallet number no user holds."""
    accepted = eligible_topups(require_key(ledger, "pay_no"), ["id", "pay_no", "wallet_no"])
    owned = wallet_owners(users).select("wallet_no")
    return lookup_join(accepted, owned, "wallet_no", "left_anti", spread_by=["pay_no"],
                       hot_key_rows=hot_key_rows).select("pay_no", "wallet_no", "id")


def eligible_count(ledger: DataFrame) -> DataFrame:
    """The number of accepted payments before any owner join (NULL and ''
    payment numbers included), as one row."""
    return eligible_topups(ledger, ["id", "pay_status", "operate_type", "operate_des"]).agg(
        F.count(F.lit(1)).alias("count"))


def join_pairs(ledger: DataFrame, users: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """The number of (accepted payment, owner) pairs the owner join returns,
    from the per-wallet owner counts, so shared wallets never multiply rows."""
    accepted = eligible_topups(ledger, ["id", "wallet_no"])
    owners = wallet_owners(users)
    return lookup_join(accepted, owners, "wallet_no", "inner", spread_by=["id"],
                       hot_key_rows=hot_key_rows).agg(
        F.coalesce(F.sum("users"), F.lit(0)).cast("long").alias("pairs"))


def ledger_with_owner(ledger: DataFrame, users: DataFrame,
                      hot_key_rows: int | None = None) -> DataFrame:
    """Each distinct ledger row paired with every user holding its wallet
    number. Copies of a row are removed first (combined map-side, so even a
    row stored very many times costs one row per task), then hot wallets
    are spread by row id."""
    rows = ledger.select("id", "wallet_no").dropDuplicates(["id"])
    holders = users.where(F.col("wallet_no").isNotNull()).select(
        F.col("id").alias("user_id"), "wallet_no")
    joined = lookup_join(rows, holders, "wallet_no", "inner",
                         spread_by=["id"], hot_key_rows=hot_key_rows)
    return joined.select("id", "user_id", "wallet_no")
