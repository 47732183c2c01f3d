"""The user-to-wallet directory and wallet ownership.

A directory document maps a user id to the wallet number stored on the user,
exactly as stored. Wallet numbers are compared byte for byte: a trailing space
or a different case is a different wallet, and '' is a wallet like any other
when joining (only the directory itself skips it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfill.functions import as_text
from docfill.operators import classify_changes, require_key, upsert_by_key, with_batches, with_pages
from docfill.schemas import BATCH_SIZE, WALLET_USER_FIELDS, WALLET_USER_INDEX
from docfill.sinks.bulk import to_documents


def wallet_directory(users: DataFrame) -> DataFrame:
    """One document per user whose wallet_no is neither NULL nor ''."""
    return require_key(users, "wallet_no").select(
        as_text("id").alias("doc_id"), as_text("id").alias("userId"),
        F.col("wallet_no").alias("walletNo"))


def wallet_owners(users: DataFrame) -> DataFrame:
    """Per non-NULL wallet number: the owner (highest user id) and the number
    of users holding it. Unique on wallet_no, so joins against it never
    multiply rows."""
    return (users.where(F.col("wallet_no").isNotNull())
            .groupBy("wallet_no")
            .agg(F.max("id").alias("owner_id"), F.count(F.lit(1)).alias("users")))


def shared_wallets(users: DataFrame) -> DataFrame:
    """Wallet numbers (not NULL or '') held by two or more users, with the
    owner and the other holders in ascending id order."""
    grouped = (require_key(users, "wallet_no").groupBy("wallet_no")
               .agg(F.count(F.lit(1)).alias("users"), F.max("id").alias("owner_id"),
                    F.sort_array(F.collect_list("id")).alias("_ids"))
               .where(F.col("users") >= 2))
    return grouped.select(
        "wallet_no", "users", "owner_id",
        F.slice(F.col("_ids"), 1, F.size("_ids") - 1).alias("other_ids"))


def directory_backfill(current: DataFrame | None, documents: DataFrame) -> DataFrame:
    """The wallet_user_id collection after upserting the directory documents."""
    return upsert_by_key(current, documents.select(*WALLET_USER_FIELDS), "doc_id")


def directory_changes(current: DataFrame, documents: DataFrame) -> DataFrame:
    """insert / same / update per new directory document, with the old wallet."""
    return classify_changes(current, documents, "doc_id", ["userId", "walletNo"],
                            keep_old={"old_wallet": "walletNo"})


def stale_directory(current: DataFrame, documents: DataFrame, users: DataFrame) -> DataFrame:
    """Current documents the directory no longer produces, and why: the user
    is gone ('no_user') or has no wallet number ('no_wallet')."""
    leftover = current.join(documents.select("doc_id"), "doc_id", "left_anti")
    known = users.select(as_text("id").alias("doc_id"), F.lit(True).alias("_user"))
    return leftover.join(known, "doc_id", "left").select(
        "doc_id", "walletNo",
        F.when(F.col("_user").isNull(), F.lit("no_user")).otherwise(F.lit("no_wallet")).alias("reason"))


def user_pages(users: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Every user with its page number in id order, ``size`` users a page."""
    return with_pages(users.select("id", "wallet_no"), ["id"], size).select("id", "wallet_no", "page")


def index_documents(documents: DataFrame) -> DataFrame:
    """The documents as the wallet_user_id collection stores them."""
    return to_documents(documents, WALLET_USER_INDEX, "doc_id", ["userId", "walletNo"], sort_fields=False)


def directory_bulk_requests(documents: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Bulk index requests for the wallet_user_id collection."""
    return with_batches(index_documents(documents), size)
