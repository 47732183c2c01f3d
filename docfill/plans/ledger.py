"""Per-payment views of the wallet ledger.

Rows of one payment share a ``pay_no``. Grouping is byte for byte: NULL is one
group and '' another. A *blocking refund* row is a refund (operate_type 4)
whose refund is under way or done (refund_status 0, 1 or 2); it keeps the
whole payment from being invoiced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfill.functions import epoch_millis, strict_long
from docfill.operators import exclude_groups, first_per_key, latest_per_key, lookup_join, require_key
from docfill.schemas import (
    BLOCKING_REFUND_STATES,
    DEFAULT_ZONE,
    FIRST_TOP_UP_LABEL,
    PAID,
    REFUND,
    TOP_UP,
    WALLET_ACCOUNT_RECORD,
)

LEDGER_COLUMNS = [f.name for f in WALLET_ACCOUNT_RECORD.fields]


def blocking_refund() -> Column:
    """True for a refund row that blocks its payment's invoice; not true, but
    maybe NULL, for others, so that a filter reaches the stored files."""
    return (F.col("operate_type") == REFUND) & F.col("refund_status").isin(*BLOCKING_REFUND_STATES)


def is_first_top_up() -> Column:
    """A paid first top-up; the label must match exactly, with no trimming."""
    return ((F.col("pay_status") == PAID) & (F.col("operate_type") == TOP_UP)
            & (F.col("operate_des") == F.lit(FIRST_TOP_UP_LABEL)))


def _refunded() -> Column:
    return F.bool_or(F.coalesce(blocking_refund(), F.lit(False))).alias("_refunded")


def payment_groups(ledger: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per ``pay_no``: the listed columns of its lowest-id row and
    ``_refunded``, whether any of its rows is a blocking refund.

    One partial and one final aggregation around a single shuffle on pay_no,
    so the ledger is scanned once. Copies of a row (same id) are identical, so
    they change neither the first row nor the flag.
    """
    cols = [c for c in columns if c != "pay_no"]
    if "id" not in cols:
        cols = ["id"] + cols
    grouped = ledger.groupBy("pay_no").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("id")).alias("_first"),
        _refunded())
    return grouped.select("pay_no", *[F.col("_first")[c].alias(c) for c in cols], "_refunded")


def eligible_topups(ledger: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Lowest-id rows of unrefunded payments that are paid first top-ups.

    The status test looks only at the representative row: a payment whose
    first row is pending is dropped even if a later row is paid. NULL and ''
    payment numbers are kept when they pass.
    """
    cols = list(columns) if columns is not None else LEDGER_COLUMNS
    # Only rows that can pass carry their columns through the shuffle; the
    # others still count as first rows, with nothing to show.
    shown = F.when(is_first_top_up(), F.struct(*[F.col(c) for c in cols if c != "pay_no"]))
    groups = ledger.groupBy("pay_no").agg(F.min_by(shown, F.col("id")).alias("_first"), _refunded())
    return (groups.where(~F.col("_refunded") & F.col("_first").isNotNull())
            .select(*["pay_no" if c == "pay_no" else F.col("_first")[c].alias(c) for c in cols]))


def refund_counts(ledger: DataFrame) -> DataFrame:
    """Per payment with any blocking refund row, the number of distinct
    refund row ids."""
    return (ledger.where(blocking_refund())
            .groupBy("pay_no").agg(F.count_distinct("id").alias("refunds")))


def unrefunded_rows(ledger: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Every row, once per id, of the payments without a blocking refund.

    The refunds are looked up in the stored ledger, copies and all: its filter
    reaches the files, and copies are removed only once.
    """
    return exclude_groups(ledger.dropDuplicates(["id"]), "pay_no", blocking_refund(), source=ledger,
                          spread_by=["id"], hot_key_rows=hot_key_rows)


def first_rows(ledger: DataFrame) -> DataFrame:
    """The lowest-id row of each payment, all columns, nothing filtered."""
    return first_per_key(ledger, "pay_no", "id", LEDGER_COLUMNS)


def latest_rows(ledger: DataFrame) -> DataFrame:
    """The highest-id row of each payment, all columns, nothing filtered."""
    return latest_per_key(ledger, "pay_no", "id", LEDGER_COLUMNS)


def typed_values(ledger: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each distinct ledger row's booking time in epoch milliseconds and its
    amount as a 64-bit integer, NULL where the text cannot be converted."""
    schema = ledger.schema
    booked = epoch_millis("booked_time", schema["booked_time"].dataType, zone)
    amount = strict_long("amount", schema["amount"].dataType)
    return (ledger.select("id", booked.alias("booked_ms"), amount.alias("amount_value"))
            .dropDuplicates(["id"])
            .withColumns({"time_ok": F.col("booked_ms").isNotNull(),
                          "amount_ok": F.col("amount_value").isNotNull()}))


def refunded_pay_nos(ledger: DataFrame) -> DataFrame:
    """The distinct payment numbers that have a blocking refund row."""
    return ledger.where(blocking_refund() & F.col("pay_no").isNotNull()).select("pay_no").distinct()


def repeated_first_topups(ledger: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Accepted first top-ups of wallets with an earlier paid top-up under
    another payment number, and that earlier row. A wallet's earliest top-up is
    its lowest-id paid one, whatever its label or later refunds."""
    accepted = require_key(eligible_topups(require_key(ledger, "pay_no"), ["pay_no", "wallet_no", "id"]), "wallet_no")
    earliest = (require_key(ledger, "wallet_no").where((F.col("pay_status") == PAID) & (F.col("operate_type") == TOP_UP))
                .groupBy("wallet_no").agg(F.min("id").alias("first_id"), F.min_by("pay_no", "id").alias("first_pay_no")))
    return (lookup_join(accepted, earliest, "wallet_no", "inner", spread_by=["pay_no"], hot_key_rows=hot_key_rows)
            .where(~F.col("pay_no").eqNullSafe(F.col("first_pay_no")))
            .select("pay_no", "wallet_no", "id", "first_id", "first_pay_no"))
