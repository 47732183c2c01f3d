"""Queries that a source database runs itself, for extracts of their results."""

from __future__ import annotations

from docfill.schemas import BLOCKING_REFUND_STATES, FIRST_TOP_UP_LABEL, PAID, REFUND, TOP_UP

# How to write text so that a database compares it byte for byte, by the start
# of its URL. Others are taken to compare text so anyway.
EXACT_TEXT = {
    "jdbc:mysql": "CAST({} AS BINARY)",
    "jdbc:mariadb": "CAST({} AS BINARY)",
    "jdbc:derby": "{} || '.'",   # otherwise ignores trailing spaces
}


def topup_query(url: str, quote: str = "", ledger: str = "wallet_account_record", users: str = "user_account") -> str:
    """The top-up job's query: each accepted first top-up (its payment's lowest-id
    row) with every owner of its wallet, as ``pay_no, user_id, amount,
    booked_time`` and ``payment``, the grouping key to read the result in ranges of.

    Text is grouped and compared byte for byte. Comparing it as it is as well
    lets the database use its indexes and skip groups out of range.
    """
    pattern = next((p for start, p in EXACT_TEXT.items() if url.startswith(start)), "{}")

    def c(name: str, of: str = "") -> str:
        return f"{of}{quote}{name}{quote}"

    def exact(text: str) -> str:
        return pattern.format(text)

    states = ", ".join(map(str, BLOCKING_REFUND_STATES))
    return f"""
        SELECT f.pay_no AS {c("pay_no")}, {c("id", "u.")} AS {c("user_id")}, f.amount AS {c("amount")},
               f.booked_time AS {c("booked_time")}, f.payment AS {c("payment")}
        FROM (SELECT DISTINCT {c("id", "l.")} AS id, {c("pay_no", "l.")} AS pay_no, {c("wallet_no", "l.")} AS wallet_no,
                     {c("amount", "l.")} AS amount, {c("booked_time", "l.")} AS booked_time, g.payment AS payment
              FROM {ledger} l
              JOIN (SELECT payment, exact_no, MIN(id) AS first_id
                    FROM (SELECT {c("pay_no")} AS payment, {exact(c("pay_no"))} AS exact_no, {c("id")} AS id,
                                 CASE WHEN {c("operate_type")} = {REFUND} AND {c("refund_status")} IN ({states})
                                      THEN 1 ELSE 0 END AS refund
                          FROM {ledger}) r
                    GROUP BY payment, exact_no HAVING SUM(refund) = 0) g ON {c("id", "l.")} = g.first_id
              WHERE {c("pay_status", "l.")} = {PAID} AND {c("operate_type", "l.")} = {TOP_UP}
                AND {exact(c("operate_des", "l."))} = {exact(f"'{FIRST_TOP_UP_LABEL}'")}) f
        JOIN {users} u ON {c("wallet_no", "u.")} = f.wallet_no AND {exact(c("wallet_no", "u."))} = {exact("f.wallet_no")}"""
