"""Reference SQL (DuckDB dialect) for the jobs, over views named after the
source tables. Tests run these in DuckDB and compare with the Spark jobs.

They state each result the plain way (window functions, correlated
subqueries, ``SELECT DISTINCT``) rather than the way the Spark plans compute
it, so an agreement checks the plans' shortcuts.
"""

from __future__ import annotations

# Shared pieces, composed into the per-job statements below.
_BLOCKING = "coalesce(operate_type = 4 AND refund_status IN (0, 1, 2), false)"

_TEXT_MILLIS = """CASE WHEN {c} IS NULL OR {c} = '' OR starts_with({c}, '0000-00-00') THEN 0
         WHEN regexp_full_match(substr({c}, 1, 19),
                                '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN epoch_ms(try_strptime(substr({c}, 1, 19), '%Y-%m-%d %H:%M:%S')) - 28800000
    END"""

_STRICT_LONG = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"

_ELIGIBLE = f"""
ledger AS (SELECT DISTINCT * FROM wallet_account_record),
ledger_groups AS (
  SELECT pay_no, min(id) AS first_id, bool_or({_BLOCKING}) AS refunded
  FROM wallet_account_record GROUP BY pay_no),
eligible AS (
  SELECT l.* FROM ledger l JOIN ledger_groups g ON l.id = g.first_id
  WHERE NOT g.refunded AND l.pay_status = 2 AND l.operate_type = 1 AND l.operate_des = '首次充值'),
owners AS (
  SELECT wallet_no, max(id) AS owner_id, count(*) AS users
  FROM user_account WHERE wallet_no IS NOT NULL GROUP BY wallet_no)"""

_TOPUP = _ELIGIBLE + f""",
topup_candidates AS (
  SELECT e.id AS source_id, e.pay_no, o.owner_id,
         {_TEXT_MILLIS.format(c='e.booked_time')} AS payTime,
         {_STRICT_LONG.format(c='e.amount')} AS costCount
  FROM eligible e JOIN owners o ON o.wallet_no = e.wallet_no
  WHERE e.pay_no IS NOT NULL AND e.pay_no <> ''),
topup_docs AS (
  SELECT pay_no AS doc_id, CAST(NULL AS VARCHAR) AS applicationId,
         CAST(owner_id AS VARCHAR) AS userId, costCount, 1 AS costType, payTime,
         pay_no AS tradeNo, 0 AS status, 'wallet_account_record' AS form, '1' AS version
  FROM topup_candidates WHERE payTime IS NOT NULL AND costCount IS NOT NULL)"""

_PAYMENT = """
payment_candidates AS (
  SELECT DISTINCT id AS source_id,
         coalesce(nullif(trade_no, ''), 'pay_record:' || CAST(id AS VARCHAR)) AS doc_id,
         trade_no, CAST(user_id AS VARCHAR) AS userId,
         CASE WHEN pay_time IS NULL THEN 0
              ELSE epoch_ms(date_trunc('second', pay_time)) - 28800000 END AS payTime,
         fee_amount AS costCount
  FROM pay_record WHERE pay_biz = 4 AND status = 2),
payment_docs AS (
  SELECT doc_id, CAST(NULL AS VARCHAR) AS applicationId, userId, costCount, 1 AS costType,
         payTime, trade_no AS tradeNo, 0 AS status, 'pay_record' AS form, '1' AS version
  FROM payment_candidates WHERE costCount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY source_id DESC) = 1)"""

_INVOICE = "WITH" + _TOPUP + "," + _PAYMENT + """,
invoice_docs AS (
  SELECT * FROM topup_docs t WHERE NOT EXISTS (SELECT 1 FROM payment_docs p WHERE p.doc_id = t.doc_id)
  UNION ALL SELECT * FROM payment_docs),
backfill AS (
  SELECT * FROM invoice_index i WHERE NOT EXISTS (SELECT 1 FROM invoice_docs d WHERE d.doc_id = i.doc_id)
  UNION ALL SELECT * FROM invoice_docs),
rejects AS (
  SELECT 'wallet_account_record' AS form, source_id,
         CASE WHEN payTime IS NULL THEN 'bad_time' ELSE 'bad_amount' END AS reason
  FROM topup_candidates WHERE payTime IS NULL OR costCount IS NULL
  UNION ALL
  SELECT 'pay_record', source_id, CASE WHEN payTime IS NULL THEN 'bad_time' ELSE 'bad_amount' END
  FROM payment_candidates WHERE payTime IS NULL OR costCount IS NULL)
"""

_DIRECTORY = """WITH directory AS (
  SELECT CAST(id AS VARCHAR) AS doc_id, CAST(id AS VARCHAR) AS userId, wallet_no AS walletNo
  FROM user_account WHERE wallet_no <> '')
"""

WALLET_DIRECTORY_SQL = _DIRECTORY + "SELECT * FROM directory"

WALLET_DIRECTORY_BACKFILL_SQL = _DIRECTORY + """
SELECT * FROM wallet_user_index w WHERE NOT EXISTS (SELECT 1 FROM directory d WHERE d.doc_id = w.doc_id)
UNION ALL SELECT * FROM directory"""

WALLET_DIRECTORY_CHANGES_SQL = _DIRECTORY + """
SELECT d.doc_id,
       CASE WHEN w.doc_id IS NULL THEN 'insert'
            WHEN d.userId IS NOT DISTINCT FROM w.userId AND d.walletNo IS NOT DISTINCT FROM w.walletNo
              THEN 'same' ELSE 'update' END AS action,
       w.walletNo AS old_wallet
FROM directory d LEFT JOIN wallet_user_index w ON w.doc_id = d.doc_id"""

STALE_WALLET_DIRECTORY_SQL = _DIRECTORY + """
SELECT w.doc_id, w.walletNo,
       CASE WHEN EXISTS (SELECT 1 FROM user_account u WHERE CAST(u.id AS VARCHAR) = w.doc_id)
            THEN 'no_wallet' ELSE 'no_user' END AS reason
FROM wallet_user_index w WHERE NOT EXISTS (SELECT 1 FROM directory d WHERE d.doc_id = w.doc_id)"""

WALLET_OWNER_SQL = """
SELECT wallet_no, max(id) AS owner_id, count(*) AS users
FROM user_account WHERE wallet_no IS NOT NULL GROUP BY wallet_no"""

SHARED_WALLETS_SQL = """
SELECT wallet_no, count(*) AS users, max(id) AS owner_id,
       list(id ORDER BY id)[1:count(*) - 1] AS other_ids
FROM user_account WHERE wallet_no <> '' GROUP BY wallet_no HAVING count(*) >= 2"""

USER_PAGES_SQL = """
SELECT id, wallet_no, CAST((row_number() OVER (ORDER BY id) - 1) // 10000 AS INTEGER) AS page
FROM user_account"""

USER_ACCOUNT_COUNT_SQL = "SELECT count(*) AS count FROM user_account"

TOPUP_INVOICES_SQL = "WITH" + _TOPUP + "\nSELECT * FROM topup_docs"

_LOOSE = "rtrim(translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')"

TOPUP_INVOICES_COLLATED_SQL = f"""
WITH owners AS (
  SELECT {_LOOSE.format(c='wallet_no')} AS wallet, max(id) AS owner_id FROM user_account GROUP BY wallet),
payments AS (
  SELECT *, row_number() OVER (PARTITION BY {_LOOSE.format(c='pay_no')} ORDER BY id) AS place,
         bool_or({_BLOCKING}) OVER (PARTITION BY {_LOOSE.format(c='pay_no')}) AS refunded
  FROM wallet_account_record),
candidates AS (
  SELECT pay_no, owner_id, {_TEXT_MILLIS.format(c='booked_time')} AS payTime, {_STRICT_LONG.format(c='amount')} AS costCount
  FROM payments JOIN owners ON wallet = {_LOOSE.format(c='wallet_no')}
  WHERE place = 1 AND NOT refunded AND pay_status = 2 AND operate_type = 1 AND pay_no <> ''
    AND {_LOOSE.format(c='operate_des')} = '首次充值')
SELECT pay_no AS doc_id, CAST(NULL AS VARCHAR) AS applicationId, CAST(owner_id AS VARCHAR) AS userId, costCount,
       1 AS costType, payTime, pay_no AS tradeNo, 0 AS status, 'wallet_account_record' AS form, '1' AS version
FROM candidates WHERE payTime IS NOT NULL AND costCount IS NOT NULL"""

LEDGER_LAST_PAGE_SQL = """
SELECT * EXCLUDE page FROM (
  SELECT *, (row_number() OVER (ORDER BY id) - 1) // 10000 AS page FROM wallet_account_record)
WHERE page = (SELECT (count(*) - 1) // 10000 FROM wallet_account_record)"""

PAYMENT_INVOICES_SQL = "WITH" + _PAYMENT + "\nSELECT * FROM payment_docs"

INVOICE_DOCUMENTS_SQL = _INVOICE + "SELECT * FROM invoice_docs"

INVOICE_BACKFILL_SQL = _INVOICE + "SELECT * FROM backfill"

INVOICE_BACKFILL_STRICT_SQL = _INVOICE + """
SELECT * FROM invoice_index WHERE (SELECT count(*) FROM rejects) > 0
UNION ALL SELECT * FROM backfill WHERE (SELECT count(*) FROM rejects) = 0"""

INVOICE_REJECTS_SQL = _INVOICE + "SELECT * FROM rejects"

INVOICE_FEED_SUMMARY_SQL = _INVOICE + """
SELECT 'wallet_account_record' AS form, count(DISTINCT source_id) AS candidates,
       count(DISTINCT CASE WHEN payTime IS NULL THEN source_id END) AS bad_time,
       count(DISTINCT CASE WHEN payTime IS NOT NULL AND costCount IS NULL THEN source_id END) AS bad_amount,
       (SELECT count(*) FROM topup_docs) AS documents
FROM topup_candidates
UNION ALL
SELECT 'pay_record', count(DISTINCT source_id),
       count(DISTINCT CASE WHEN payTime IS NULL THEN source_id END),
       count(DISTINCT CASE WHEN payTime IS NOT NULL AND costCount IS NULL THEN source_id END),
       (SELECT count(*) FROM payment_docs)
FROM payment_candidates"""

INVOICE_ID_CLASHES_SQL = _INVOICE + """
SELECT t.doc_id, t.userId AS topup_user, t.costCount AS topup_cost,
       p.userId AS payment_user, p.costCount AS payment_cost
FROM topup_docs t JOIN payment_docs p ON p.doc_id = t.doc_id"""

INVOICE_CHANGE_SET_SQL = _INVOICE + """
SELECT d.doc_id,
       CASE WHEN i.doc_id IS NULL THEN 'insert'
            WHEN d.applicationId IS NOT DISTINCT FROM i.applicationId
             AND d.userId IS NOT DISTINCT FROM i.userId
             AND d.costCount IS NOT DISTINCT FROM i.costCount
             AND d.costType IS NOT DISTINCT FROM i.costType
             AND d.payTime IS NOT DISTINCT FROM i.payTime
             AND d.tradeNo IS NOT DISTINCT FROM i.tradeNo
             AND d.status IS NOT DISTINCT FROM i.status
             AND d.form IS NOT DISTINCT FROM i.form
             AND d.version IS NOT DISTINCT FROM i.version THEN 'same'
            ELSE 'update' END AS action
FROM invoice_docs d LEFT JOIN invoice_index i ON i.doc_id = d.doc_id"""

INVOICE_OVERWRITE_LOSSES_SQL = _INVOICE + """
SELECT i.doc_id, i.status AS old_status, i.applicationId AS old_application_id, d.form AS new_form
FROM invoice_index i JOIN invoice_docs d ON d.doc_id = i.doc_id
WHERE i.status IS DISTINCT FROM 0 OR i.applicationId IS NOT NULL"""

INVOICE_RECONCILIATION_SQL = _INVOICE + """
SELECT form, count(*) AS documents, CAST(sum(costCount) AS BIGINT) AS cost_total
FROM backfill GROUP BY form"""

PENDING_INVOICE_TOTALS_SQL = _INVOICE + """
SELECT userId, count(*) AS documents, CAST(sum(costCount) AS BIGINT) AS cost_total
FROM backfill WHERE status = 0 AND userId IS NOT NULL GROUP BY userId"""

INVOICE_UNKNOWN_USERS_SQL = _INVOICE + """
SELECT d.doc_id, d.userId, d.form FROM invoice_docs d
WHERE NOT EXISTS (SELECT 1 FROM user_account u WHERE CAST(u.id AS VARCHAR) = d.userId)"""

INVOICE_NONPOSITIVE_AMOUNTS_SQL = _INVOICE + """
SELECT doc_id, userId, costCount, form FROM invoice_docs WHERE costCount <= 0"""

STALE_REFUNDED_INVOICES_SQL = f"""
SELECT doc_id, status, applicationId, costCount FROM invoice_index i
WHERE form = 'wallet_account_record'
  AND EXISTS (SELECT 1 FROM wallet_account_record w WHERE w.pay_no = i.doc_id AND {_BLOCKING})"""

LEDGER_REFUND_COUNTS_SQL = f"""
SELECT pay_no, count(DISTINCT id) AS refunds FROM wallet_account_record
WHERE {_BLOCKING} GROUP BY pay_no"""

UNREFUNDED_LEDGER_ROWS_SQL = f"""
SELECT DISTINCT * FROM wallet_account_record w
WHERE NOT EXISTS (SELECT 1 FROM wallet_account_record r
                  WHERE r.pay_no IS NOT DISTINCT FROM w.pay_no
                    AND coalesce(r.operate_type = 4 AND r.refund_status IN (0, 1, 2), false))"""

LEDGER_FIRST_ROWS_SQL = """
SELECT DISTINCT w.* FROM wallet_account_record w
JOIN (SELECT pay_no, min(id) AS pick FROM wallet_account_record GROUP BY pay_no) g ON w.id = g.pick"""

LEDGER_LATEST_ROWS_SQL = """
SELECT DISTINCT w.* FROM wallet_account_record w
JOIN (SELECT pay_no, max(id) AS pick FROM wallet_account_record GROUP BY pay_no) g ON w.id = g.pick"""

ELIGIBLE_TOPUPS_SQL = "WITH" + _ELIGIBLE + "\nSELECT * FROM eligible"

TOPUP_ELIGIBLE_COUNT_SQL = "WITH" + _ELIGIBLE + "\nSELECT count(*) AS count FROM eligible"

TOPUP_JOIN_COUNT_SQL = "WITH" + _ELIGIBLE + """
SELECT CAST(count(*) AS BIGINT) AS pairs FROM eligible e JOIN user_account u ON u.wallet_no = e.wallet_no"""

TOPUP_OWNER_FANOUT_SQL = "WITH" + _ELIGIBLE + """
SELECT e.pay_no, count(*) AS owners, max(u.id) AS user_id
FROM eligible e JOIN user_account u ON u.wallet_no = e.wallet_no
WHERE e.pay_no <> '' GROUP BY e.pay_no HAVING count(*) >= 2"""

ORPHAN_TOPUPS_SQL = "WITH" + _ELIGIBLE + """
SELECT e.pay_no, e.wallet_no, e.id FROM eligible e
WHERE e.pay_no <> '' AND NOT EXISTS (SELECT 1 FROM user_account u WHERE u.wallet_no = e.wallet_no)"""

LEDGER_WITH_OWNER_SQL = """
SELECT DISTINCT w.id, u.id AS user_id, w.wallet_no
FROM wallet_account_record w JOIN user_account u ON u.wallet_no = w.wallet_no"""

LEDGER_TYPED_VALUES_SQL = f"""
SELECT DISTINCT id, booked_ms, amount_value,
       booked_ms IS NOT NULL AS time_ok, amount_value IS NOT NULL AS amount_ok
FROM (SELECT id, {_TEXT_MILLIS.format(c='booked_time')} AS booked_ms,
             {_STRICT_LONG.format(c='amount')} AS amount_value
      FROM wallet_account_record)"""

PAYMENT_TYPED_VALUES_SQL = """
SELECT DISTINCT id,
       CASE WHEN pay_time IS NULL THEN 0
            ELSE epoch_ms(date_trunc('second', pay_time)) - 28800000 END AS pay_ms,
       fee_amount AS fee_value, CAST(user_id AS VARCHAR) AS user_text
FROM pay_record"""

PAYMENT_LATEST_PER_TRADE_SQL = """
SELECT DISTINCT p.* FROM pay_record p
JOIN (SELECT trade_no, max(id) AS pick FROM pay_record GROUP BY trade_no) g ON p.id = g.pick"""

PAYMENT_ELIGIBLE_COUNT_SQL = """
SELECT count(DISTINCT id) AS count FROM pay_record WHERE pay_biz = 4 AND status = 2"""

DUPLICATE_TRADE_NUMBERS_SQL = """
SELECT trade_no, count(DISTINCT id) AS row_count,
       max(CASE WHEN fee_amount IS NOT NULL THEN id END) AS kept_id
FROM pay_record WHERE pay_biz = 4 AND status = 2 AND trade_no <> ''
GROUP BY trade_no HAVING count(DISTINCT id) >= 2"""


REPEATED_FIRST_TOPUPS_SQL = "WITH" + _ELIGIBLE + """
SELECT e.pay_no, e.wallet_no, e.id, f.id AS first_id, f.pay_no AS first_pay_no
FROM eligible e JOIN ledger f ON f.wallet_no = e.wallet_no
WHERE e.pay_no <> '' AND e.wallet_no <> '' AND f.pay_no IS DISTINCT FROM e.pay_no
  AND f.id = (SELECT min(id) FROM wallet_account_record w
              WHERE w.wallet_no = e.wallet_no AND w.pay_status = 2 AND w.operate_type = 1)"""

INVOICE_REFUND_MARKING_SQL = _INVOICE + f"""
SELECT * REPLACE (CASE WHEN form = 'wallet_account_record' AND doc_id IN (
         SELECT pay_no FROM wallet_account_record WHERE pay_no IS NOT NULL AND {_BLOCKING}) THEN 9 ELSE status END AS status)
FROM backfill"""

INVOICE_BACKFILL_RUN_REPORT_SQL = INVOICE_FEED_SUMMARY_SQL.replace("AS documents\n", """AS documents,
       (SELECT count(*) FROM invoice_docs WHERE form = 'wallet_account_record') AS written
""").replace("payment_docs)\nFROM", """payment_docs),
       (SELECT count(*) FROM invoice_docs WHERE form = 'pay_record')
FROM""")

INVOICE_BACKFILL_INCREMENTAL_SQL = _INVOICE + """,
changed AS (
  SELECT pay_no AS doc_id FROM wallet_account_record WHERE create_time >= TIMESTAMP '2023-01-01'
  UNION SELECT coalesce(nullif(trade_no, ''), 'pay_record:' || CAST(id AS VARCHAR)) FROM pay_record
  WHERE create_time >= TIMESTAMP '2023-01-01'),
new_docs AS (SELECT * FROM invoice_docs WHERE doc_id IN (SELECT doc_id FROM changed WHERE doc_id IS NOT NULL))
SELECT * FROM new_docs
UNION ALL SELECT * FROM invoice_index i WHERE NOT EXISTS (SELECT 1 FROM new_docs d WHERE d.doc_id = i.doc_id)"""


def _backfill_until(end: str, found: str) -> str:
    """A backfill over the rows stored before ``end``, upon the collection ``found``."""
    return f"""
WITH wallet_account_record AS (SELECT * FROM main.wallet_account_record WHERE create_time < TIMESTAMP '{end}'),
pay_record AS (SELECT * FROM main.pay_record WHERE create_time < TIMESTAMP '{end}'),
invoice_index AS ({found}),""" + _INVOICE.removeprefix("WITH") + "SELECT * FROM backfill"


INVOICE_BACKFILL_YEARLY_RUNS_SQL = _backfill_until("9999-01-01", _backfill_until(
    "2023-01-01", _backfill_until("2022-01-01", "SELECT * FROM main.invoice_index")))


def _delivery(documents: str, index: str) -> str:
    """Follow each document from attempt to attempt, as a sender would."""
    return f""",
answers AS (
  SELECT * FROM search_responses WHERE _index = '{index}'
  QUALIFY row_number() OVER (PARTITION BY _id, attempt ORDER BY response_id) = 1),
sent AS (
  SELECT a._id, a.attempt, a.status, a.error FROM {documents} d JOIN answers a ON a._id = d.doc_id AND a.attempt = 1
  UNION ALL
  SELECT a._id, a.attempt, a.status, a.error FROM sent s JOIN answers a ON a._id = s._id AND a.attempt = s.attempt + 1
  WHERE s.status = 429 OR s.status BETWEEN 500 AND 599)
SELECT d.doc_id AS _id,
       CASE WHEN s._id IS NULL OR s.status = 429 OR s.status BETWEEN 500 AND 599 THEN 'failed'
            WHEN s.status BETWEEN 200 AND 299 THEN 'delivered' ELSE 'refused' END AS outcome,
       coalesce(s.attempt, 0) AS attempts, s.status, s.error
FROM {documents} d LEFT JOIN (
  SELECT * FROM sent QUALIFY row_number() OVER (PARTITION BY _id ORDER BY attempt DESC) = 1) s ON s._id = d.doc_id"""


INVOICE_INDEX_DELIVERY_REPLAY_SQL = (
    _INVOICE.replace("WITH", "WITH RECURSIVE", 1) + _delivery("invoice_docs", "invoice"))

WALLET_DIRECTORY_DELIVERY_REPLAY_SQL = (
    _DIRECTORY.replace("WITH", "WITH RECURSIVE", 1) + _delivery("directory", "wallet_user_id"))
