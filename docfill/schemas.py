"""Declared schemas of the source tables and the document collections.

Nothing is inferred: every reader checks the stored schema against these
declarations before a job touches the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --- source tables ---------------------------------------------------------

USER_ACCOUNT = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("wallet_no", T.StringType()),
    T.StructField("nick_name", T.StringType()),
    T.StructField("register_time", T.TimestampNTZType()),
    T.StructField("account_state", T.IntegerType()),
])

WALLET_ACCOUNT_RECORD = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("pay_no", T.StringType()),
    T.StructField("wallet_no", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("booked_time", T.StringType()),
    T.StructField("pay_status", T.IntegerType()),
    T.StructField("operate_type", T.IntegerType()),
    T.StructField("operate_des", T.StringType()),
    T.StructField("refund_status", T.IntegerType()),
    T.StructField("remark", T.StringType()),
    T.StructField("create_time", T.TimestampNTZType(), False),
])

# Ledger rows of earlier years, merged from older systems.
WALLET_ACCOUNT_ARCHIVE = T.StructType([
    f for f in WALLET_ACCOUNT_RECORD.fields if f.name in ("id", "pay_no", "wallet_no", "amount", "booked_time")])

PAY_RECORD = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("trade_no", T.StringType()),
    T.StructField("fee_amount", T.LongType()),
    T.StructField("pay_time", T.TimestampNTZType()),
    T.StructField("pay_biz", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("channel", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("create_time", T.TimestampNTZType(), False),
])

# --- document collections --------------------------------------------------

INVOICE = T.StructType([
    T.StructField("doc_id", T.StringType(), False),
    T.StructField("applicationId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("costCount", T.LongType()),
    T.StructField("costType", T.IntegerType()),
    T.StructField("payTime", T.LongType()),
    T.StructField("tradeNo", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("form", T.StringType()),
    T.StructField("version", T.StringType()),
])

WALLET_USER = T.StructType([
    T.StructField("doc_id", T.StringType(), False),
    T.StructField("userId", T.StringType()),
    T.StructField("walletNo", T.StringType()),
])

# What a search service answered to each document of each bulk request.
SEARCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("_index", T.StringType()),
    T.StructField("_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

REJECTS = T.StructType([
    T.StructField("form", T.StringType(), False),
    T.StructField("source_id", T.LongType(), False),
    T.StructField("reason", T.StringType(), False),
])

TABLES = {
    "user_account": USER_ACCOUNT,
    "wallet_account_record": WALLET_ACCOUNT_RECORD,
    "wallet_account_archive": WALLET_ACCOUNT_ARCHIVE,
    "pay_record": PAY_RECORD,
    "invoice_index": INVOICE,
    "wallet_user_index": WALLET_USER,
    "search_responses": SEARCH_RESPONSES,
}

# Columns that a source table may lack, as the invoice and directory jobs don't read them.
UNUSED_COLUMNS = {
    "user_account": ("nick_name", "register_time", "account_state"),
    "wallet_account_record": ("remark", "create_time"),
    "pay_record": ("channel", "subject", "create_time"),
}

# Columns whose unreadable values are rejected row by row.
AMOUNTS = ("amount", "fee_amount")

INVOICE_FIELDS = [f.name for f in INVOICE.fields]
INVOICE_BODY_FIELDS = [n for n in INVOICE_FIELDS if n != "doc_id"]
WALLET_USER_FIELDS = [f.name for f in WALLET_USER.fields]

# --- collection names and codes --------------------------------------------

INVOICE_INDEX = "invoice"
WALLET_USER_INDEX = "wallet_user_id"

# Source zone of all stored wall-clock times.
DEFAULT_ZONE = "+08:00"

# Rows per bulk request, and per page of a paged extract.
BATCH_SIZE = 10000

# Ledger codes: paid status, top-up and refund operations, the refund states
# that block an invoice, and the stored label of a first top-up.
PAID = 2
TOP_UP = 1
REFUND = 4
BLOCKING_REFUND_STATES = (0, 1, 2)
FIRST_TOP_UP_LABEL = "首次充值"

# pay_record codes: the invoiceable business type and the paid status.
INVOICEABLE_BIZ = 4
PAYMENT_PAID = 2

# Constant fields stamped on every new invoice document: cost type 1 (service
# fee), status 0 (awaiting invoice) and version "1".
COST_TYPE_SERVICE_FEE = 1
STATUS_AWAITING_INVOICE = 0
STATUS_REFUNDED = 9
DOCUMENT_VERSION = "1"

FORM_LEDGER = "wallet_account_record"
FORM_PAYMENT = "pay_record"

# Reasons a source row is set aside instead of becoming a document.
BAD_TIME = "bad_time"
BAD_AMOUNT = "bad_amount"
