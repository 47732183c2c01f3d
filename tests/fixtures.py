"""A hand-sized set of source tables with every edge case the jobs handle.

The rows are made up for the tests. Ledger and payment ids double as the
storage order.
"""

import datetime as dt

from docfill.schemas import PAY_RECORD, USER_ACCOUNT, WALLET_ACCOUNT_RECORD

T = "2023-03-07 10:00:00"
T_MS = 1678154400000  # T at +08:00
STORED = dt.datetime(2023, 3, 8)
FIRST = "首次充值"

USERS = [(1, "W1"), (2, "W2"), (3, "W2"), (4, None), (5, "")]

LEDGER = [  # id, pay_no, wallet_no, amount, booked_time, pay_status, operate_type, operate_des, refund_status
    (1, "A", "W1", "100", T, 2, 1, FIRST, None),      # plain
    (2, "B", "W1", "200", T, 2, 1, FIRST, None),
    (3, "B", "W1", "200", T, 2, 4, "退款", 0),         # blocking refund removes B
    (4, "C", "W1", "300", T, 2, 1, FIRST, None),
    (5, "C", "W1", "300", T, 2, 4, "退款", 3),         # failed refund: C stays
    (6, "D", "W1", "400", None, 2, 1, FIRST, None),   # no time: payTime 0
    (7, "D", "W1", "400", T, 2, 4, "退款", None),      # refund state unknown: D stays
    (8, "E", "W1", "500", T, 1, 1, FIRST, None),      # pending first row stands for E
    (9, "E", "W1", "500", T, 2, 1, FIRST, None),
    (10, "F", "W2", "600", T, 2, 1, FIRST, None),     # two owners: highest id wins
    (11, "G", "W9", "700", T, 2, 1, FIRST, None),     # no owner
    (12, None, "W1", "1", T, 2, 1, FIRST, None),
    (13, "", "W1", "1", T, 2, 1, FIRST, None),
    (14, "H", "W1", "12.50", T, 2, 1, FIRST, None),   # bad amount
    (15, "I", "W1", "1", "n/a", 2, 1, FIRST, None),   # bad time
    (16, "J", "W1", "1", T, 2, 1, "充值", None),        # not a first top-up
    (17, "K", "", "800", T, 2, 1, FIRST, None),       # '' joins ''
    (18, "L", "W1", "900", T, 2, 1, FIRST + " ", None),  # label with a space fails
    (19, "M", "W1", "5", "2023-03-07 10:00:00.8", 2, 1, FIRST, None),  # fraction dropped
    (19, "M", "W1", "5", "2023-03-07 10:00:00.8", 2, 1, FIRST, None),  # stored twice
]

PAYMENTS = [  # id, user_id, trade_no, fee_amount, pay_time, pay_biz, status
    (1, 1, "X", 50, dt.datetime(2023, 3, 7, 10, 0, 0, 987000), 4, 2),  # fraction dropped
    (2, 1, "Y", 60, dt.datetime(2023, 3, 7, 10), 4, 2),
    (3, 2, "Y", 61, None, 4, 2),                                      # replaces the row above
    (4, 1, None, 70, dt.datetime(2023, 3, 7, 10), 4, 2),              # no key
    (5, 2, "A", 80, dt.datetime(2023, 3, 7, 10), 4, 2),               # clashes with top-up A
    (6, 1, "Z", 90, dt.datetime(2023, 3, 7, 10), 3, 2),
    (7, 1, "V", 90, dt.datetime(2023, 3, 7, 10), 4, 1),
    (8, 1, "U", None, dt.datetime(2023, 3, 7, 10), 4, 2),             # bad amount
    (9, None, "S", 10, None, 4, 2),
    (9, None, "S", 10, None, 4, 2),                                   # stored twice
]


def users(spark):
    rows = [(i, w, None, STORED, 0) for i, w in USERS]
    return spark.createDataFrame(rows, USER_ACCOUNT)


def ledger(spark):
    rows = [r + (None, STORED) for r in LEDGER]
    return spark.createDataFrame(rows, WALLET_ACCOUNT_RECORD)


def payments(spark):
    rows = [r + ("card", "subject", STORED) for r in PAYMENTS]
    return spark.createDataFrame(rows, PAY_RECORD)
