"""JDBC extraction against an in-process Derby database (no server)."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from docfill.sources.jdbc import cut_points, jdbc_scan, key_bounds, partitioned_scan, ranged_scan
from docfill.sources.tables import SchemaMismatch, as_declared

# Made-up rows: NULL keys, gaps in the key, '', spaces, newlines and non-ASCII text.
ROWS = [
    (None, "null key", dt.datetime(2023, 1, 1, 0, 0, 0, 123000)),
    (-5, "", None),
    (1, " lead and trail ", dt.datetime(2023, 1, 1, 8)),
    (2, "line\nbreak", dt.datetime(2023, 1, 1, 8)),
    (2, "line\nbreak", dt.datetime(2023, 1, 1, 8)),
    (10**15, "首次充值　", dt.datetime(2022, 2, 28, 23, 59, 59)),
    (10**15 + 7, None, dt.datetime(2021, 1, 1)),
]


def derby(spark, rows, schema, table):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"
    spark.createDataFrame(rows, schema).write.format("jdbc").option("url", url) \
        .option("dbtable", table).save()
    return url


def multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_scan_round_trip(spark):
    schema = "k BIGINT, txt STRING, ts TIMESTAMP_NTZ"
    url = derby(spark, ROWS, schema, "t")
    back = jdbc_scan(spark, url, table="t")
    assert back.schema.simpleString() == "struct<k:bigint,txt:string,ts:timestamp_ntz>"
    assert multiset(back) == multiset(spark.createDataFrame(ROWS, schema))


def test_partitioned_scan_reads_every_row_once(spark):
    schema = "k BIGINT, txt STRING, ts TIMESTAMP_NTZ"
    url = derby(spark, ROWS, schema, "t")
    bounds = key_bounds(spark, url, "t", '"k"')
    assert (bounds.lower, bounds.upper, bounds.rows) == (-5, 10**15 + 7, 7)
    back = partitioned_scan(spark, url, "t", "k", rows_per_partition=2, quoted_key='"k"')
    assert back.rdd.getNumPartitions() == 4
    assert multiset(back) == multiset(spark.createDataFrame(ROWS, schema))


def test_partitioned_scan_of_an_empty_table(spark):
    url = derby(spark, [], "k BIGINT, txt STRING", "e")
    assert partitioned_scan(spark, url, "e", "k", quoted_key='"k"').count() == 0


def test_query_filters_in_the_database(spark, capsys):
    url = derby(spark, [(1, 4, 2), (2, 4, 1), (3, None, 2), (4, 4, 2), (4, 4, 2)],
                "id BIGINT, pay_biz INT, status INT", "p")
    df = jdbc_scan(spark, url, query='SELECT "id" FROM p WHERE "pay_biz" = 4 AND "status" = 2')
    assert sorted(r["id"] for r in df.collect()) == [1, 4, 4]
    jdbc_scan(spark, url, table="p").where(F.col("status") == 2).explain()
    assert "PushedFilters: [*IsNotNull(status), *EqualTo(status,2)]" in capsys.readouterr().out


def test_balanced_scan_follows_the_data(spark):
    # Made-up ids: a dense hot range, a huge gap, a sparse tail and NULL keys.
    ids = list(range(1000, 1600)) + [10**15 + i * 10**9 for i in range(50)] + [None, None]
    rows = [(i, f"r{n}") for n, i in enumerate(ids)]
    url = derby(spark, rows, "k BIGINT, txt STRING", "b")
    plain = partitioned_scan(spark, url, "b", "k", rows_per_partition=100, quoted_key='"k"')
    balanced = partitioned_scan(spark, url, "b", "k", rows_per_partition=100, quoted_key='"k"', balance=True)
    want = multiset(spark.createDataFrame(rows, "k BIGINT, txt STRING"))
    assert multiset(plain) == want and multiset(balanced) == want
    sizes = [r["n"] for r in balanced.groupBy(F.spark_partition_id().alias("p")).agg(
        F.count(F.lit(1)).alias("n")).collect()]
    plain_sizes = [r["n"] for r in plain.groupBy(F.spark_partition_id().alias("p")).agg(
        F.count(F.lit(1)).alias("n")).collect()]
    assert max(plain_sizes) >= 600          # the stride puts the hot range in one task
    assert sorted(sizes) == [2, 50] + [100] * 6  # NULL keys in a range of their own


def text_table(spark, values):
    """A table of made-up text keys that the database can compare."""
    url = derby(spark, [(v,) for v in values], "k STRING", "stored")
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    run = connection.createStatement()
    run.execute('CREATE TABLE t ("k" VARCHAR(100))')
    run.execute('INSERT INTO t SELECT CAST("k" AS VARCHAR(100)) FROM stored')
    connection.close()
    return url


def test_ranges_of_text_keys_hold_every_row_once(spark):
    values = ["", " ", "a", "a ", "A", "it's", "b\\", "\n", "é", "首次充值", None, None] + ["same"] * 7 + [f"k{i}" for i in range(40)]
    url = text_table(spark, values)
    found = ranged_scan(spark, url, "k", query='SELECT "k" FROM t', quoted_key='"k"', rows_per_range=5, range_column="part")
    assert sorted(map(str, (r.k for r in found.collect()))) == sorted(map(str, values))
    sizes = {r.part: r["count"] for r in found.groupBy("part").count().collect()}
    assert len(sizes) >= 10 and max(sizes.values()) <= 5 + 7
    assert len({r.part for r in found.where("k = 'same'").collect()}) == 1


@pytest.mark.parametrize("rows", [0, 1, 99, 100, 101, 250])
def test_ranges_are_full_but_for_the_last(spark, rows):
    url = derby(spark, [(7 ** (i % 18) + i * 10 ** 13,) for i in range(rows)], "k BIGINT", "t")
    assert len(cut_points(spark, url, "t", '"k"', 100)) == -(-rows // 100)
    found = ranged_scan(spark, url, "k", table="t", quoted_key='"k"', rows_per_range=100, range_column="part")
    ranges = found.groupBy("part").agg(F.count("k"), F.min("k"), F.max("k")).orderBy("part").collect()
    assert [r[:2] for r in ranges] == [(i, min(100, rows - 100 * i)) for i in range(-(-rows // 100))]
    assert all(a[3] < b[2] for a, b in zip(ranges, ranges[1:]))


def test_database_types_become_the_declared_ones(spark):
    stored = spark.sql("""SELECT CAST(7 AS decimal(20,0)) AS id, 'p' AS pay_no, 'w' AS wallet_no, CAST(12 AS decimal(30,0)) AS amount,
        TIMESTAMP_NTZ'2023-01-02 03:04:05.678' AS booked_time, CAST(2 AS smallint) AS pay_status, true AS operate_type,
        'x' AS operate_des, CAST(NULL AS tinyint) AS refund_status, 1.5 AS another""")
    row = as_declared(stored, "wallet_account_record").first().asDict()
    assert row == {"id": 7, "pay_no": "p", "wallet_no": "w", "amount": "12", "booked_time": "2023-01-02 03:04:05.678",
                   "pay_status": 2, "operate_type": 1, "operate_des": "x", "refund_status": None}
    payment = spark.sql("""SELECT 1L AS id, 2 AS user_id, 't' AS trade_no, CAST('99999999999999999999' AS decimal(20,0)) AS fee_amount,
        DATE'2023-01-02' AS pay_time, 4 AS pay_biz, 2 AS status""")
    row = as_declared(payment, "pay_record").first()
    assert row.fee_amount is None and row.pay_time == dt.datetime(2023, 1, 2)
    for broken in (payment.drop("pay_time"), payment.withColumn("user_id", F.lit(1.5)), payment.withColumn("status", F.lit("2"))):
        with pytest.raises(SchemaMismatch):
            as_declared(broken, "pay_record")


def test_jobs_read_from_a_database(spark, data_dir):
    from docfill import jobs
    from docfill.sources.tables import read_table
    folder = f"{data_dir}/sf0.001"
    url = f"jdbc:derby:memory:jobs{uuid.uuid4().hex[:8]};create=true"
    for name in ("user_account", "wallet_account_record", "pay_record", "invoice_index"):
        read_table(spark, folder, name).write.format("jdbc").option("url", url).option("dbtable", name).save()
    # Derby keeps Spark's text as CLOB, which its WHERE clauses cannot compare,
    # and Spark created its columns with quoted lower-case names.
    spark.conf.set("spark.docfill.jdbc.pushDownPredicate", "false")
    spark.conf.set("spark.docfill.jdbcQuote", '"')
    try:
        from_db = jobs.payment_invoices(spark, url)
        from_files = jobs.payment_invoices(spark, folder)
        assert multiset(from_db) == multiset(from_files)
        assert jobs.invoice_backfill(spark, url).count() == jobs.invoice_backfill(spark, folder).count()
    finally:
        spark.conf.unset("spark.docfill.jdbc.pushDownPredicate")
        spark.conf.unset("spark.docfill.jdbcQuote")
