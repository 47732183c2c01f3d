"""Operators checked against brute-force Python versions on small inputs."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docfill.operators import (
    classify_changes,
    combine_feeds,
    exclude_groups,
    first_per_key,
    hot_keys,
    key_page,
    latest_per_key,
    lookup_join,
    page_slice,
    require_key,
    split_rejects,
    upsert_by_key,
    with_batches,
    with_global_position,
    with_pages,
)

ROWS = [  # (id, key, value); NULL and '' keys, a repeated row, a hot key
    (1, "a", "x"), (2, "a", "y"), (3, None, "z"), (4, None, "w"), (5, "", "v"),
    (6, "b", None), (6, "b", None), (7, "a ", "u"),
] + [(100 + i, "hot", f"h{i}") for i in range(40)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "id BIGINT, key STRING, value STRING")


def test_first_and_latest_per_key(rows):
    first = {r["key"]: r["id"] for r in first_per_key(rows, "key", "id").collect()}
    latest = {r["key"]: r["id"] for r in latest_per_key(rows, "key", "id").collect()}
    assert first == {"a": 1, None: 3, "": 5, "b": 6, "a ": 7, "hot": 100}
    assert latest == {"a": 2, None: 4, "": 5, "b": 6, "a ": 7, "hot": 139}


def test_require_key_keeps_spaces(rows):
    keys = {r["key"] for r in require_key(rows, "key").collect()}
    assert keys == {"a", "b", "a ", "hot"}


def test_exclude_groups_treats_null_as_one_group(rows):
    kept = exclude_groups(rows, "key", F.col("value") == "z")
    assert sorted(r["id"] for r in kept.collect()) == sorted(
        i for i, k, _ in ROWS if k is not None)


def test_split_rejects_partitions_rows(rows):
    valid, rejects = split_rejects(rows, [("no_value", F.col("value").isNotNull()),
                                          ("short", F.length("key") > 1)])
    assert valid.count() + rejects.count() == rows.count()
    reasons = Counter(r["reason"] for r in rejects.collect())
    # a NULL check result counts as a failure: the two NULL keys are "short"
    assert reasons == Counter({"no_value": 2, "short": 5})


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_lookup_join_with_hot_keys_equals_plain_join(spark, rows, how):
    dim = spark.createDataFrame(
        [("a", 10), ("hot", 20), ("hot", 21), ("", 30), (None, 40), ("zz", 50)],
        "key STRING, attr INT")
    plain = lookup_join(rows, dim, "key", how)
    salted = lookup_join(rows, dim, "key", how, spread_by=["id"], hot_key_rows=5)
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, salted.collect()), key=repr)
    assert salted.columns == plain.columns


def test_lookup_join_brute_force(spark, rows):
    dim_rows = [("a", 10), ("hot", 20), ("hot", 21), ("", 30), (None, 40)]
    dim = spark.createDataFrame(dim_rows, "key STRING, attr INT")
    got = sorted(tuple(r) for r in lookup_join(rows, dim, "key", "inner", spread_by=["id"],
                                               hot_key_rows=5).collect())
    want = sorted((k, i, v, a) for i, k, v in ROWS for dk, a in dim_rows
                  if k is not None and dk is not None and k == dk)
    assert got == want


def test_hot_keys_get_a_part_for_every_so_many_rows(rows):
    counts = Counter(k for _, k, _ in ROWS if k is not None)
    for least in (2, 7):
        assert {r["key"]: r["_salts"] for r in hot_keys(rows, "key", least).collect()} == {
            k: -(-n // least) for k, n in counts.items() if n >= least}


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("1", "old"), ("2", "keep")], "doc_id STRING, v STRING")
    updates = spark.createDataFrame([("1", "new"), ("3", "add")], "doc_id STRING, v STRING")
    once = upsert_by_key(target, updates)
    twice = upsert_by_key(once, updates)
    assert sorted(map(tuple, once.collect())) == [("1", "new"), ("2", "keep"), ("3", "add")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert upsert_by_key(None, updates).count() == 2


def test_combine_feeds_later_wins(spark):
    a = spark.createDataFrame([("1", "a"), ("2", "a")], "doc_id STRING, src STRING")
    b = spark.createDataFrame([("2", "b"), ("3", "b")], "doc_id STRING, src STRING")
    assert sorted(map(tuple, combine_feeds([a, b]).collect())) == [("1", "a"), ("2", "b"), ("3", "b")]


def test_classify_changes(spark):
    current = spark.createDataFrame([("1", None, "w"), ("2", "u", "w")], "doc_id STRING, u STRING, w STRING")
    updates = spark.createDataFrame([("1", None, "w"), ("2", "u", "W"), ("3", "u", "w")],
                                    "doc_id STRING, u STRING, w STRING")
    got = {r["doc_id"]: (r["action"], r["old_w"]) for r in
           classify_changes(current, updates, "doc_id", ["u", "w"], {"old_w": "w"}).collect()}
    assert got == {"1": ("same", "w"), "2": ("update", "w"), "3": ("insert", None)}


def test_global_position_is_dense_and_ordered(spark):
    ids = random.Random(7).sample(range(10**12), 2500)
    df = spark.createDataFrame([(i,) for i in ids], "id BIGINT").repartition(7)
    out = sorted((r["position"], r["id"]) for r in with_global_position(df, ["id"]).collect())
    assert [p for p, _ in out] == list(range(len(ids)))
    assert [i for _, i in out] == sorted(ids)


def test_pages(spark):
    df = spark.range(0, 2345).withColumnRenamed("id", "k").repartition(5)
    pages = {r["k"]: r["page"] for r in with_pages(df, ["k"], 1000).collect()}
    assert all(pages[k] == k // 1000 for k in pages)


@pytest.mark.parametrize("n,size", [(0, 10), (10, 10), (11, 10), (2345, 100)])
def test_batches_are_bounded_dense_and_non_empty(spark, n, size):
    df = spark.range(0, n).repartition(6)
    out = with_batches(df, size).collect()
    counts = Counter(r["batch"] for r in out)
    assert len(out) == n
    assert all(0 < c <= size for c in counts.values())
    assert sorted(counts) == list(range(len(counts)))


def test_page_slice_needs_an_order(spark):
    df = spark.range(0, 50)
    assert [r["id"] for r in page_slice(df, ["id"], 10, 5).collect()] == [10, 11, 12, 13, 14]
    with pytest.raises(ValueError):
        page_slice(df, [], 0, 5)


def test_first_per_key_matches_brute_force_on_random_rows(spark):
    rnd = random.Random(3)
    data = [(i, rnd.choice(["p", "q", None, "", "r"]), rnd.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(data, "id BIGINT, k STRING, v INT").repartition(4)
    want = defaultdict(lambda: None)
    for i, k, v in sorted(data):
        if want[k] is None:
            want[k] = (i, k, v)
    got = {r["k"]: tuple(r) for r in first_per_key(df, "k", "id", ["id", "k", "v"]).collect()}
    assert got == dict(want)


def test_project_filter_constants_and_counts(spark, rows):
    from pyspark.sql import types as T

    from docfill.operators import (
        conditional_count,
        count_rows,
        filter_equals,
        project_fields,
        with_constants,
    )
    projected = project_fields(rows, {"doc_id": F.col("id").cast("string"), "k": "key"})
    assert projected.columns == ["doc_id", "k"]
    assert filter_equals(rows, {"key": "a", "value": "x"}).count() == 1
    assert filter_equals(rows, {"key": None}).count() == 0  # NULL never equals
    stamped = with_constants(rows, {"costType": (1, T.IntegerType()), "version": "1", "app": None})
    assert stamped.schema["costType"].dataType == T.IntegerType()
    assert stamped.schema["app"].dataType == T.StringType()
    assert count_rows(rows).first()["count"] == len(ROWS)
    hits = {r["key"]: r["matches"] for r in conditional_count(
        rows, "key", F.col("value").startswith("h"), having=F.col("matches") > 0).collect()}
    assert hits == {"hot": 40}


def test_hot_key_rows_are_spread_over_tasks(spark):
    """A key holding a third of the rows lands in one task in a plain
    sort-merge join and in many tasks with the hot-key split."""
    n = 3000
    facts = spark.range(0, n).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("key"))
    dim = spark.range(0, 97).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"),
                                    F.col("id").alias("attr")).union(
        spark.createDataFrame([("hot", 1000)], "key STRING, attr BIGINT"))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled",
                                            "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        def tasks_for_hot(df):
            return df.where(F.col("key") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
        plain = lookup_join(facts, dim, "key")
        salted = lookup_join(facts, dim, "key", spread_by=["id"], hot_key_rows=100)
        assert tasks_for_hot(plain) == 1
        assert tasks_for_hot(salted) > 4
        assert salted.count() == plain.count() == n
        # no shuffle by the key alone brings the rows together before they are split
        plan = salted._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [key" in plan and not re.search(r"SortMergeJoin \[key#\d+\],", plan)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("size", [1, 7, 100])
def test_key_pages_equal_sorted_slices(spark, size):
    """Made-up ids with a crowded stretch, huge gaps, copies and rows without an id."""
    ids = [-5, 10 ** 17, 10 ** 17 + 1] + list(range(1000, 1060)) + [3, 3, 3, 3]
    df = spark.createDataFrame([(i, "x") for i in [*ids, None]], "id BIGINT, t STRING").repartition(3)
    ids.sort()
    pages = -(-len(ids) // size)
    for page in {0, 1, pages // 2, pages - 1, pages, -1, -pages, -pages - 1}:
        at = page if page >= 0 else page + pages
        expected = ids[at * size:(at + 1) * size] if at >= 0 else []
        assert sorted(r.id for r in key_page(df, "id", page, size).collect()) == expected, page
    assert key_page(df.limit(0), "id", -1, size).collect() == []
