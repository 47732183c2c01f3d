"""Generated inputs: the strict parsers against plain-Python versions."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docfill.functions import strict_long, text_epoch_millis

ZONE = dt.timezone(dt.timedelta(hours=8))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def python_long(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -2**63 <= value < 2**63 else None


def python_millis(text):
    if text is None or text == "" or text.startswith("0000-00-00"):
        return 0
    head = text[:19]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", head):
        return None
    try:
        wall = dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return int(wall.replace(tzinfo=ZONE).timestamp() * 1000)


amount_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+- .e\n", max_size=22),
    st.integers(min_value=-2**64, max_value=2**64).map(str),
    st.integers(min_value=0, max_value=10**6).map(lambda n: f"{n:08d}"),
)


def two(n):
    return f"{n:02d}"


time_text = st.one_of(
    st.none(),
    st.sampled_from(["", "n/a", " ", "0000-00-00 00:00:00", "2023-03-07", "2023-03-07T10:00:00"]),
    st.builds(lambda y, mo, d, h, mi, s, tail: f"{y:04d}-{two(mo)}-{two(d)} {two(h)}:{two(mi)}:{two(s)}{tail}",
              st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61),
              st.sampled_from(["", ".8", ".123", " +08", "x", "Z"])),
    st.builds(lambda y, mo, d: f"{y}-{mo}-{d} 1:2:3", st.integers(1900, 2100), st.integers(1, 12),
              st.integers(1, 28)),
)


@SETTINGS
@given(st.lists(amount_text, min_size=1, max_size=40))
def test_strict_long_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a STRING")
    got = [r[0] for r in df.select(strict_long("a")).collect()]
    assert got == [python_long(v) for v in values]


@SETTINGS
@given(st.lists(time_text, min_size=1, max_size=40))
def test_text_epoch_millis_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    got = [r[0] for r in df.select(text_epoch_millis("t")).collect()]
    assert got == [python_millis(v) for v in values]


keys = st.one_of(st.none(), st.sampled_from(["", "a", "a ", "hot", "b", "ß", "x"]))


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 3)), min_size=0, max_size=60),
       st.lists(st.tuples(keys, st.integers(0, 9)), min_size=0, max_size=12),
       st.sampled_from(["inner", "left", "left_anti", "left_semi"]),
       st.integers(1, 6))
def test_salted_join_equals_plain_join(spark, facts, dims, how, hot_rows):
    from docfill.operators import lookup_join
    f = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(facts)], "id BIGINT, key STRING, v INT")
    d = spark.createDataFrame(dims, "key STRING, attr INT")
    plain = sorted(map(tuple, lookup_join(f, d, "key", how).collect()), key=repr)
    salted = sorted(map(tuple, lookup_join(f, d, "key", how, spread_by=["id"],
                                           hot_key_rows=hot_rows).collect()), key=repr)
    assert salted == plain


@SETTINGS
@given(st.integers(0, 300), st.integers(1, 40), st.integers(1, 7))
def test_batches_and_positions(spark, n, size, parts):
    from collections import Counter

    from docfill.operators import with_batches, with_global_position
    df = spark.range(0, n, numPartitions=parts)
    counts = Counter(r["batch"] for r in with_batches(df, size).collect())
    assert sum(counts.values()) == n
    assert all(0 < c <= size for c in counts.values())
    assert sorted(counts) == list(range(len(counts)))
    positions = sorted((r["position"], r["id"]) for r in with_global_position(df, ["id"]).collect())
    assert positions == [(i, i) for i in range(n)]


@SETTINGS
@given(st.dictionaries(st.sampled_from(list("abcdefgh")), st.integers(0, 5), max_size=8),
       st.dictionaries(st.sampled_from(list("abcdefgh")), st.integers(0, 5), max_size=8))
def test_upsert_laws(spark, current, updates):
    from docfill.operators import upsert_by_key
    cur = spark.createDataFrame(list(current.items()), "doc_id STRING, v INT")
    upd = spark.createDataFrame(list(updates.items()), "doc_id STRING, v INT")
    once = upsert_by_key(cur, upd)
    got = dict(map(tuple, once.collect()))
    assert got == {**current, **updates}
    assert dict(map(tuple, upsert_by_key(once, upd).collect())) == got
