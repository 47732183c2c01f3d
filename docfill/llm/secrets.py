"""Credentials in documents, found through an index of trigrams.

Running every rule's pattern over every text is slow, and most texts lack the
words that most rules need. So each pattern is first turned into a Boolean
query over trigrams that any match must contain (:func:`trigram_query`). The
texts are indexed once for the trigrams in those queries: a row's postings are
one bit per trigram, kept beside the text, so that intersecting them moves no
data. Only rows that satisfy a rule's query are searched with its pattern.
Rules without mandatory trigrams search every row. All of it is SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as regex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfill.llm.columns import unused_name
from docfill.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern``, in either case if ``any_case``,
    whose group ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=12, group=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Public formats of further credentials.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES
TRIGRAMS = 4  # in a set of a query
SCAN_ROWS = 256  # spans that one array gathers before the next begins
SPAN = "struct<start:int,rank:int,end:int>"
CHUNK = 1000  # characters that are searched for the end of a piece
_GAP = "\0"  # stands for anything between two pieces of fixed text


def _fixed_text(nodes) -> list[str]:
    """The alternatives of fixed text in a parsed pattern, with gaps."""
    found = [""]
    for kind, value in nodes:
        if kind is op.LITERAL:
            tails = [chr(value)]
        elif kind is op.SUBPATTERN:
            tails = _fixed_text(value[3])
        elif kind is op.BRANCH:
            tails = [t for branch in value[1] for t in _fixed_text(branch)]
        elif kind is op.MAX_REPEAT and value[0] == 0 and value[1] == 1:
            tails = ["", *_fixed_text(value[2])]
        elif kind is op.MAX_REPEAT and value[0] > 0:
            tails = [t if value[1] == 1 else t + _GAP + t for t in _fixed_text(value[2])]
        else:
            tails = [_GAP]
        found = list(dict.fromkeys(f + t for f in found for t in tails))
        if len(found) > 64:  # too many to list: ask for nothing here
            found = [_GAP]
    return found


def trigram_query(pattern: str) -> list[set[str]]:
    """Lower-case trigrams that every match contains: all of one of the sets.
    Empty if some match may contain no fixed trigram. A set holds the first few
    trigrams of its text; more would hardly exclude further rows."""
    sets = []
    for text in _fixed_text(regex.parse(pattern)):
        pieces = text.lower().split(_GAP)
        grams = dict.fromkeys(p[i:i + 3] for p in pieces for i in range(len(p) - 2))
        sets.append(set(list(grams)[:TRIGRAMS]))
    if not all(sets):
        return []
    return [s for i, s in enumerate(sets) if s not in sets[:i] and not any(other < s for other in sets)]


def _postings(text: Column, trigrams: list[str]) -> Column:
    return F.transform(F.array(F.lower(text)), lambda t: reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.when(F.contains(t, F.lit(g)), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
         for i, g in enumerate(trigrams)]))[0]


def _has_all(postings: Column, grams: set[str], trigrams: list[str]) -> Column:
    mask = sum(1 << trigrams.index(g) for g in grams)
    return postings.bitwiseAND(F.lit(mask).cast("long")) == F.lit(mask).cast("long")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _scan(items: Column, step: Callable[[Column, Column], Column], kind: str, use: Callable[[Column, Column], Column]) -> Column:
    """Carry a place ``at`` through ``items`` and gather an array ``out`` of ``kind``.

    Adding to an array copies it, which would take quadratic time, so the rows are
    gathered in many short arrays. ``use`` gets the whole array and the last place.
    """
    none = F.expr(f"cast(array() as array<{kind}>)")

    def gather(done: Column, start: Column, items: Column) -> Column:
        begin = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("out"))
        return F.concat(done, F.array(F.aggregate(F.slice(items, start, F.lit(SCAN_ROWS)), begin, step)))

    parts = _with(items, lambda i: F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(i), F.lit(1)), F.lit(SCAN_ROWS)),
        F.array(F.struct(F.lit(0).alias("at"), none.alias("out"))), lambda done, start: gather(done, start, i)))
    return _with(parts, lambda p: use(F.flatten(F.transform(p, lambda s: s["out"])), F.element_at(p, -1)["at"]))


def _spans(rule: Rule, rank: int, text: Column) -> Column:
    """Places of the rule's matches: ``start``, ``rank`` of the kind, ``end``.

    SQL has no function for the places of all matches. Splitting at the
    matches gives the texts between them, and lengths add up to places.
    """
    pattern = ("(?i)" if rule.any_case else "") + rule.pattern
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(pattern), F.lit(rule.group)) if rule.group else matches
    between = F.split(text, pattern, -1)
    steps = F.arrays_zip(between.alias("gap"), matches.alias("found"), checked.alias("value"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            F.char_length(piece["value"]) >= max(rule.least, 1), F.concat(state["out"], F.array(span)))
            .otherwise(state["out"]).alias("out"))

    return _scan(steps, step, SPAN, lambda spans, _: spans)


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                 name: str = "secrets") -> DataFrame:
    """Add the places of all secrets in ``text``: an array of ``start`` and
    ``end`` (in characters, end exclusive) and ``rank``, the kind's position in
    ``rules``; ordered by start, then rank. Matches of one kind do not overlap,
    those of several kinds may. Null and empty texts hold none."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({g for query in queries for s in query for g in s})
    if len(trigrams) > 63:
        raise ValueError("the rules need more than 63 trigrams; search them in several passes")
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    postings = unused_name(docs, "postings")
    body = F.coalesce(docs[text], F.lit(""))
    indexed = docs.withColumn(postings, _postings(body, trigrams) if trigrams else F.lit(0))
    found = []
    for rank, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        pattern = ("(?i)" if rule.any_case else "") + rule.pattern
        candidate = reduce(lambda a, b: a | b, [_has_all(F.col(postings), s, trigrams) for s in query]) \
            if query else F.lit(True)
        found.append(F.when(candidate & body.rlike(pattern), _spans(rule, rank, body)).otherwise(none))
    return indexed.withColumn(name, F.array_sort(F.concat(*found))).drop(postings)


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; overlapping ones by one
    mark. All rows and columns stay, and texts without secrets are unchanged."""
    found = unused_name(docs, "secrets")

    def cleaned(chunks: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            first = F.floor(start / CHUNK).cast("int")
            near = F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start - first * CHUNK + 1, end - start)

        def step(state: Column, span: Column) -> Column:
            before = F.array(piece(state["at"], span["start"]), F.lit(mark))
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
                span["start"] >= state["at"], F.concat(state["out"], before)).otherwise(state["out"]).alias("out"))

        return _scan(F.col(found), step, "string", lambda parts, at: F.concat(
            F.array_join(parts, ""), piece(at, F.char_length("text"))))

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    return (with_secrets(docs, rules, name=found)
            .withColumn("text", F.when(F.size(found) > 0, _with(chunks, cleaned)).otherwise(F.col("text"))).drop(found))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each base kind every stored document holds, where
    all its secrets are, and a digest of the base ones."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    kinds = F.array(*[F.lit(r.kind) for r in RULES])
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    counts = [count(rank).alias(f"n_{rule.kind}") for rank, rule in enumerate(BASE_RULES)]
    return with_secrets(docs).select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
