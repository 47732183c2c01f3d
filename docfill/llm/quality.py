"""Text quality as a short list of weighted rules.

A forest of shallow trees is grown over text statistics; every path in it is a
rule such as "few distinct words and many signs". A logistic regression with a
lasso penalty then weighs the rules and leaves most out. What remains is
compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfill.session import materialize
from docfill.sources.tables import table_path

SAMPLE_ROWS = 20_000   # labelled documents that the rules are fitted on, at most
TREES, DEPTH, PENALTY = 10, 3, 0.002

Rule = frozenset[tuple[str, str, float]]  # conditions: statistic, "<=" or ">", threshold


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Add a struct of statistics of the whole ``text``; null counts as empty."""
    body = F.coalesce(docs[text], F.lit(""))
    chars = F.greatest(F.char_length(body), F.lit(1))
    words, lines = F.split(F.trim(body), r"\s+"), F.split(body, "\n")

    def share(pattern: str) -> Column:
        return (F.char_length(body) - F.char_length(F.regexp_replace(body, pattern, ""))) / chars

    return docs.withColumn(name, F.struct(
        F.log1p(F.char_length(body)).alias("log_chars"),
        (F.char_length(body) / F.size(words)).alias("word_chars"),
        (F.size(F.array_distinct(words)) / F.size(words)).alias("distinct_words"),
        (F.size(F.array_distinct(lines)) / F.size(lines)).alias("distinct_lines"),
        (F.log1p(F.char_length(body) / F.size(lines))).alias("log_line_chars"),
        share(r"\p{Lu}+").alias("capitals"),
        share(r"[0-9]+").alias("digits"),
        share(r"[^\p{L}\p{N}\s]+").alias("signs")))


@dataclass
class RuleEnsemble:
    """A constant and weighted rules; the score is their sum as a probability."""
    constant: float
    rules: list[tuple[Rule, float]]

    def score(self, statistics: str = "statistics") -> Column:
        total = reduce(lambda a, b: a + b, [
            F.when(_holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules],
            F.lit(self.constant))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _holds(rule: Rule, statistics: str) -> Column:
    return reduce(lambda a, b: a & b, [
        F.col(f"{statistics}.{name}") <= value if sign == "<=" else F.col(f"{statistics}.{name}") > value
        for name, sign, value in sorted(rule)])


def tree_rules(printed: str, names: list[str]) -> set[Rule]:
    """Every path from the root in a printed decision tree, whole or partial."""
    found, path = set(), []
    for line in printed.splitlines():
        condition = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if condition:
            depth = len(condition[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, (names[int(condition[2])], condition[3], float(condition[4]))))
            found.add(frozenset(c for _, c in path))
    return found


def fit(described: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleEnsemble:
    """Fit rules on documents with ``doc_id`` and ``statistics`` and their
    ``labels`` (``doc_id``, ``quality`` 0 or 1): at most ``sample_rows`` of
    them, those with the least hashed ids. With labels of one class only, or
    none, every document scores the share of class 1 (0.5 without labels)."""
    names = described.schema["statistics"].dataType.names
    chosen = (labels.where("quality is not null and doc_id is not null")
              .select(F.col("doc_id").alias("__id"), F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("__id"), "label").limit(sample_rows))
    sample = materialize(described.join(F.broadcast(chosen), F.col("doc_id") == F.col("__id"))
                         .select("label", "statistics.*").coalesce(6))
    classes = [r.label for r in sample.select("label").distinct().collect()]
    if len(classes) < 2:
        return RuleEnsemble({0.0: -30.0, 1.0: 30.0}.get(classes[0], 0.0) if classes else 0.0, [])
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="onethird").fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(sample))
    rules = sorted({r for tree in forest.trees for r in tree_rules(tree.toDebugString, names)}, key=sorted)
    marked = materialize(sample.select("label", F.struct("*").alias("statistics")).select(
        "label", array_to_vector(F.array(*[_holds(r, "statistics").cast("double") for r in rules])).alias("features")))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=50, standardization=False).fit(marked)
    weighted = [(r, float(w)) for r, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w]
    return RuleEnsemble(float(fitted.intercept), weighted)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored document; a third of the labels, by a checksum of the
    id, is held out from fitting to measure the scores on."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    described = materialize(with_statistics(docs).select("doc_id", "statistics"))
    score = fit(described, labels.where(~held_out)).score()
    return described.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
