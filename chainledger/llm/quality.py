"""Quality scores of documents from a sparse ensemble of rules over text statistics.

A forest of small trees is fitted on labelled documents. Each path in it is a rule, such as
"over 2 % of the characters are symbols and under 30 % of the words differ from the next one". A
logistic regression with a lasso penalty then weighs the rules and drops most. The rest become a
Spark column expression over the statistics, which says in plain terms why a document is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_, eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainledger.llm.frames import bounded_batches, byte_texts, free_name, kept
from chainledger.llm.toxicity import held_out

#: Characters whose share of a text's bytes is a statistic.
KINDS = {
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "stops": ".,;:",
    "cries": "!?",
    "bars": "|\t",
    "brackets": "()[]{}<>",
    "symbols": "#$%&*+/=@\\^_~`",
    "breaks": "\n",
}
STATISTICS = (*KINDS, "bytes", "word_bytes", "repeated_words", "distinct_words", "repeated_lines")
_OF_KIND = np.array([[chr(b) in chars for chars in KINDS.values()] for b in range(256)], float)


def statistics(text: bytes) -> list[float]:
    """The statistics of a whole text, in the order of STATISTICS; all 0 for an empty one."""
    if not text:
        return [0.0] * len(STATISTICS)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _OF_KIND / len(text)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    return [*shares.tolist(), float(len(text)), sum(map(len, words)) / n, sum(map(eq, words, words[1:])) / n, len({*words}) / n, 1 - len({*lines}) / len(lines)]


def with_statistics(docs: DataFrame, out: str = "statistics") -> DataFrame:
    """Every row of `docs` with the statistics of its text in a struct column `out`, which replaces a column of that name."""
    bounded_batches(docs.sparkSession)
    docs = docs.drop(out)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t) for t in byte_texts(batch.column("text"))]).reshape(-1, len(STATISTICS))
            made = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], STATISTICS)
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, out])

    fields = T.StructType([T.StructField(s, T.DoubleType()) for s in STATISTICS])
    return docs.mapInArrow(measure, T.StructType([*docs.schema.fields, T.StructField(out, fields)]))


@dataclass(frozen=True)
class Condition:
    """Whether a statistic is above a bound, or not above it."""

    statistic: str
    above: bool
    bound: float

    def column(self, of: Column) -> Column:
        value = of[self.statistic]
        return value > self.bound if self.above else value <= self.bound

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.bound:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule, of: Column) -> Column:
    """Whether all conditions of a rule are met by the statistics in the struct `of`."""
    return reduce(and_, (c.column(of) for c in rule))


@dataclass
class QualityRules:
    """What speaks for a document: a start value, and what each rule that holds adds."""

    bias: float
    weights: dict[Rule, float]

    def score(self, of: Column) -> Column:
        """The probability of good quality, from the struct of statistics `of`."""
        total = reduce(lambda a, b: a + b, (F.when(holds(rule, of), weight).otherwise(0.0) for rule, weight in self.weights.items()), F.lit(self.bias))
        return 1 / (1 + F.exp(-total))

    def __str__(self) -> str:
        return "\n".join(f"{weight:+.3f} if {' and '.join(map(str, rule))}" for rule, weight in sorted(self.weights.items(), key=lambda x: -abs(x[1])))


def together(conditions: list[Condition]) -> Rule:
    """A rule with one condition at most for each side of a statistic, the strictest, in a fixed order."""
    strictest: dict[tuple[str, bool], Condition] = {}
    for c in sorted(conditions, key=lambda c: c.bound if c.above else -c.bound):
        strictest[c.statistic, c.above] = c
    return tuple(strictest[side] for side in sorted(strictest))


def paths(tree: str) -> Iterator[Rule]:
    """The conditions on the way to each node of a tree, from Spark's description of it."""
    way: list[Condition] = []
    for indent, feature, sign, bound in re.findall(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", tree, re.M):
        # A level is indented by one more space; the first by two.
        way[len(indent) - 2:] = [Condition(STATISTICS[int(feature)], sign == ">", float(bound))]
        yield together(way)


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000, trees: int = 20, depth: int = 3, penalty: float = 1e-3, seed: int = 7) -> QualityRules:
    """Fit the rules on at most `max_documents` labelled documents outside the held-out fifth, taken by a hash of their ids.

    Only `doc_id` and `text` of `docs` and `doc_id` and `quality` of `labels` are read; rows with a
    null id or label are not learned from. Without labels of both kinds there is no rule, and all documents score alike.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label")).dropna()
    known = known.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_documents)
    # The limit above bounds the side that is broadcast.
    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id")
    measured = with_statistics(sample).select("label", "statistics")
    # A few numbers for each of the bounded sample: one partition, in a fixed order, so that each fit gives the same rules.
    measured = kept(measured.repartition(1).sortWithinPartitions("statistics", "label"))
    n, share = measured.agg(F.count("*"), F.avg("label")).first()
    share = min(max(share or 0.0, 1e-3), 1 - 1e-3) if n else 0.5
    bias = float(np.log(share / (1 - share)))
    if not n or measured.select("label").distinct().count() < 2:
        return QualityRules(bias, {})
    of = F.col("statistics")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=seed)
    grown = forest.fit(measured.select("label", array_to_vector(F.array(*[of[s] for s in STATISTICS])).alias("features")))
    rules = [*dict.fromkeys(rule for tree in grown.trees for rule in paths(tree.toDebugString))]
    if not rules:
        return QualityRules(bias, {})
    applied = measured.select("label", array_to_vector(F.array(*[holds(r, of).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(kept(applied))
    return QualityRules(float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients) if w})


def with_quality(docs: DataFrame, rules: QualityRules, out: str = "quality") -> DataFrame:
    """Every row of `docs` with its score, from 0 to 1, in column `out`, which replaces a column of that name.

    Only `text` is looked at; null and empty texts score alike, as do equal texts.
    """
    docs = docs.drop(out)
    name = free_name(docs, "statistics")
    return with_statistics(docs, name).withColumn(out, rules.score(F.col(name))).drop(name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with rules learned from the labels outside the held-out fifth.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.3).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rules = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = with_quality(docs.select("doc_id", "text"), rules, "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
