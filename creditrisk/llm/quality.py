"""Document quality from a sparse ensemble of rules over text statistics.

A small forest of shallow trees is grown on labelled documents. Every path in it is a
conjunctive rule, such as "over 4 % symbols and words longer than 6". A logistic model with a
lasso penalty then keeps the few rules that matter. Statistics, rules and score are all
Spark columns, so documents are scored in one pass without Python.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditrisk.llm.text import documents
from creditrisk.sources.sinks import materialise
from creditrisk.sources.tables import read_table

#: Labelled documents that the rules are fitted on, at most: those first in a hash order.
TRAIN_DOCUMENTS = 12_000
TREES, DEPTH, LASSO, SEED = 30, 3, 0.001, 11
WORD = r"[^\x20\x09-\x0D]+"

Condition = tuple[str, str, float]


class RuleModel(NamedTuple):
    """``intercept`` plus the weight of each rule that holds is the log-odds of good quality."""

    intercept: float
    rules: list[tuple[tuple[Condition, ...], float]]


def text_statistics(text: Column) -> dict[str, Column]:
    """Figures on a whole text; all are 0 for a text without words."""
    text = F.coalesce(text, F.lit(""))
    chars, words = F.char_length(text), F.regexp_count(text, F.lit(WORD))
    share = lambda pattern: (chars - F.char_length(F.regexp_replace(text, pattern, ""))) / F.greatest(chars, F.lit(1))
    per_word = lambda n: n / F.greatest(words, F.lit(1))
    return {
        "words": words.cast("double"),
        "word_length": per_word(chars - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))),
        "distinct_words": per_word(F.when(words > 0, F.size(F.array_distinct(F.split(text, " ")))).otherwise(0)),
        "symbols": share(r"[#*$%&|<>{}=\\^~]+"),
        "exclamations": share(r"[!?]+"),
        "capitals": share(r"\p{Lu}+"),
        "digits": share(r"[0-9]+"),
        "stops": per_word(F.regexp_count(text, F.lit(r"[.,;:]"))),
        "words_per_line": words / (1 + F.regexp_count(text, F.lit("\n"))),
    }


def tree_rules(forest: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """All paths, from the root to any inner branch or leaf, of a forest's printed trees."""
    rules, path = set(), []
    for line in forest.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            indent = len(found[1])
            path = [(i, c) for i, c in path if i < indent] + [(indent, (names[int(found[2])], found[3], float(found[4])))]
            tightest: dict[tuple[str, str], float] = {}
            for _, (name, sign, value) in path:
                tighter = min if sign == "<=" else max
                tightest[name, sign] = tighter(value, tightest.get((name, sign), value))
            rules.add(tuple(sorted((name, sign, value) for (name, sign), value in tightest.items())))
        elif line.strip().startswith("Tree"):
            path = []
    return sorted(rules)


def holds(rule: tuple[Condition, ...]) -> Column:
    out = F.lit(True)
    for name, sign, value in rule:
        out = out & (F.col(name) <= value if sign == "<=" else F.col(name) > value)
    return out


def fit_rules(sample: DataFrame, label: str, statistics: list[str]) -> RuleModel:
    """Fit on a stored table of statistics and a 0/1 label. With one class or no rows, a constant."""
    counts = {r[label]: r["count"] for r in sample.groupBy(label).count().collect()}
    if len(counts) < 2:
        return RuleModel(0.0 if not counts else (2.0 if 1 in counts else -2.0), [])
    rows = VectorAssembler(inputCols=statistics, outputCol="features").transform(sample)
    forest = RandomForestClassifier(labelCol=label, numTrees=TREES, maxDepth=DEPTH, maxBins=64, subsamplingRate=0.5, seed=SEED).fit(rows)
    rules = tree_rules(forest.toDebugString, statistics)
    if not rules:
        return RuleModel(0.0, [])
    flags = sample.select(F.col(label), F.array(*(holds(r).cast("double") for r in rules)).alias("flags"))
    from pyspark.ml.functions import array_to_vector

    lasso = LogisticRegression(labelCol=label, elasticNetParam=1.0, regParam=LASSO, maxIter=60).fit(flags.select(label, array_to_vector("flags").alias("features")))
    return RuleModel(float(lasso.intercept), [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w])


def rule_score(model: RuleModel) -> Column:
    """Probability of good quality, over columns named as the statistics."""
    odds = F.lit(model.intercept)
    for rule, weight in model.rules:
        odds = odds + F.when(holds(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def _with_statistics(docs: DataFrame, others: Mapping[str, Column]) -> DataFrame:
    return docs.select(*(c.alias(name) for name, c in others.items()), *(c.alias(name) for name, c in text_statistics(F.col("text")).items()))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Documents with a label that may be learnt from, at most ``limit``: ``doc_id``, ``text``, ``label``.

    Rows for which crc32 of the id leaves 1 when divided by 3 are held out. A document with
    several labels takes the lowest.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64(F.lit(SEED), "doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_document_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCUMENTS) -> RuleModel:
    sample = _with_statistics(labelled_sample(docs, labels, "quality", limit), {"label": F.col("label")})
    stored = materialise(sample, "quality-sample")
    return fit_rules(stored, "label", stored.columns[1:])


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Score of every document, null and empty texts included: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    scored = _with_statistics(docs, {"doc_id": F.col("doc_id")}).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), rule_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of every document, learnt from part of the labels."""
    docs = documents(spark, table_dir)
    return score_quality(docs, fit_document_quality(docs, read_table(spark, table_dir, "labels")))
