"""Text quality by a sparse ensemble of rules.

Shallow trees grown on text statistics propose rules: every path from a root
is a conjunction of thresholds.  A logistic regression with a lasso penalty
weighs them and sets most weights to zero.  The rest compile into one Spark column
expression, so a score can be read, reviewed and applied without the model.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqframe.llm.text_statistics import STATISTICS, with_statistics

#: Labelled rows used for fitting, at most; more are sampled by their id.
TRAINING_ROWS = 40_000

_SPLIT = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)")


@dataclass(frozen=True)
class Rule:
    """Bounds on statistics that must all hold: ``(name, above, up to)``, either end may be open."""

    bounds: tuple[tuple[str, float | None, float | None], ...]

    def column(self, stats: str) -> Column:
        """1 where the rule holds, else 0."""
        tests = []
        for name, above, up_to in self.bounds:
            value = F.col(f"{stats}.{name}")
            tests += [value > above] if above is not None else []
            tests += [value <= up_to] if up_to is not None else []
        return reduce(Column.__and__, tests).cast("double")

    def __str__(self) -> str:
        ends = [f"{'' if a is None else f'{a:.4g} < '}{n}{'' if b is None else f' <= {b:.4g}'}" for n, a, b in self.bounds]
        return " and ".join(ends)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the sum of the weights that apply gives the log-odds of good quality."""

    base: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, stats: str) -> Column:
        """Probability of good quality as an expression over a struct column of statistics."""
        odds = F.lit(self.base)
        for rule, weight in self.rules:
            odds = odds + rule.column(stats) * F.lit(weight)
        return 1.0 / (1.0 + F.exp(-odds))


def tree_rules(description: str) -> set[Rule]:
    """The rules of all paths in a tree, read from its printed form."""
    names, path, rules = list(STATISTICS), [], set()
    for line in description.splitlines():
        found = _SPLIT.match(line)
        if not found:
            continue
        depth, feature, sign, value = len(found[1]), int(found[2]), found[3], float(found[4])
        path = [step for step in path if step[0] < depth] + [(depth, names[feature], sign, value)]
        bounds: dict[str, list[float | None]] = {}
        for _, name, side, limit in path:
            ends = bounds.setdefault(name, [None, None])
            if side == ">":
                ends[0] = limit if ends[0] is None else max(ends[0], limit)
            else:
                ends[1] = limit if ends[1] is None else min(ends[1], limit)
        rules.add(Rule(tuple((name, *ends) for name, ends in sorted(bounds.items()))))
    return rules


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = TRAINING_ROWS,
    trees: int = 24,
    depth: int = 4,
    penalty: float = 0.0005,
) -> RuleEnsemble:
    """Fit a rule ensemble on documents with a 0/1 label.

    Only text statistics enter it.  Rows with a null id or label are left out.
    Without labels every score is 0.5, and with one kind of label it is that label.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    share = max_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The labels that are left are bounded by max_rows, so they go to the texts; others are never measured.
    measured = with_statistics(texts.join(F.broadcast(known), "id"), "text", "stats", keep=["label"])
    features = array_to_vector(F.array(*[F.col(f"stats.{name}") for name in STATISTICS]))
    # The sample is small and read once per step of both fits, so few partitions save most of their time.
    training = measured.select("stats", "label", features.alias("features")).repartition(4).persist()
    try:
        kinds = [r["label"] for r in training.select("label").distinct().collect()]
        if len(kinds) < 2:
            return RuleEnsemble(0.0 if not kinds else 20.0 * (2 * kinds[0] - 1), ())
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=5, seed=11).fit(training)
        rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)), key=str)
        held = array_to_vector(F.array(*[rule.column("stats") for rule in rules]))
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=25, tol=1e-4)
        weighed = training.select("label", held.alias("features")).persist()
        fitted = lasso.fit(weighed)
        weighed.unpersist()
    finally:
        training.unpersist()
    weights = fitted.coefficients.toArray().tolist()
    kept = tuple((rule, weight) for rule, weight in zip(rules, weights, strict=True) if weight)
    return RuleEnsemble(float(fitted.intercept), kept)


def with_quality(docs: DataFrame, ensemble: RuleEnsemble, text_col: str = "text", into: str = "score", keep: Sequence[str] | None = None) -> DataFrame:
    """Documents with the probability that their text is good.

    Null, empty and very long texts are scored like any other; all rows and
    the columns in ``keep`` (all, if None) are kept, but for one named ``into``, which is replaced.
    """
    stats = next(name for n in range(len(docs.columns) + 1) if (name := f"stats_{n}") not in docs.columns)
    return with_statistics(docs, text_col, stats, keep).withColumn(into, ensemble.score(stats)).drop(stats)
