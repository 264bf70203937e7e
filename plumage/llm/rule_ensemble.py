"""A text quality classifier made of readable rules.

A small forest over text statistics proposes conjunctive rules (one per path from
a root to a node), a logistic regression with an L1 penalty keeps the few rules
that matter, and the result is compiled into one Spark column expression, so
scoring a corpus needs no model object and no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Statistics that the rules test, as SQL over the columns of ``text_stats.STATS``.
FEATURES = {
    "words": "CAST(n_words AS DOUBLE)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "capitals": "n_upper / greatest(word_chars, 1)",
    "exclaims": "n_exclaims / greatest(n_words, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "variety": "n_distinct_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
}


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctions; a score is the logistic function of the weights of rules that hold."""

    intercept: float
    rules: tuple[tuple[str, float], ...]

    def score(self) -> Column:
        """The probability of a good text, over a table with the columns of ``text_stats.STATS``."""
        odds = " + ".join([repr(self.intercept), *(
            f"IF({rule}, {weight!r}, 0D)" for rule, weight in self.rules)])
        return F.expr(f"1 / (1 + exp(-({odds})))")


def tree_paths(node, names: list[str], path: tuple[str, ...] = ()) -> list[str]:
    """Every path from a tree's root to one of its nodes as an SQL condition."""
    found = [" AND ".join(path)] if path else []
    if node.numDescendants() == 0:
        return found
    split = node.split()
    feature, threshold = FEATURES[names[split.featureIndex()]], repr(split.threshold())
    return (found + tree_paths(node.leftChild(), names, (*path, f"{feature} <= {threshold}"))
            + tree_paths(node.rightChild(), names, (*path, f"{feature} > {threshold}")))


def fit_rules(labelled: DataFrame, label: str = "label", *, trees: int = 12, depth: int = 3,
              penalty: float = 0.001, max_rows: int = 50_000, seed: int = 17) -> RuleModel:
    """Learn a rule model from rows of text statistics with a 0/1 label.

    Training uses at most about ``max_rows`` rows, a keyed sample of the labelled
    ones; rows with a null label are ignored.  With fewer than two classes the
    model has no rules and scores the observed class share (0.5 without rows).
    """
    names = list(FEATURES)
    known = labelled.where(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("label"), *[F.expr(e).alias(n) for n, e in FEATURES.items()])
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        good = 0.0 if not total else 5.0 if 1.0 in counts else -5.0
        return RuleModel(good, ())
    if total > max_rows:
        known = known.where(F.rand(seed) < max_rows / total)
    known = VectorAssembler(inputCols=names, outputCol="features").transform(known)
    known = known.select("label", "features", *names).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=seed).fit(known)
    conditions = list(dict.fromkeys(
        rule for tree in forest._java_obj.trees() for rule in tree_paths(tree.rootNode(), names)))
    if not conditions:
        return RuleModel(0.0, ())
    held = known.select("label", F.array(*[F.expr(f"IF({c}, 1D, 0D)") for c in _over_names(conditions)])
                        .alias("held"))
    held = held.select("label", array_to_vector("held").alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60,
                                standardization=False).fit(held)
    known.unpersist()
    weights = zip(conditions, fitted.coefficients.toArray().tolist())
    return RuleModel(float(fitted.intercept), tuple((c, w) for c, w in weights if w != 0.0))


def _over_names(conditions: list[str]) -> list[str]:
    """The same conditions over the already computed feature columns."""
    out = []
    for condition in conditions:
        for name, expression in FEATURES.items():
            condition = condition.replace(expression, name)
        out.append(condition)
    return out
