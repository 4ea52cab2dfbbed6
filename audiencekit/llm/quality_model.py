"""Learn which texts are good from labelled ones, as a short list of weighted rules.

The rules are the paths of a small forest over text statistics.  A lasso fit keeps those that help
and weights them.  The result is a plain column expression that can be read, stored and applied
without any model library.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.line_dedup import UPPER, WHITE
from audiencekit.llm.quality_rules import words_of
from audiencekit.llm.sampling import labelled_sample
from audiencekit.llm.staging import kept

STATISTICS = ("n_words", "word_length", "symbol_share", "mark_share", "upper_share", "digit_share", "distinct_share", "repeat_share")


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``STATISTICS`` of its whole ``text``; all are 0 for null and blank texts."""
    docs = docs.drop(*STATISTICS)
    text, words = F.coalesce("text", F.lit("")), F.col("_words")
    size = F.size(words)
    chars = F.col("_chars")
    share = lambda kind: F.try_divide(F.length(text) - F.length(F.translate(text, kind, "")), chars)
    again = F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1)))
    found = {"n_words": size, "word_length": F.try_divide(chars, size), "symbol_share": share("#*$%&|<>~^_=+@{}[]\\"),
             "mark_share": share("!?;:"), "upper_share": share(UPPER), "digit_share": share("0123456789"),
             "distinct_share": F.try_divide(F.size(F.array_distinct(words)), size), "repeat_share": F.try_divide(again, size)}
    return (docs.withColumns({"_words": words_of(text), "_chars": F.length(F.translate(text, WHITE, ""))})
            .withColumns({k: F.coalesce(found[k].cast("double"), F.lit(0.0)) for k in STATISTICS}).drop("_words", "_chars"))


@dataclass(frozen=True)
class Rule:
    """Holds where every statistic lies above (``above`` true) or not above its limit."""
    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        tests = [F.col(name) > limit if above else F.col(name) <= limit for name, above, limit in self.conditions]
        return reduce(Column.__and__, tests)


@dataclass(frozen=True)
class RuleModel:
    """Adds up the weights of the rules that hold."""
    base: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Probability of label 1 from the columns ``STATISTICS``."""
        total = reduce(Column.__add__, [F.when(r.column(), w).otherwise(0.0) for r, w in self.weights], F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def tree_rules(tree) -> set[Rule]:
    """The path to each inner node and leaf of a fitted tree, but for the root."""
    found: set[Rule] = set()
    todo = [(tree._call_java("rootNode"), ())]
    while todo:
        node, path = todo.pop()
        if path:
            # of several limits on one side of a statistic the tightest says it all
            tight = {}
            for name, above, limit in path:
                old = tight.get((name, above), limit)
                tight[name, above] = max(old, limit) if above else min(old, limit)
            found.add(Rule(tuple(sorted((name, above, limit) for (name, above), limit in tight.items()))))
        if node.subtreeDepth():
            split = node.split()
            test = STATISTICS[split.featureIndex()], split.threshold()
            todo += [(node.leftChild(), (*path, (test[0], False, test[1]))), (node.rightChild(), (*path, (test[0], True, test[1])))]
    return found


def fit_quality_model(docs: DataFrame, labels: DataFrame, *, label: str = "quality", most_rows: int = 20_000,
                      trees: int = 16, depth: int = 3, penalty: float = 1e-3) -> RuleModel:
    """Fit on about ``most_rows`` of the documents that ``labels`` (``doc_id``, ``label`` 0 or 1) marks.

    With one class only, the model gives that class's label for every text; without labels 0.5.
    """
    sample = with_statistics(labelled_sample(docs, labels, label, most_rows))
    sample = kept(sample.select(F.col(label).cast("double").alias("label"), *STATISTICS).coalesce(8), "quality-sample")
    n, good = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel(0.0 if not n else 20.0 if good else -20.0, ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", minInstancesPerNode=min(20, 1 + n // 50), seed=5).fit(
        sample.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = sorted(set().union(*map(tree_rules, forest.trees)), key=lambda r: r.conditions)
    if not rules:
        return RuleModel(0.0, ())
    held = F.array(*[r.column().cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        sample.select("label", array_to_vector(held).alias("features")))
    return RuleModel(float(lasso.intercept), tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1; every row gets one, empty and repeated ones included.

    Other columns stay as they are, whatever their names; an earlier ``quality_score`` is replaced.
    """
    others = docs.drop("quality_score")
    rows = others.select(F.struct(*[F.col(f"`{c}`") for c in others.columns]).alias("_row"), "text")
    return with_statistics(rows).select("_row.*", model.score().alias("quality_score"))
