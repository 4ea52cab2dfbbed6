"""Model evaluation: ROC curve and AUC, confusion matrix, classification report.

Everything is computed from per-score counts.  The ROC's running sums use
``running_totals`` (bucketed, with a bounded offsets table), so the curve of
an audience with very many distinct scores is not gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions.ranking import running_totals


class OneClassError(ValueError):
    """Raised when a metric or a fit needs both classes and sees one."""


def _score_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def _totals(counts: DataFrame) -> tuple[int, int]:
    row = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    p, n = int(row["p"] or 0), int(row["n"] or 0)
    if p == 0 or n == 0:
        raise OneClassError("ROC needs both classes; only one is present")
    return p, n


def roc_curve(df: DataFrame, *, score: str = "score", label: str = "target") -> DataFrame:
    """threshold, fpr, tpr and auc (same on every row), one row per distinct score."""
    counts = _score_counts(df, score, label).cache()
    p, n = _totals(counts)
    cum = running_totals(counts, "threshold", ["pos", "neg"], descending=True)
    curve = cum.select(
        "threshold",
        (F.col("neg_cum") / F.lit(float(n))).alias("fpr"),
        (F.col("pos_cum") / F.lit(float(p))).alias("tpr"),
        # trapezoid strip of this threshold: negatives here x (positives above + half of those here)
        (F.col("neg") * (F.col("pos_cum") - F.col("pos") + F.col("pos") / 2.0)).alias("__area"))
    area = curve.agg(F.sum("__area")).first()[0] / (float(p) * float(n))
    return curve.select("threshold", "fpr", "tpr", F.lit(area).alias("auc"))


def auc(df: DataFrame, *, score: str = "score", label: str = "target") -> float:
    """Area under the ROC curve with tied scores as one point (Mann-Whitney)."""
    return roc_curve(df, score=score, label=label).select("auc").first()[0]


def _cells(df: DataFrame, score: str, label: str, cutoff: float) -> DataFrame:
    pred = F.col(score) >= F.lit(cutoff)
    truth = F.col(label) == 1
    return df.agg(F.count_if(~truth & ~pred).alias("tn"), F.count_if(~truth & pred).alias("fp"),
                  F.count_if(truth & ~pred).alias("fn"), F.count_if(truth & pred).alias("tp"))


def score_deciles(scores: DataFrame, *, by: str = "campaign", score: str = "score") -> DataFrame:
    """Add ``decile``: 1 for the tenth of a group's customers with the highest scores; ties by smaller id.

    Scores from 0 to 1 are cut into 65,536 ranges, whose counts give the rank at which each range
    begins.  So a group is ranked exactly without being sorted in one task.
    """
    cut = scores.withColumn("_range", F.floor((1 - F.col(score)) * 65_536).cast("int"))
    counts = cut.groupBy(by, "_range").agg(F.count("*").alias("_n"))
    group = Window.partitionBy(by)
    starts = counts.select(by, "_range", F.sum("_n").over(group).alias("_all"), F.coalesce(
        F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(by, "_range").orderBy(F.desc(score), "customer_id"))
    return (cut.join(starts, [by, "_range"]).withColumn("decile", F.ceil(10 * rank / F.col("_all")).cast("int"))
            .drop("_range", "_all", "_before"))


def decile_lift(ranked: DataFrame, buyers: DataFrame, *, by: str = "campaign") -> DataFrame:
    """How many customers of each ``decile`` are among ``buyers`` (group and ``customer_id``, each once), and the lift over all."""
    met = ranked.join(buyers.select(by, "customer_id", F.lit(1).alias("bought")), [by, "customer_id"], "left")
    counts = met.groupBy(by, "decile").agg(F.count("*").alias("customers"), F.count("bought").alias("buyers"))
    whole = Window.partitionBy(by)
    rate = F.col("buyers") / F.col("customers")
    counts = counts.withColumns({"buy_rate": rate, "campaign_customers": F.sum("customers").over(whole), "campaign_buyers": F.sum("buyers").over(whole)})
    lift = F.try_divide(F.col("buy_rate"), F.col("campaign_buyers") / F.col("campaign_customers"))
    return counts.select(by, "decile", "customers", "buyers", "buy_rate", lift.alias("lift"), "campaign_customers", "campaign_buyers")


def confusion_matrix(df: DataFrame, *, score: str = "score", label: str = "target",
                     cutoff: float = 0.5) -> DataFrame:
    """Four rows (TN, FP, FN, TP): count and share of all rows."""
    cells = _cells(df, score, label, cutoff)
    long = cells.select(F.expr("stack(4, 'TN', tn, 'FP', fp, 'FN', fn, 'TP', tp) AS (cell, count)"),
                        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("__all"))
    return long.select("cell", F.col("count").cast("long").alias("count"),
                       F.when(F.col("__all") > 0, F.col("count") / F.col("__all")).otherwise(0.0).alias("share"))


def _div(a, b):
    return F.when(b > 0, a.cast("double") / b).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, *, score: str = "score", label: str = "target",
                          cutoff: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages."""
    c = _cells(df, score, label, cutoff)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    s0, s1 = tn + fp, fn + tp
    allr = s0 + s1
    p0, r0 = _div(tn, tn + fn), _div(tn, s0)
    p1, r1 = _div(tp, tp + fp), _div(tp, s1)
    f0, f1 = _div(2 * p0 * r0, p0 + r0), _div(2 * p1 * r1, p1 + r1)
    acc = _div(tp + tn, allr)
    wavg = lambda a, b: _div(a * s0 + b * s1, allr)
    rows = c.select(
        F.struct(p0.alias("p"), r0.alias("r"), f0.alias("f"), s0.alias("s")).alias("c0"),
        F.struct(p1.alias("p"), r1.alias("r"), f1.alias("f"), s1.alias("s")).alias("c1"),
        F.struct(acc.alias("p"), acc.alias("r"), acc.alias("f"), allr.alias("s")).alias("acc"),
        F.struct(((p0 + p1) / 2).alias("p"), ((r0 + r1) / 2).alias("r"), ((f0 + f1) / 2).alias("f"),
                 allr.alias("s")).alias("macro"),
        F.struct(wavg(p0, p1).alias("p"), wavg(r0, r1).alias("r"), wavg(f0, f1).alias("f"),
                 allr.alias("s")).alias("weighted"))
    long = rows.select(F.expr(
        "stack(5, '0', c0, '1', c1, 'accuracy', acc, 'macro avg', macro, 'weighted avg', weighted) AS (label, m)"))
    return long.select("label", F.col("m.p").alias("precision"), F.col("m.r").alias("recall"),
                       F.col("m.f").alias("f1"), F.col("m.s").cast("long").alias("support"))
