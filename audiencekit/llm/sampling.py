"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.staging import kept


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``most_rows`` labelled documents, chosen by hash.

    All of them, if there are fewer.  Null labels are left out.  Of repeated ids one label counts.
    The sample's ids have a bounded size and are broadcast, so texts aren't shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    n = max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < most_rows)
    text = F.coalesce("text", F.lit(""))
    return kept(docs.select("doc_id", text.alias("text")).join(F.broadcast(chosen), "doc_id"), "labelled")
