"""Drop lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.staging import kept

WHITE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The form in which lines are compared: stripped of white space, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, UPPER.lower())


def drop_shared_lines(docs: DataFrame, *, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Documents without the lines they share with others.

    A line whose key has at least ``min_chars`` characters and occurs in at least ``min_docs``
    documents stays only in the one with the smallest ``doc_id``, there as often as it was.  The
    rest of each text keeps its order.  Returns the columns of ``docs`` with the new ``text``, and
    ``n_lines`` (before) and ``n_dropped``; columns of ``docs`` with these two names are replaced.
    ``_gone`` and ``_lines`` are names of its own.

    A null or empty text is one empty line and comes back as ''.  Rows that repeat a ``doc_id``
    count as one document.  Rows with a null ``doc_id`` lose nothing and count for no line.

    Only line hashes (128 bits) are counted and joined, so a line found in very many documents is
    summed before the shuffle and its join can be split; texts move once, by document.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.drop("n_lines", "n_dropped").withColumn("text", text)
    lines = rows.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    keyed = lines.select("doc_id", "at", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    # a second hash from another seed makes chance matches negligible at any size
    hashed = kept(keyed.select("doc_id", "at", F.xxhash64("key").alias("h1"),
                               F.xxhash64(F.lit(1), "key").alias("h2")), "lines")
    shared = hashed.groupBy("h1", "h2").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"),
                                            *_doc_count(min_docs))
    shared = shared.where("keeper < last" if min_docs <= 2 else F.col("n_docs") >= min_docs)
    # stored, as Spark can't split the join for a frequent line while an aggregation is part of it
    shared = kept(shared.select("h1", "h2", "keeper"), "shared-lines")
    gone = (hashed.join(shared, ["h1", "h2"]).where("doc_id > keeper")
            .groupBy("doc_id").agg(F.collect_set("at").alias("_gone")))
    # a column of its own, so that the text is split once and not for each line
    out = rows.join(gone, "doc_id", "left").withColumn("_lines", F.split("text", "\n"))
    every = F.col("_lines")
    left = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), "_gone")  # in order
    return out.select(
        *[F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(every, i)), "\n")).alias("text")
          if c == "text" else F.col(f"`{c}`") for c in rows.columns],
        F.size(every).cast("long").alias("n_lines"), F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"))


def _doc_count(min_docs: int) -> list[Column]:
    """Exact distinct documents; two are told apart by the smallest and largest id alone."""
    return [] if min_docs <= 2 else [F.countDistinct("doc_id").alias("n_docs")]
