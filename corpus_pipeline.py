"""From raw documents to packed training sequences.

Low-quality documents go, lines that documents share stay once, one document of each group of near
copies stays, abusive text goes as far as it is recognised, and what remains is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.line_dedup import drop_shared_lines
from audiencekit.llm.mixing import mix_documents, repeat_by_rate
from audiencekit.llm.packing import pack_documents
from audiencekit.llm.quality_model import fit_quality_model, score_quality
from audiencekit.llm.queries import TARGETS, domain_labels, read, tokenizer_file
from audiencekit.llm.similar_docs import drop_similar
from audiencekit.llm.staging import kept


def as_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole ``row``, whose columns no operator replaces."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labels, finds good at least as likely as not."""
    model = fit_quality_model(docs, read(spark, sf_dir, "labels"))
    # written first: a filter on the score itself would repeat the statistics for each of its rules
    return kept(score_quality(as_rows(docs), model).drop("text"), "scored").where("quality_score >= 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; ``n_chars`` follows the text."""
    out = drop_shared_lines(docs)
    return out.selectExpr(*["length(text) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_similar(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target shares of clean, toxic and junk text ask for."""
    mixed = mix_documents(as_rows(docs), domain_labels(read(spark, sf_dir, "labels")), TARGETS, keep_text=False)
    return repeat_by_rate(mixed).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality", keep_good), ("shared lines", drop_repeated_lines), ("near copies", keep_one_of_similar),
          ("mixing", mix_to_targets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents``, each to what the one before has written."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
