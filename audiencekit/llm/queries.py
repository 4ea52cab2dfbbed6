"""The operators applied to whole tables: functions of a session and the folder holding the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.alignment import align_tokens, weigh_links
from audiencekit.llm.line_dedup import drop_shared_lines
from audiencekit.llm.mixing import mix_documents
from audiencekit.llm.nearest import nearest_vectors
from audiencekit.llm.packing import pack_documents
from audiencekit.llm.periodic_runs import shorten_runs
from audiencekit.llm.quality_model import fit_quality_model, score_quality
from audiencekit.llm.quality_rules import filter_by_rules
from audiencekit.llm.repeated_passages import drop_repeated_passages
from audiencekit.llm.similar_docs import similar_documents
from audiencekit.llm.token_blocks import read_tokens, write_tokens
from audiencekit.llm.token_counts import count_tokens
from audiencekit.llm.url_filter import UrlRule, judge_urls
from audiencekit.session import scratch_path

URL_RULES = (UrlRule("org", "/", True), UrlRule("example.org", "/es/", False), UrlRule("example.org", "/en/1", False),
             UrlRule("com", "/fr/", True), UrlRule("com", "/de/", False))
#: Shares of tokens: well-written text only.
TARGETS = {"clean": 1.0, "toxic": 0.0, "junk": 0.0}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def domain_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` from the quality and toxicity marks; rows without a mark are left out."""
    domain = F.when(F.col("quality") == 0, "junk").when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "clean")
    return labels.select("doc_id", domain.alias("domain")).where("domain IS NOT NULL")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), scratch_path(spark, "token-counts"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page, by rule or by its host's reputation."""
    return judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; the rest can test it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read(spark, tables_dir, "labels").where(~held_out))
    score = F.col("quality_score")
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def rule_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether the adaptive rules keep it."""
    return filter_by_rules(read(spark, tables_dir, "documents"))


def token_block_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to block files, read them back and return their place and checksum."""
    path = scratch_path(spark, "token-blocks")
    write_tokens(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should occur for the target shares of clean, toxic and junk text."""
    labels = domain_labels(read(spark, tables_dir, "labels"))
    mixed = mix_documents(read(spark, tables_dir, "documents").select("doc_id", "text"), labels, TARGETS, keep_text=False)
    return mixed.select("*", *[F.get("posterior", F.lit(i)).alias(f"p_{k}") for i, k in enumerate(TARGETS)]).drop("posterior")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies."""
    return similar_documents(read(spark, tables_dir, "documents"))


def line_dedup_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to others, and a digest of what remains."""
    out = drop_shared_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def passage_removal_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document loses when every copy of a repeated 400-byte passage goes, and a digest of the rest."""
    out = drop_repeated_passages(read(spark, tables_dir, "documents"), length=400, keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the one with most periods, and digests of all runs and of the shortened text."""
    found = shorten_runs(docs)
    # as doubles, quotients of numbers below 2^26 are equal only if they are equal exactly
    place = lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    most = found.withColumn("most", F.array_min(F.transform("runs", place)))
    return most.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[F.col(f"most.{k}").alias(k) for k in ("start", "length", "period")],
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens correspond in each document, and how usual its pairs of tokens are in all of them."""
    aligned = align_tokens(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
