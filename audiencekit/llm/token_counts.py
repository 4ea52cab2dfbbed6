"""Count tokens once per distinct text and tokenizer, and remember the counts."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.staging import kept
from audiencekit.llm.tokens import token_counter

CACHE = "content binary, tokenizer string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """Changes with the tokenizer file, so that counts of an older version are never used."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts; empty only if nothing has been stored at ``path`` yet."""
    try:
        return spark.read.schema(CACHE).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, *, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    Texts are known by their SHA-256.  Those not yet in the table at ``cache`` are encoded once,
    however many documents hold them, and appended to it.  Null counts as the empty text, which has
    no tokens.  Texts are otherwise compared as they are, since any other change could alter the
    count.  Repeated rows come back as often; ids may be null.

    Two runs that fill the cache at once may store a text twice, with the same count; readers take
    one of them.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer_file)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))
    sizes = kept(texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")), "text-sizes")

    known = lambda: (read_cache(spark, cache).where(F.col("tokenizer") == version)
                     .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    owners = sizes.groupBy("content").agg(F.min("doc_id").alias("owner")).join(known(), "content", "left_anti")
    # one document stands for all with its text; joined by its id, so copies don't meet in one task
    owner = owners.withColumnRenamed("content", "_content")
    misses = texts.join(owner, texts["doc_id"].eqNullSafe(owner["owner"]) & (texts["content"] == owner["_content"]), "left_semi")

    def encode(batches):
        count = token_counter(tokenizer_file)
        for b in batches:
            n = pa.array([count(t.as_py()) for t in b["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([b["content"], pa.array([version] * len(n)), n], ["content", "tokenizer", "n_tokens"])

    misses.select("content", "text").mapInArrow(encode, CACHE).write.mode("append").parquet(cache)
    # stored, as Spark can't split the join for a text of very many documents while an aggregation is part of it
    return sizes.join(kept(known(), "known-counts"), "content", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
