"""Nearest neighbours by learned binary codes, indexed by substring, and reranked on the vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from audiencekit.llm.staging import kept


def learn_rotations(sample: np.ndarray, n_codes: int, rounds: int = 20) -> np.ndarray:
    """(dimension, n_codes * dimension) directions whose signs form the code.

    Each square part starts as a random rotation and is turned, by alternating between signs and
    the best rotation towards them, until the sample lies close to its codes.
    """
    rng, parts = np.random.default_rng(3), []
    for _ in range(n_codes):
        r = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(sample.T @ np.where(sample @ r >= 0, 1.0, -1.0))
            r = u @ v
        parts.append(r)
    return np.concatenate(parts, 1)


def code(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One row of bytes per vector; each byte is a substring of the code."""
    return np.packbits(vectors @ rotation >= 0, axis=1)


class MultiIndex:
    """For each substring the codes that have a given value there.

    A query is compared once with each value of a substring, not with each code.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.buckets = [np.unique(c, return_inverse=True) for c in codes.T]

    def closest(self, queries: np.ndarray, n: int) -> np.ndarray:
        """(queries, codes) flags of each query's ``n`` closest codes and all that are as close as the last."""
        apart = np.zeros((len(queries), len(self.codes)), np.uint16)
        for k, (values, inverse) in enumerate(self.buckets):
            apart += np.bitwise_count(queries[:, k, None] ^ values)[:, inverse]
        last = min(n, len(self.codes)) - 1
        return apart <= np.partition(apart, last, axis=1)[:, last, None]


def usable(v: Column) -> Column:
    """Not null, not zero, and without null, infinite or NaN components."""
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, queries: Column, *, k: int = 20, n_codes: int = 4, expect: int = 800,
                    share: float = 0.03, sample_rows: int = 4096, block_rows: int = 8192) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double precision; ties go to
    the smaller ``vec_id``.  A query never finds rows with its own id.  Unusable vectors (``usable``)
    and null ids take no part; an id that repeats counts once, with its largest vector.  All vectors
    must have the same dimension.

    The codes' rotations are learned on at most ``sample_rows`` rows; all rows are indexed.  Rows and
    queries are dealt into blocks, and each task searches one block of rows for one block of queries.
    Each query has a radius of its own in each block, which takes in a ``share`` of the block's codes:
    so groups of near copies don't narrow the search for others, and it widens with the table.  In
    small tables the share is higher, for ``expect`` codes in all; the smallest are searched completely.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"), queries.alias("asks"))
    rows = kept(rows.where(F.col("vec_id").isNotNull() & usable(F.col("v"))).groupBy("vec_id")
                .agg(F.max("v").alias("v"), F.max("asks").alias("asks")), "vectors")
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n_queries:
        return spark.createDataFrame([], schema)
    some = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(n)) < sample_rows).limit(2 * sample_rows)
    sample = np.array([r.v for r in some.select("v").collect()] or [rows.select("v").first().v])
    rotation = learn_rotations(sample, n_codes)
    share = min(1.0, max(share, expect / n))

    row_blocks, query_blocks = -(-n // block_rows), -(-n_queries // block_rows)
    block = lambda m: F.pmod(F.xxhash64("vec_id"), F.lit(m)).cast("int")
    spread = lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    stored = rows.select(block(row_blocks).alias("i"), spread(query_blocks).alias("j"), "vec_id", "v")
    asked = rows.where("asks").select(spread(row_blocks).alias("i"), block(query_blocks).alias("j"), "vec_id", "v")

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(stored):
            flat = lambda t: np.stack(t["v"].to_numpy())
            q, x, q_ids, ids = flat(asked), flat(stored), asked["vec_id"].to_numpy(), stored["vec_id"].to_numpy()
            index = MultiIndex(code(x, rotation))
            for at in range(0, len(q), 256):
                hits = index.closest(code(q[at:at + 256], rotation), max(k + 1, int(np.ceil(share * len(x)))))
                for i, hit in enumerate(hits, at):
                    hit = np.flatnonzero(hit & (ids != q_ids[i]))
                    score = (x[hit] * q[i]).sum(1)
                    best = np.lexsort((ids[hit], -score))[:k]
                    out.append((np.full(len(best), q_ids[i]), ids[hit][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = (asked.groupBy("i", "j").cogroup(stored.groupBy("i", "j"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
