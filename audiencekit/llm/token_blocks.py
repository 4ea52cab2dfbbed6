"""Token ids on disk in patched frame-of-reference blocks.

A table of segments, each holding whole documents in ascending id order and their ids as one
payload.  The payload, all little-endian, is

    uint32       number of ids
    uint32[b]    index: first 64-bit word of each block
    uint32[b]    smallest id of each block
    uint8[b]     bits per id of each block
    uint16[b]    exceptions of each block
    uint64[...]  blocks: ids less the smallest, packed
    uint16[x]    positions of the exceptions in their blocks
    uint32[x]    ids of the exceptions

with b blocks of 512 ids; the last is filled up with its smallest id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from audiencekit.llm.tokens import word_ids

BLOCK = 512
#: Share of a block's ids that its width must hold; the others are exceptions.
COVERED = 0.95
SEGMENTS = ("shard int, first_doc long, first_token long, n_tokens long, doc_ids array<long>, "
            "doc_tokens array<long>, payload binary")


def _pack(v: np.ndarray, width: int) -> np.ndarray:
    """(blocks, 512) values below 2**width -> (blocks, 8 * width) words; each 64 values fill ``width`` words."""
    v = v.reshape(-1, 64).astype(np.uint64)
    out = np.zeros((len(v), width), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        out[:, word] |= v[:, i] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= v[:, i] >> np.uint64(64 - shift)
    return out.reshape(-1, BLOCK // 64 * width)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    words = words.reshape(-1, width)
    out = np.empty((len(words), 64), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        out[:, i] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
    return (out & np.uint64((1 << width) - 1)).reshape(-1, BLOCK)


def encode_ids(ids: np.ndarray) -> bytes:
    """The payload for any number of unsigned 32-bit ids."""
    n = -(-len(ids) // BLOCK)
    full = np.empty(n * BLOCK, np.uint32)
    full[:len(ids)] = ids
    if n:
        full[len(ids):] = ids[(n - 1) * BLOCK:].min()
    full = full.reshape(n, BLOCK)
    low = full.min(1, initial=0xFFFFFFFF) if n else np.empty(0, np.uint32)
    over = full - low[:, None]
    kth = int(COVERED * (BLOCK - 1))
    reach = np.partition(over, kth, axis=1)[:, kth] if n else low
    width = np.maximum(1, np.ceil(np.log2(reach.astype(np.float64) + 1))).astype(np.uint8)
    odd = (over >> np.minimum(width, 31)[:, None].astype(np.uint32)) > 0
    odd[width > 31] = False
    start = np.zeros(n + 1, np.int64)
    np.cumsum(width.astype(np.int64) * (BLOCK // 64), out=start[1:])
    words = np.empty(start[-1], np.uint64)
    small = np.where(odd, 0, over)
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        words[start[own][:, None] + np.arange(BLOCK // 64 * int(w))] = _pack(small[own], int(w))
    parts = (np.uint32(len(ids)).astype("<u4"), start[:-1].astype("<u4"), low.astype("<u4"), width,
             odd.sum(1).astype("<u2"), words.astype("<u8"), np.nonzero(odd)[1].astype("<u2"), full[odd].astype("<u4"))
    return b"".join(p.tobytes() for p in parts)


def decode_ids(payload: bytes, begin: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``begin`` to ``end`` of a payload; only the blocks that hold them are unpacked."""
    total = int(np.frombuffer(payload, "<u4", 1)[0])
    n, at = -(-total // BLOCK), 4
    end = total if end is None else min(end, total)

    def take(kind: str, k: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(payload, kind, k, at)
        at += out.nbytes
        return out

    start, low, width, n_odd = take("<u4", n), take("<u4", n), take("u1", n), take("<u2", n)
    words = take("<u8", int(width.astype(np.int64).sum()) * (BLOCK // 64))
    odd_end = np.cumsum(n_odd, dtype=np.int64)
    where, values = take("<u2", int(n_odd.sum(dtype=np.int64))), take("<u4", int(n_odd.sum(dtype=np.int64)))
    a, b = begin // BLOCK, -(-end // BLOCK)
    if begin >= end:
        return np.empty(0, np.uint32)
    out = np.empty((b - a, BLOCK), np.uint32)
    for w in np.unique(width[a:b]):
        own = np.flatnonzero(width[a:b] == w)
        packed = words[start[a:b][own].astype(np.int64)[:, None] + np.arange(BLOCK // 64 * int(w))]
        out[own] = _unpack(packed, int(w)).astype(np.uint32) + low[a:b][own][:, None]
    x = slice(odd_end[a] - n_odd[a], odd_end[b - 1])
    out[np.repeat(np.arange(b - a), n_odd[a:b]), where[x]] = values[x]
    return out.reshape(-1)[begin - a * BLOCK:end - a * BLOCK]


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, *, end_id: int = 2, segment_tokens: int = 1 << 20) -> None:
    """Encode every text, close it with ``end_id`` and write the ids to ``path``, ordered by ``doc_id``.

    A segment takes documents until it has ``segment_tokens`` ids.  Null and empty texts have the
    end id only.  Null ids come first; rows that repeat an id follow each other in any order.
    ``tokenizer_file`` must be readable at the same path by every executor.
    """

    def encode(batches):
        ids_of, end, shard = word_ids(tokenizer_file), np.uint32(end_id).astype("<u4").tobytes(), TaskContext.get().partitionId()
        docs, parts, n, first = [], [], 0, 0

        def segment():
            lengths = [len(p) // 4 for p in parts]
            row = {"shard": shard, "first_doc": docs[0], "first_token": first, "n_tokens": n, "doc_ids": docs,
                   "doc_tokens": lengths, "payload": encode_ids(np.frombuffer(b"".join(parts), "<u4"))}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for b in batches:
            for doc, text in zip(b["doc_id"].to_pylist(), b["text"]):
                docs.append(doc)
                parts.append(ids_of(text.as_py()) + end)
                n += len(parts[-1]) // 4
                if n >= segment_tokens:
                    yield segment()
                    docs, parts, n, first = [], [], 0, first + n
        if docs:
            yield segment()

    arrow = pa.schema([("shard", pa.int32()), ("first_doc", pa.int64()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
                       ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("payload", pa.binary())])
    read = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    (read.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, SEGMENTS)
     .write.option("compression", "none").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian uint32).

    Where shards start is summed from one row per shard, which is all that meets in one task.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    shards = segments.groupBy("shard").agg(F.min(F.struct(F.col("first_doc"), F.col("shard"))).alias("place"), F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(W.orderBy("place").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    begins = F.broadcast(shards.select("shard", before.alias("begin")))

    def decode(batches):
        for b in batches:
            for r in b.to_pylist():
                ids = decode_ids(r["payload"]).astype("<u4", copy=False)
                ends = np.cumsum(r["doc_tokens"])
                starts = ends - r["doc_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r["doc_ids"], pa.int64()), pa.array(starts + r["begin"] + r["first_token"]),
                     pa.array(r["doc_tokens"], pa.int64()), pa.array([ids[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (segments.join(begins, "shard").select("begin", "first_token", "doc_ids", "doc_tokens", "payload")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
