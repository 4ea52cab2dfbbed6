"""Remove passages that occur more than once, byte by byte, within a document or across documents.

1. Every string of ``length`` bytes is known by the smallest hash among its grams.  Neighbouring
   strings mostly share it, so a text falls into stretches, about one per third of ``length``.  Equal
   strings have the same smallest hash, wherever they stand, and stretches are compared by it alone.
2. Stretches that are equal as a whole are counted by digest.
3. Of those that share the smallest hash but differ, the bytes are brought together, each distinct
   stretch once, and put in suffix order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from audiencekit.llm.periodic_runs import _mix, slide
from audiencekit.llm.staging import kept

#: Starts whose stretches are worked out at a time, so that a very long text needs little memory.
SLICE = 1 << 20


def stretches(text: bytes, length: int) -> Iterator[tuple[int, int, int, bool]]:
    """(smallest hash, first start, number of starts, whether strings inside may be equal) for all strings of ``length`` bytes."""
    gram = 8 << max(0, (length // 32).bit_length() - 1)
    for at in range(0, len(text) - length + 1, SLICE):
        part = text[at:at + SLICE + length - 1]
        h, have = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)), 8
        h = _mix(h, np.uint64(length))
        while have < gram:
            h, have = _mix(h[:-have], h[have:]), 2 * have
        least = slide(h, length - gram + 1)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        n = np.diff(first, append=len(least)).tolist()
        # equal strings of one stretch bring their smallest gram twice
        inner = [np.count_nonzero(h[i:i + k + length - gram] == least[i]) > 1 for i, k in zip(first.tolist(), n)]
        yield from zip(least[first].view(np.int64).tolist(), (first + at).tolist(), n, inner)


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct ones."""
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=keys[order[:1]]) != 0
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(new)
    return out


def earlier_and_later(text: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``starts`` whether the same ``length`` bytes also begin at an earlier or later one.

    The suffixes at all positions are ordered by their first 8 bytes, then 16 and so on, up to
    ``length``.  An earlier match of that length exists if the nearest smaller position before or after
    a suffix shares so much with it.  Suffixes alike that far are ordered by position, which makes that
    position the direct neighbour before it, and the neighbour after it the next later match.
    """
    padded, have = text + bytes(8), 8
    rank = _ranks(np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64))
    while have < length:
        step = min(have, length - have)
        follow = np.zeros_like(rank)
        follow[:-step] = rank[step:]
        rank, have = _ranks(rank * (len(rank) + 1) + follow), have + step
    order = np.argsort(rank[starts], kind="stable")
    same = np.diff(rank[starts][order]) == 0
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _true_runs(flags: np.ndarray) -> tuple[list[int], list[int]]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist()


def repeated_starts(docs: DataFrame, *, length: int, keep_first: bool, block_bytes: int) -> DataFrame:
    """``doc``, ``content``, ``start`` and ``n``: so many strings from ``start`` on also occur elsewhere.

    ``docs`` has ``doc``, ``content`` (a hash of the text) and ``text`` as bytes.
    """
    owner = ["doc", "content"]

    def cut(batches):
        for b in batches:
            rows = []
            for i, text in enumerate(b["text"]):
                text = text.as_py()
                rows += [(i, h, start, n, inner, xxh3_128_digest(text[start:start + n + length - 1])) for h, start, n, inner in stretches(text, length)]
            of, *found = zip(*rows) if rows else ((),) * 6
            of = pa.array(of, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b["doc"].take(of), b["content"].take(of), *[pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()))]],
                [*owner, "least", "start", "n", "inner", "digest"])

    every = kept(docs.where(F.octet_length("text") >= length).mapInArrow(
        cut, "doc long, content long, least long, start int, n int, inner boolean, digest binary"), "stretches")
    place = F.struct(*owner, "start")
    # stored, so that the join for a stretch found in very many documents can be split
    distinct = kept(every.groupBy("least", "digest").agg(F.min(F.struct(*owner, "start", "n")).alias("first"),
                                                         F.max(F.xxhash64(place)).alias("x"), F.min(F.xxhash64(place)).alias("y"), F.max("inner").alias("inner"))
                    .select("least", "digest", "first", "inner", (F.col("x") != F.col("y")).alias("again")), "distinct-stretches")
    whole = every.join(distinct.where("again").select("digest", "first"), "digest")
    if keep_first:
        whole = whole.where(~place.eqNullSafe(F.struct(*[F.col(f"first.{c}") for c in (*owner, "start")])))
    whole = whole.select(*owner, "start", "n")

    # stretches of one smallest hash: blocks of a bounded size, and every two of them together
    unlike = kept(distinct.groupBy("least").agg(F.count("*").alias("many"), F.max("inner").alias("inner"), F.sum(F.col("first.n") + length).alias("size"))
                  .where("many > 1 OR inner")
                  .select("least", F.ceil(F.col("size") / block_bytes).cast("int").alias("blocks")), "unlike-stretches")
    wanted = distinct.join(unlike, "least").select("first.*", "least", "blocks").groupBy(*owner).agg(
        F.collect_list(F.struct("start", "n", "least", "blocks")).alias("wanted"))
    texts = docs.join(wanted.withColumnsRenamed({"doc": "_d", "content": "_c"}), F.col("doc").eqNullSafe(F.col("_d")) & (F.col("content") == F.col("_c")))
    # a repeated row has the same text, one of them is enough
    slices = texts.select(*owner, F.explode(F.transform("wanted", lambda w: F.struct(
        w["start"].alias("start"), w["least"].alias("least"), w["blocks"].alias("blocks"),
        F.substring("text", w["start"] + 1, w["n"] + length - 1).alias("bytes")))).alias("s")).select(*owner, "s.*")
    own = F.pmod(F.xxhash64(*owner, "start"), "blocks").cast("int")
    cells = (slices.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("least", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), *owner, "start", "bytes"))

    def compare(batches):
        held, size, last = [], 0, None
        for b in batches:
            for row in zip(*[b[c].to_pylist() for c in ("least", "i", "j", *owner, "start", "bytes")]):
                # cells of one smallest hash have stretches in common, which must not meet themselves
                if last and row[:3] != last and (size >= block_bytes or row[0] == last[0]):
                    yield found(held)
                    held, size = [], 0
                if not held or row[:6] != held[-1][:6]:
                    held.append(row)
                    size += len(row[6])
                last = row[:3]
        yield found(held)

    def found(held: list[tuple]) -> pa.RecordBatch:
        out = []
        if held:
            sizes = np.array([len(r[6]) for r in held])
            n = sizes - length + 1
            first = np.cumsum(n) - n
            starts = np.arange(n.sum()) + np.repeat(np.cumsum(sizes) - sizes - first, n)
            earlier, later = earlier_and_later(b"".join([r[6] for r in held]), starts, length)
            flags = earlier if keep_first else earlier | later
            for row, at, many in zip(held, first.tolist(), n.tolist()):
                if flags[at:at + many].any():
                    out += [(row[3], row[4], row[5] + s, k) for s, k in zip(*_true_runs(flags[at:at + many]))]
        columns = list(zip(*out)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], [*owner, "start", "n"])

    order = ["least", "i", "j", *owner, "start"]
    parts = cells.repartition("least", "i", "j").sortWithinPartitions(*order)
    return whole.unionByName(parts.mapInArrow(compare, "doc long, content long, start int, n int"))


def drop_repeated_passages(docs: DataFrame, *, length: int = 400, keep_first: bool = True, block_bytes: int = 1 << 23) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` (removed, ``start`` and ``stop`` in bytes) and ``kept`` (the other bytes).

    Removed is every byte inside a string of ``length`` bytes (8 or more) that also begins elsewhere, in
    the same document or another; with ``keep_first`` only if it begins earlier, in the order of ids and
    positions.  So the first copy of a passage stays.  Matches may overlap, are judged on the texts as
    they come, and never reach over the end of a document.  ``kept`` may be cut inside a character.

    A null text counts as empty.  Rows with equal ``doc_id`` and text count as one document and come
    back as often.  Null ids come first in order.  Other columns of ``docs`` aren't returned.

    Tasks compare about ``block_bytes`` at a time.  A passage in very many documents, each with other
    words around it, is cut into blocks of that size, and every two of them are compared.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64(text).alias("content"), text.cast("binary").alias("text"))
    starts = repeated_starts(rows, length=length, keep_first=keep_first, block_bytes=block_bytes)
    starts = starts.groupBy(F.col("doc").alias("_d"), F.col("content").alias("_c")).agg(F.collect_list(F.struct("start", "n")).alias("starts"))

    def cut(batches):
        for b in batches:
            left, spans = [], []
            for text, starts in zip(b["text"], b["starts"]):
                text, of_text = text.as_py(), []
                for start, n in sorted((s["start"], s["n"]) for s in starts.as_py() or ()):
                    stop = start + n + length - 1
                    if of_text and start <= of_text[-1][1]:
                        of_text[-1][1] = max(stop, of_text[-1][1])
                    else:
                        of_text.append([start, stop])
                ends = [0, *[x for span in of_text for x in span], len(text)]
                left.append(b"".join([text[i:j] for i, j in zip(ends[::2], ends[1::2])]))
                spans.append([{"start": i, "stop": j} for i, j in of_text])
            yield pa.RecordBatch.from_arrays(
                [b["doc"], pa.array([len(t.as_buffer()) for t in b["text"]], pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(left, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    found = rows.join(starts, F.col("doc").eqNullSafe(F.col("_d")) & (F.col("content") == F.col("_c")), "left").select("doc", "text", "starts")
    return found.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
