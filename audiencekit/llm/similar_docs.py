"""Find groups of documents whose five-word shingles mostly agree.

Texts are compared by the Jaccard similarity of their sets of shingles.  The work has three parts:

1. A sketch per document brings together documents that may be similar.  It has 32 keys, each made
   of four minima of hashed shingles.  Two documents at the limit of 0.75 share none of them with a
   probability of 6 in a million, and more similar ones with a far smaller one.
2. Within such a cluster an R-tree over count vectors finds the pairs to verify.  Shingles are
   hashed into groups, and a document is the point of its counts per group.  Two documents can
   share at most the sum over groups of the smaller count; a node of the tree bounds that sum for
   all documents below it.
3. What survives is compared shingle by shingle, and links are joined to components.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from audiencekit.llm.components import components
from audiencekit.llm.staging import kept

WORDS = 5
KEYS, MINIMA = 32, 4
GROUPS = 64
FANOUT = 16


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles; one for a shorter text, none without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    """
    words = text.lower().split()
    h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return h
    k = min(WORDS, len(h))
    out = np.full(len(h) - k + 1, k, np.uint64)
    for i in range(k):
        out = (out ^ h[i:len(h) - k + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


@cache
def _mixers() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    shape = (KEYS * MINIMA, 1)
    return rng.integers(0, 1 << 32, shape, np.uint32), rng.integers(0, 1 << 31, shape, np.uint32) * np.uint32(2) + np.uint32(1)


def cluster_keys(s: np.ndarray) -> np.ndarray:
    """The sketch's keys for a non-empty set of shingles."""
    flip, factor = _mixers()
    x, lowest = (s >> np.uint64(32)).astype(np.uint32), np.full(KEYS * MINIMA, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 4096):
        np.minimum(lowest, ((x[i:i + 4096] ^ flip) * factor).min(1), out=lowest)
    out = np.arange(KEYS, dtype=np.uint64)
    for column in lowest.reshape(KEYS, MINIMA).T:
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (equal for equal sets) and ``keys`` of every document."""

    def sketch(batches):
        for b in batches:
            sets = [shingles(t.as_py()) for t in b["text"]]
            keys = [cluster_keys(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([xxh3_128_digest(s) for s in sets], pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "content", "keys"])

    text = F.coalesce("text", F.lit("")).cast("binary")
    return (docs.select(F.col("doc_id").cast("long"), text.alias("text"))
            .mapInArrow(sketch, "doc_id long, n_shingles long, content binary, keys array<long>"))


class CountTree:
    """A packed R-tree over count vectors; ``candidates`` may return false pairs but misses none."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets], np.int64)
        self.points = np.stack([np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets]).astype(np.int32)
        # neighbours in a node should be alike: by size first, then by the heaviest group
        self.order = np.lexsort((self.points.argmax(1), self.size))
        self.levels = [(self.points[self.order], self.size[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            top, least = self.levels[-1]
            cuts = np.arange(0, len(top), FANOUT)
            self.levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(least, cuts)))

    def candidates(self, i: int, percent: int) -> np.ndarray:
        """Documents whose bound on the shared shingles allows ``percent`` similarity with document ``i``."""
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, least = self.levels[depth]
            shared = np.minimum(top[at], self.points[i]).sum(1, dtype=np.int64)
            at = at[(100 + percent) * shared >= percent * (self.size[i] + least[at])]
            if depth:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first index of its component under the exact similarity limit."""
    tree, root = CountTree(sets), np.arange(len(sets))
    for i, s in enumerate(sets):
        near = tree.candidates(i, percent)
        near = near[near > i]
        while (near := near[root[near] != root[i]]).size:  # members of one component need no comparison
            j, near = near[0], near[1:]
            both = len(np.intersect1d(s, sets[j], assume_unique=True))
            if (100 + percent) * both >= percent * (len(s) + len(sets[j])):
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
    return root


def similar_documents(docs: DataFrame, *, percent: int = 75, cell_shingles: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents link when ``percent`` or more of their joint shingles are shared; ``component_id`` is
    the smallest ``doc_id`` reachable by links.  Null, empty and blank texts link with nothing.
    Repeated rows come back as often; a null ``doc_id`` has itself as its component.

    Equal sets are first reduced to one document.  A cluster with more than ``cell_shingles``
    shingles is cut into blocks, and every two blocks are compared in a task of their own, so no
    group of copies has to fit in memory.
    """
    text = F.coalesce("text", F.lit(""))
    every = kept(sketches(docs), "sketches")
    sets = every.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = kept(sets.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")), "distinct-sets")

    keyed = sets.join(firsts.select("doc_id", "content"), ["doc_id", "content"], "left_semi").select("doc_id", F.explode("keys").alias("key"))
    leads = keyed.groupBy("key").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead < last")
    clusters = components(keyed.join(leads, "key").where("doc_id > lead").select(F.col("doc_id").alias("a"), F.col("lead").alias("b")))

    members = clusters.withColumnsRenamed({"node": "doc_id", "component": "cluster"}).join(firsts, "doc_id")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / cell_shingles).cast("int").alias("n_blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    cells = (members.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int"))
             .select("doc_id", "cluster", "own", other.alias("other"))
             .select("doc_id", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    texts = docs.select(F.col("doc_id").cast("long"), text.cast("binary").alias("text")).join(cells, "doc_id").dropDuplicates(["doc_id", "cluster", "i", "j"])

    def link(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        ids = cell["doc_id"].to_numpy()
        root = linked([shingles(t.as_py()) for t in cell["text"]], percent)
        own = root != np.arange(len(root))
        return pa.table({"a": ids[own], "b": ids[root[own]]})

    links = texts.select("cluster", "i", "j", "doc_id", "text").groupBy("cluster", "i", "j").applyInArrow(link, "a long, b long")
    found = components(links).withColumnsRenamed({"node": "first_id", "component": "found"})
    groups = firsts.select("content", F.col("doc_id").alias("first_id")).join(found, "first_id", "left")
    return (every.join(groups, "content", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "first_id", "doc_id")).alias("component_id")))


def drop_similar(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest ``doc_id``.

    Rows with a null ``doc_id`` stay.
    """
    gone = similar_documents(docs, **options).where("component_id < doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
