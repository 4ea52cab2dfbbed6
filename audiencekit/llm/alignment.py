"""Align the tokens that two tokenizers cut the same texts into, and weigh their links over all texts."""

from __future__ import annotations

import functools
import json
import os
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.staging import kept

SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<long>"
#: Words met last that a worker process keeps at hand, about 500 bytes each; as many earlier ones stay until these are full.
RECENT_WORDS = 100_000
#: Rows whose tokens and links are in memory at once.
ROWS_AT_ONCE = 256
#: White space before more white space, or a space at the end: there a token may reach over the space.
OPEN_SPACE = re.compile(r"\s\s| \Z")
PART = re.compile(r"[ \n][^ \n]*")
GPT_BYTES = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    rest = [b for b in range(256) if b not in GPT_BYTES]
    return {chr(b): b for b in GPT_BYTES} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of two tokenizations of the same bytes, given where tokens end.

    Each token points to the one of the other side that holds its last byte: of those it overlaps
    it reaches farthest to the right.  A token at whose end both sides end is the last of its group
    and points to itself.  Following the pointers of pointers doubles the distance each time, until
    every token points to the last of its group.
    """
    n = len(a_ends)
    to_b, to_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    after = np.concatenate([n + to_b, np.where(a_ends[to_a] == b_ends, n + np.arange(len(b_ends)), to_a)])
    while ((farther := after[after]) != after).any():
        after = farther
    last, group = np.unique(after, return_inverse=True)
    return group[:n], group[n:]


def token_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share a byte."""
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), side="right")
    many = np.searchsorted(b_ends, a_ends) - first + 1
    before = np.cumsum(many) - many
    return np.repeat(np.arange(len(a_ends)), many), np.arange(many.sum()) + np.repeat(first - before, many)


class Aligned(NamedTuple):
    """A stretch of text in both vocabularies; ``links`` holds a pair of ids in each 8 bytes."""
    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


class Aligner:
    """Aligns texts, each with a space before it, and keeps the words it has met at hand.

    ``bytes_file`` is a byte-level vocabulary of ``tokenizers``, ``pieces_file`` a ``sentencepiece``
    model.  In both a single space or line break begins a new token, so a text's tokens are those of
    its words one after another.  Texts with white space in a row are aligned whole, as all texts are
    for vocabularies without this property.
    """

    def __init__(self, bytes_file: str, pieces_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        spec, letters = json.loads(Path(bytes_file).read_text(encoding="utf-8")), byte_letters()
        self.a = Tokenizer.from_str(json.dumps(spec))
        self.a.encode_special_tokens = True
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in spec["model"]["vocab"].items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if letters.keys() >= set(token) else b""
        self.b = b = SentencePieceProcessor(model_file=pieces_file)
        pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = [np.array(list(map(len, v)), np.int64) for v in (self.a_bytes, self.b_bytes)]
        steps = spec["pre_tokenizer"] or {}
        self.apart = steps.get("type") == "ByteLevel" and steps.get("use_regex", True) and not spec["normalizer"] \
            and not any("▁" in p.lstrip("▁") or "\n" in p for p in pieces) \
            and b.normalize("a\u00a0ﬁ  b ") == "▁a\u00a0ﬁ▁▁b▁"
        self.known: dict[str, Aligned | None] = {}
        self.earlier: dict[str, Aligned | None] = {}

    def __call__(self, text: str) -> list[Aligned] | None:
        """The text's parts in order; None if a vocabulary doesn't give back its bytes, or it is empty."""
        if not text:
            return None
        text = f" {text}"
        if not self.apart or "▁" in text or OPEN_SPACE.search(text):
            return self._align([text])
        parts = PART.findall(text)
        if new := {p for p in parts if p not in self.known}:
            if len(self.known) > RECENT_WORDS:
                self.known, self.earlier, new = {}, self.known, set(parts)
            self.known.update((p, self.earlier[p]) for p in new if p in self.earlier)
            if new := [p for p in new if p not in self.known]:
                self.known.update(zip(new, self._align(new) or [(self._align([p]) or [None])[0] for p in new]))
        found = list(map(self.known.__getitem__, parts))
        return None if None in found else found

    def _align(self, parts: list[str]) -> list[Aligned] | None:
        """Align ``parts``, written one after another, at once; None unless both sides give back their bytes."""
        text = "".join(parts)
        a = self.a.encode(text, add_special_tokens=False).ids
        # the model puts a space before each text
        b = self.b.encode(text[1:]) if text[0] == " " else self.b.encode(text)[1:]
        if not b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == text.encode():
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        a_group, b_group = token_groups(a_ends, b_ends)
        left, right = token_links(a_ends, b_ends)
        links = (a[left] << 32 | b[right]).astype("<i8").tobytes()
        cuts = lambda of: np.flatnonzero(np.diff(of, prepend=-1, append=-1)).tolist()
        a_text, b_text, a_cuts, b_cuts = list(map(str, a.tolist())), list(map(str, b.tolist())), cuts(a_group), cuts(b_group)
        shown = [f"{','.join(a_text[i:j])}|{','.join(b_text[k:m])}" for i, j, k, m in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])]
        ends = np.cumsum([len(p.encode()) for p in parts])
        a_stop, b_stop = np.searchsorted(a_ends, ends) + 1, np.searchsorted(b_ends, ends) + 1
        stops = np.stack([a_stop, b_stop, a_group[a_stop - 1] + 1, 8 * np.searchsorted(left, a_stop)], 1).tolist()
        return [Aligned(a2 - a1, b2 - b1, g2 - g1, ";".join(shown[g1:g2]), links[l1:l2])
                for (a1, b1, g1, l1), (a2, b2, g2, l2) in zip([[0] * 4, *stops], stops)]


@functools.cache
def aligner(bytes_file: str, pieces_file: str) -> Aligner:
    """One per worker process and pair of files."""
    return Aligner(bytes_file, pieces_file)


def align_tokens(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every row of ``docs``.

    Texts are encoded with a space before them and without special tokens, whose strings are plain
    text.  Where tokens of both sides end at the same byte, a group ends: ``groups`` lists the ids,
    as in ``5,6|9;7|10,11``.  ``links`` has each distinct pair of ids of which the tokens overlap,
    the first id in the upper 32 bits, and ``times`` how often.  ``n_a``, ``n_b`` and ``n_groups``
    count tokens and groups.

    Null and empty texts, and those whose bytes a vocabulary can't give back, have no tokens.  Repeated
    rows are treated alike, null ids stay null, and other columns of ``docs`` aren't returned.
    """

    def read(batches):
        align = aligner(bytes_file, pieces_file)
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            rows, links = [], []
            for text in batch["text"]:
                parts = align(text.as_py()) or []
                rows.append((sum(p.n_a for p in parts), sum(p.n_b for p in parts), sum(p.n_groups for p in parts), ";".join([p.groups for p in parts])))
                links.append(np.unique(np.frombuffer(b"".join([p.links for p in parts]), "<i8"), return_counts=True))
            ends = pa.array(np.cumsum([0, *[len(x) for x, _ in links]]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *x]))) for x in (zip(*links) if links else ((), ()))]
            *sizes, groups = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(s, pa.int64()) for s in sizes], pa.array(groups, pa.string()), *lists],
                                             [c.split()[0] for c in SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(read, SCHEMA)


def weigh_links(aligned: DataFrame, *, most_common: int = 500_000) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to rows with ``links`` and ``times``, which are dropped.

    A pair's count is the number of rows that hold it.  ``count_sum`` adds up the counts of a row's
    links, and ``n_best`` says how many of them have the highest count of their first id, ties
    included.  Repeated rows count as often as they occur.

    Counts of the most common pairs, ``most_common`` at most, are broadcast; rarer pairs are joined by
    shuffling.  So neither common pairs nor a large vocabulary burden single tasks.
    """
    rows = kept(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.explode(F.arrays_zip("links", "times")).alias("x")).select("_row", F.col("x.links").alias("link"), F.col("x.times").alias("times"))
    counts = kept(links.groupBy("link").agg(F.count("*").alias("n_rows")), "link-counts")
    first_id = F.shiftright("link", 32)
    highest = counts.groupBy(first_id.alias("id")).agg(F.max("n_rows").alias("highest"))
    counts = counts.join(highest, first_id == highest["id"]).select("link", "n_rows", (F.col("n_rows") == F.col("highest")).alias("best"))
    share = most_common / max(counts.count(), 1)
    # above the quantile lie no more pairs than wanted, whatever ties there are
    limit = 0 if share >= 1 else counts.agg(F.percentile_approx("n_rows", 1 - share, 100_000)).first()[0]
    common, rare = F.broadcast(counts.where(F.col("n_rows") > limit)), counts.where(F.col("n_rows") <= limit)
    met = links.join(common, "link", "left")
    met = met.where("n_rows IS NOT NULL").unionByName(met.where("n_rows IS NULL").select("link", "_row", "times").join(rare, "link"))
    sums = met.groupBy("_row").agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                   F.sum(F.col("times") * F.col("n_rows")).alias("count_sum"))
    new = [F.coalesce(k, F.lit(0)).alias(k) for k in ("n_links", "n_best", "count_sum")]
    left = rows.drop("links", "times", "n_links", "n_best", "count_sum")
    return left.join(sums, "_row", "left").select(*[c for c in left.columns if c != "_row"], *new)
