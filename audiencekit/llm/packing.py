"""Pack documents into training windows by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.tokens import word_ids

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "sequence_tokens long, ids binary")
Piece = tuple[object, int, int, bytes]  # document, its tokens, start, ids


class Packer:
    """Places texts into open windows one at a time; full windows leave at once.

    ``levels[h]`` counts the open windows that hold ``h`` tokens.  A piece of ``s`` tokens goes to
    the level (0: a new window) for which the sum of squared counts ends up smallest.  That keeps
    the levels varied, so that later pieces find a window which they fill exactly.
    """

    def __init__(self, window: int, most_open: int):
        self.window, self.most_open, self.n_open = window, most_open, 0
        self.levels = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def add(self, doc, ids: bytes) -> Iterator[list[Piece]]:
        total, start = len(ids) // 4, 0
        while total - start >= self.window:
            yield [(doc, total, start, ids[4 * start:4 * (start + self.window)])]
            start += self.window
        if start < total:
            yield from self._place((doc, total, start, ids[4 * start:]))
            if self.n_open > self.most_open:
                yield from self._refill(last=False)

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        size, levels = len(piece[3]) // 4, self.levels
        used = np.flatnonzero(levels[1:self.window - size + 1]) + 1
        to = used + size
        change = 2 * (np.where(to < self.window, levels[to] + 1, 0) - levels[used]) + np.where(to < self.window, 0, 1)
        level = 0
        if used.size and change[best := used.size - 1 - int(np.argmin(change[::-1]))] <= 2 * levels[size] + 1:
            level = int(used[best])
        held = self._take(level) if level else []
        held.append(piece)
        if level + size == self.window:
            yield held
        else:
            self._put(level + size, held)

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.n_open -= 1
        return self.open[level].pop()

    def _put(self, level: int, held: list[Piece]) -> None:
        self.levels[level] += 1
        self.n_open += 1
        self.open.setdefault(level, []).append(held)

    def _refill(self, last: bool) -> Iterator[list[Piece]]:
        """Lay what is in open windows end to end and cut it into full ones.

        The rest stays open, or at the end is cut into lengths that are powers of two, which run
        without padding.
        """
        rest = [p for level in sorted(self.open, reverse=True) for held in self.open[level] for p in held]
        self.open.clear()
        self.levels[:] = 0
        self.n_open = 0
        left = sum(len(p[3]) // 4 for p in rest)
        rest.reverse()
        while left and (last or left >= self.window):
            room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            left -= room
            held = []
            while room:
                doc, total, start, ids = rest.pop()
                n = min(room, len(ids) // 4)
                held.append((doc, total, start, ids[:4 * n]))
                if 4 * n < len(ids):
                    rest.append((doc, total, start + n, ids[4 * n:]))
                room -= n
            yield held
        if rest:
            self._put(left, rest[::-1])

    def finish(self) -> Iterator[list[Piece]]:
        yield from self._refill(last=True)


def pack_documents(docs: DataFrame, tokenizer_file: str, *, window: int = 4096, end_id: int = 2,
                   most_open: int = 2048) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence and its token ids.

    Each text is encoded and closed with ``end_id``.  Texts shorter than ``window`` mostly stay
    whole; longer ones first fill windows of their own.  A task packs the documents that it reads,
    holding at most ``most_open`` unfinished windows; beyond that, and at its end, what is left is
    cut to fill windows.  So all sequences have ``window`` tokens, but for up to 12 per task, whose
    lengths are smaller powers of two.

    ``sequence_id`` is unique, not gapless; ``offset`` counts tokens within the sequence; ``start``
    within the document; ``ids`` holds little-endian unsigned 32-bit integers.  A null or empty text
    has the end id only.  Repeated rows are packed as often as they occur; null ids stay null.
    ``tokenizer_file`` must be readable at the same path by every executor.
    """

    def pack(batches):
        encode, end = word_ids(tokenizer_file), np.uint32(end_id).astype("<u4").tobytes()
        packer, first, n, size = Packer(window, most_open), TaskContext.get().partitionId() << 40, 0, 0
        rows: list[tuple] = []

        def lay(windows):
            nonlocal n, size
            for held in windows:
                offset, length = 0, sum(len(p[3]) // 4 for p in held)
                for doc, total, start, ids in held:
                    rows.append((doc, start, len(ids) // 4, total, first + n, offset, length, ids))
                    offset += len(ids) // 4
                n, size = n + 1, size + length

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                lay(packer.add(doc, encode(text.as_py()) + end))
                if size >= 1 << 21:
                    yield _batch(rows)
                    rows, size = [], 0
        lay(packer.finish())
        yield _batch(rows)

    read = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return read.mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if k == "ids" else pa.int64()) for k, c in zip(names, columns)], names)
