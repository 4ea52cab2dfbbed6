"""Find stretches of text that say the same words again and again, and shorten them to one period."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Periods below this are found by comparing each word with the one so many words on.
DIRECT = 8
SCHEMA = "doc_id long, text string, n_words long, runs array<struct<start: long, length: long, period: long>>"
RUNS = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))


def _mix(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    out = (x * np.uint64(0x9E3779B97F4A7C15)) ^ y
    out ^= out >> np.uint64(32)
    return out * np.uint64(0xD6E8FEB86659FD93)


def slide(x: np.ndarray, width: int, pick: Callable = np.minimum) -> np.ndarray:
    """The smallest (or what ``pick`` takes) of each ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x, have = pick(x[:max(0, len(x) - step)], x[step:]), have + step
    return x


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """How many elements at the beginning are the same."""
    n, at, step = min(len(x), len(y)), 0, 64
    while at < n:
        stop = min(n, at + step)
        apart = x[at:stop] != y[at:stop]
        if apart.any():
            return at + int(apart.argmax())
        at, step = stop, 2 * step
    return n


def _seeds(gram: np.ndarray, low: int, high: int, width: int) -> Iterator[tuple[int, int]]:
    """(position, distance) of neighbouring equal minimizers that are ``low`` up to ``high`` words apart."""
    least = np.pad(slide(gram, width), width - 1)
    at = np.flatnonzero(slide(least, width, np.maximum) == gram)
    at = at[np.argsort(gram[at], kind="stable")]
    apart = np.diff(at)
    fits = np.flatnonzero((np.diff(gram[at]) == 0) & (apart >= low) & (apart < high))
    found = np.lexsort((at[fits], apart[fits]))
    return zip(at[fits][found].tolist(), apart[fits][found].tolist())


def find_runs(words: np.ndarray, ends: np.ndarray, *, shortest: int = 24, times: int = 3) -> np.ndarray:
    """(start, stop, period) of every run in ``words``, in order.

    ``words`` holds numbered words of several texts; each text closes, at ``ends``, with a number of
    its own.  A run has at least ``times`` (3 or more) periods and ``shortest`` words, can't be
    extended, and ``period`` is its smallest.

    Longer periods are looked for at growing scales.  For periods from ``low`` up to ``high``, grams
    of ``high - 1`` words are hashed.  Within a run such a gram comes back after one period and not
    before, and so does the smallest gram of a window.  With three periods there is room for one
    window and the same window a period on, whose minimizers are then neighbours among equal ones.
    Each pair found is extended to both sides, word by word, so hashes never decide.
    """
    found: dict[tuple[int, int], int] = {}

    def note(start: int, stop: int, period: int) -> None:
        if stop - start >= max(shortest, times * period):
            found[start, stop] = min(period, found.get((start, stop), period))

    for period in range(1, min(DIRECT, len(words))):
        same = np.concatenate([[False], words[:-period] == words[period:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        long = edges[1::2] - edges[::2] >= max(shortest, times * period) - period
        for start, stop in zip(edges[::2][long].tolist(), edges[1::2][long].tolist()):
            note(start, stop + period, period)

    sizes, where = np.diff(ends, prepend=-1), np.arange(len(words))
    size, gram, have, low = np.repeat(sizes, sizes), _mix(words.astype(np.uint64), np.uint64(1)), 1, DIRECT
    while (enough := size > times * low).any():  # texts too short for the scale drop out
        where, gram, size = where[enough], gram[enough], size[enough]
        high = low + low // 2
        while 2 * have < high:
            gram, have = np.pad(_mix(gram[:-have], gram[have:]), (0, have)), 2 * have
        rest, last, reach = high - 1 - have, 0, -1
        grams = _mix(gram[:len(gram) - rest], gram[rest:])
        for at, period in _seeds(grams, low, high, 2 * low - high + 2):
            at = int(where[at])
            if period != last or at >= reach:
                back = _common(words[:at][::-1], words[:at + period][::-1])
                last, reach = period, at + _common(words[at:], words[at + period:])
                note(at - back, reach + period, period)
        low = high
    return np.array(sorted((*at, period) for at, period in found.items()), np.int64).reshape(-1, 3)


def _shorten(texts: list[bytes]) -> tuple[list[bytes], list[int], list[list[tuple[int, int, int]]]]:
    """For each text what stays of it, its number of words and its runs."""
    split, numbers, ids, ends = [t.split() for t in texts], {}, [], []
    for i, words in enumerate(split):
        ids += [numbers.setdefault(w, len(numbers)) for w in words]
        ends.append(len(ids))
        ids.append(-1 - i)
    runs = find_runs(np.array(ids, np.int64), np.array(ends))
    owners = np.searchsorted(ends, runs[:, 0])
    of_text: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for i, (start, stop, period) in zip(owners.tolist(), runs.tolist()):
        of_text[i].append((start - (ends[i - 1] + 1 if i else 0), stop - start, period))
    for i in set(owners.tolist()):
        stays = np.ones(len(split[i]), bool)
        for start, length, period in of_text[i]:
            stays[start + period:start + length] = False
        split[i] = [split[i][k] for k in np.flatnonzero(stays)]
    return [b" ".join(words) for words in split], [b - a - 1 for a, b in zip([-1, *ends], ends)], of_text


def shorten_runs(docs: DataFrame, *, batch_bytes: int = 1 << 22) -> DataFrame:
    """``doc_id``, ``text`` without repetitions, ``n_words`` (before) and ``runs`` for every row of ``docs``.

    Words are runs of anything but ASCII white space.  A run is a stretch of at least 24 words with
    at least three periods; its words after the first period are dropped, unless no run covers them.
    What stays is joined by single spaces.  Runs give ``start`` (word number from 0), ``length`` and
    ``period`` in words, in order of start and period.  They may overlap.

    Null, empty and blank texts have no words and become ''.  Repeated rows are treated alike, null
    ids stay null, and other columns of ``docs`` aren't returned.  A task holds the words of about
    ``batch_bytes`` of text at a time, or of one longer text.
    """

    def read(batches):
        for batch in batches:
            ids, texts = batch["doc_id"], batch["text"]
            sizes = np.cumsum([len(t.as_buffer()) for t in texts])
            cuts = [0, *(np.flatnonzero(np.diff(sizes // batch_bytes)) + 1).tolist(), len(texts)]
            for start, stop in zip(cuts, cuts[1:]):
                left, n_words, runs = _shorten(texts[start:stop].to_pylist())
                named = [[dict(zip(("start", "length", "period"), r)) for r in sorted(rs, key=lambda r: (r[0], r[2]))] for rs in runs]
                yield pa.RecordBatch.from_arrays(
                    [ids[start:stop], pa.array(left, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(named, RUNS)],
                    ["doc_id", "text", "n_words", "runs"])

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(read, SCHEMA)
