"""Repeated passages, periodic runs and token alignment against plain Python.  All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest

from audiencekit.llm import alignment, periodic_runs, queries, repeated_passages

SCHEMA = "doc_id long, text string, starts string, doc string, links string, n_links string, runs string, times string, digest string"
BYTES_FILE, PIECES_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def table(spark, rows):
    return spark.createDataFrame([(*r, *["clash"] * 7) for r in rows], SCHEMA)


def passages(rng, n, letters="abcdefgh é"):
    shared = ["".join(rng.choice(letters) for _ in range(rng.randint(20, 150))) for _ in range(6)]
    for _ in range(n):
        parts = [rng.choice(shared)[rng.randint(0, 9):] if rng.random() < 0.5 else "".join(rng.choice(letters) for _ in range(rng.randint(0, 60)))
                 for _ in range(rng.randint(0, 6))]
        yield "".join(parts)


def removed(texts, length, keep_first):
    """{text number: flag per byte}; texts come in the order of their ids."""
    places, flags = {}, [np.zeros(len(t), bool) for t in texts]
    for i, t in enumerate(texts):
        for k in range(len(t) - length + 1):
            places.setdefault(t[k:k + length], []).append((i, k))
    for found in places.values():
        for i, k in found[1:] if keep_first else found if len(found) > 1 else []:
            flags[i][k:k + length] = True
    return flags


@pytest.mark.parametrize("keep_first, block_bytes", [(True, 1 << 23), (False, 1 << 23), (True, 300), (False, 300)])
def test_passages_are_removed_as_by_comparing_all_strings(spark, keep_first, block_bytes):
    texts = [*passages(random.Random(7), 60), "", "ab" * 200, "x" * 19, "x" * 20]
    docs = table(spark, [*enumerate(texts), (99, None), (0, texts[0])])  # the first row comes twice
    rows = repeated_passages.drop_repeated_passages(docs, length=20, keep_first=keep_first, block_bytes=block_bytes).collect()
    out, raw = {r.doc_id: r for r in rows}, [t.encode() for t in texts]
    assert len(rows) == len(texts) + 2 and out[99].n_bytes == 0 and bytes(out[99].kept) == b""
    for i, gone in enumerate(removed(raw, 20, keep_first)):
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0, append=0)).tolist()
        assert [x for s in out[i].spans for x in (s.start, s.stop)] == edges
        assert bytes(out[i].kept) == bytes(np.frombuffer(raw[i], np.uint8)[~gone]) and out[i].n_bytes == len(raw[i])


def test_passages_of_null_ids_and_empty_tables(spark):
    docs = table(spark, [(None, "a passage of some length"), (1, "a passage of some length"), (1, "another text, same id")])
    out = {(r.doc_id, r.n_bytes): bytes(r.kept) for r in repeated_passages.drop_repeated_passages(docs, length=12).collect()}
    assert out == {(None, 24): b"a passage of some length", (1, 24): b"", (1, 21): b"another text, same id"}
    assert repeated_passages.drop_repeated_passages(docs.limit(0)).count() == 0


def runs_of(words):
    """{(start, stop): smallest period}, trying every period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((i, j - i, q) for (i, j), q in found.items())


def repetitive(rng):
    words, kinds = [], rng.choice([1, 2, 3, 60])
    for _ in range(rng.randint(0, 5)):
        part = [f"w{rng.randrange(kinds * rng.choice([1, 20]))}" for _ in range(rng.randint(1, 70))]
        n = rng.choice([len(part), rng.randint(1, 5 * len(part) + 30)])
        words += (part * (n // len(part) + 1))[:n]
    return words


def test_runs_match_trying_every_period(spark):
    rng = random.Random(3)
    words = [repetitive(rng) for _ in range(300)] + [[], ["w"] * 23, ["w"] * 24]
    docs = table(spark, [*((i, rng.choice([" ", "\n ", "\t"]).join(w)) for i, w in enumerate(words)), (None, None), (999, " \n")])
    out = {r.doc_id: r for r in periodic_runs.shorten_runs(docs, batch_bytes=5000).collect()}
    digests = {r.doc_id: r for r in queries.run_digests(docs).collect()}
    for i, w in enumerate(words):
        runs = runs_of(w)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        left = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert ([tuple(r) for r in out[i].runs], out[i].text, out[i].n_words) == (runs, left, len(w))
        best = min(runs, key=lambda r: (-r[1] / r[0 + 2], r[0], r[2]), default=(None,) * 3)
        d = digests[i]
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert d.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
    assert (out[None].text, out[999].text, out[999].n_words) == ("", "", 0) and periodic_runs.shorten_runs(docs.limit(0)).count() == 0


TEXTS = ["The tokens' ends, aligned.\nNext line: don't 12,345 naïve", "two  spaces and an end ", "漢字と😀 ünïcode", " starts with space", "<|endoftext|> </s> <0x41>",
         "a▁b", "a\n\n b c\r\n", "The tokens", "", None, "again again again, again.", "x" * 3000, "\x00 y", "\n"]


def by_hand(text):
    """Groups and links from byte ranges, one pair of tokens at a time."""
    one = alignment.aligner(BYTES_FILE, PIECES_FILE)
    whole = f" {text}".encode()
    a = one.a.encode(whole.decode(), add_special_tokens=False).ids if text else []
    b = one.b.encode(text) if text else []
    a_parts, b_parts = [one.a_bytes[i] for i in a], [one.b_bytes[i] for i in b]
    if not text or not b"".join(a_parts) == b"".join(b_parts) == whole:
        return 0, 0, "", []
    ends = lambda parts: np.cumsum(list(map(len, parts))).tolist()
    spans = [(i, e - len(p), e) for i, p, e in zip(a, a_parts, ends(a_parts))], [(i, e - len(p), e) for i, p, e in zip(b, b_parts, ends(b_parts))]
    groups, start = [], 0
    for end in sorted(set(ends(a_parts)) & set(ends(b_parts))):
        groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in spans))
        start = end
    return len(a), len(b), ";".join(groups), [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]


def test_alignment_matches_byte_ranges(spark):
    docs = table(spark, enumerate(TEXTS))
    aligned = alignment.align_tokens(docs, BYTES_FILE, PIECES_FILE)
    expected = [by_hand(t) for t in TEXTS]
    counts = {}
    for *_, links in expected:
        for pair in set(links):
            counts[pair] = counts.get(pair, 0) + 1
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    for r in aligned.collect():
        n_a, n_b, groups, _ = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_groups) == (n_a, n_b, groups, groups.count(";") + 1 if groups else 0)
    assert sum(bool(e[0]) for e in expected) >= 10
    for most_common in (500_000, 5):  # the second leaves most pairs to the join
        out = {r.doc_id: r for r in alignment.weigh_links(aligned, most_common=most_common).collect()}
        for i, (*_, links) in enumerate(expected):
            assert (out[i].n_links, out[i].count_sum) == (len(links), sum(counts[x] for x in links))
            assert out[i].n_best == sum(counts[x] == highest[x[0]] for x in links)
    assert alignment.weigh_links(alignment.align_tokens(docs.limit(0), BYTES_FILE, PIECES_FILE)).count() == 0


def test_alignment_keeps_few_words(monkeypatch):
    texts = [f"again word{i} word{i + 1}" for i in range(40)]
    expected = [alignment.Aligner(BYTES_FILE, PIECES_FILE)(t) for t in texts]
    monkeypatch.setattr(alignment, "RECENT_WORDS", 5)
    one = alignment.Aligner(BYTES_FILE, PIECES_FILE)
    for text, parts in zip(texts, expected):
        assert one(text) == parts and len(one.known) + len(one.earlier) <= 2 * (5 + 3)
