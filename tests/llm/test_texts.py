"""Text operators against plain Python on small tables.  All texts are made up for the tests."""

import collections
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiencekit.llm import mixing, nearest, packing, quality_model, quality_rules, similar_docs, token_blocks, token_counts, url_filter
from audiencekit.llm.components import components
from audiencekit.llm.line_dedup import drop_shared_lines
from audiencekit.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_lines string, tokens string"
WORDS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return [f"w{x}" for x in rng.integers(0, 5000, n)]


def texts():
    base, shared = prose(1, 120), "a line that several documents share"
    near = base.copy()
    near[60] = "changed"
    far = base.copy()
    far[::9] = ["other"] * len(far[::9])
    return [" ".join(base), " ".join(near), " ".join(far), " ".join(base), None, "", " \n\t ", "one two", "ONE  Two",
            f"{shared}\nonly here\n{shared}", f"  {shared.upper()}\t\nand more", "é ß İ Σας naïve <|endoftext|> don't 123, 4.5",
            " ".join(["spam"] * 40), "x" * 5000, " ".join(prose(2, 9000)), "trailing space  "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "s", "clash", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, (None, "a line that several documents share", "en", "s", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_lines_stay_in_one_document(docs, empty):
    out = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    owners = collections.defaultdict(set)
    for i, t in enumerate(texts()):
        for line in (t or "").split("\n"):
            owners[key(line)].add(i)
    for i, t in enumerate(texts()):
        lines = (t or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or min(owners[key(x)]) == i]
        assert (out[i].text, out[i].n_lines, out[i].n_dropped) == ("\n".join(stay), len(lines), len(lines) - len(stay))
    assert out[None].n_dropped == 0 and drop_shared_lines(empty).count() == 0


def test_quality_counts(docs, empty):
    out = {r.doc_id: r for r in quality_rules.filter_by_rules(docs).collect()}
    for i, t in enumerate(texts()):
        words = WORD.findall(t or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        assert (out[i].n_words, out[i].word_chars, out[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\n\v\f\r")]
        assert (out[i].n_symbols, out[i].n_dup_lines) == (sum(map((t or "").count, "#*$%&|<>")), len(lines) - len(set(lines)))
        assert out[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert out[0].kept and not out[12].kept and quality_rules.filter_by_rules(empty).count() == 0


def test_junk_goes_even_where_a_source_is_full_of_it(spark):
    rows = []
    for i in range(600):
        source, words = "abc"[i % 3], prose(i, 80)
        junk = source == "a" and i % 5 < 3 or i % 50 == 1
        marks = "###" if i % 2 else "|"  # some junk has few symbols, some many
        words = [w + marks if junk and k % 2 else w for k, w in enumerate(words)]
        rows.append((i, " ".join(words if junk or i % 4 else [*words, "R&D"]), "en", source, junk))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, junk boolean")
    out = {r.doc_id: r.kept for r in quality_rules.filter_by_rules(docs).collect()}
    assert out == {i: not junk for i, *_, junk in rows}


def test_limits_follow_length_language_and_source(spark):
    words = lambda i, n, mark: [w + "&" if mark and k % mark == 0 else w for k, w in enumerate(prose(i, n))]
    rows = [(i, " ".join(words(i, 200, 10 if i % 2 else 0)), "en", "code" if i % 2 else "news") for i in range(400)]
    rows += [(1000, " ".join(words(1, 6000, 400)), "en", "news"), (1001, " ".join(words(2, 200, 8)), "en", "code"), (1002, " ".join(words(3, 200, 1)), "en", "news")]
    docs = spark.createDataFrame([*rows, *[(i + 2000, t, "de", "code") for i, t, *_ in rows[1:400:2]]], "doc_id long, text string, lang string, source string")
    out = {r.doc_id: r for r in quality_rules.filter_by_rules(docs).collect()}
    assert out[1000].n_symbols == 15 and (out[1000].kept, out[1001].kept, out[1002].kept) == (True, True, False)
    failed = F.col("n_words") < 10
    limits = {(r.lang, r.source): r.symbol_share_mid for r in quality_rules.fences(quality_rules.text_counts(docs).withColumn("base_failed", failed)).collect()}
    assert limits["en", "news"] < limits["en", "code"]


def test_similar_documents_match_all_pairs(docs, empty):
    sets = {}
    for i, t in enumerate(texts()):
        w = WORD.findall(t or "")
        w = [x.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for x in w]
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    for size in (2_000_000, 200):  # the second cuts the cluster into blocks
        out = {r.doc_id: r for r in similar_docs.similar_documents(docs, cell_shingles=size).collect()}
        assert {i: (out[i].n_shingles, out[i].component_id) for i in sets} == {i: (len(sets[i]), group[i]) for i in sets}
    assert group[1] == 0 and group[8] == 7 and similar_docs.similar_documents(empty).count() == 0


def test_tree_misses_no_pair():
    rng = np.random.default_rng(4)
    common = rng.integers(0, 1 << 62, 80, np.uint64)
    sets = [np.unique(np.concatenate([common[rng.random(80) < 0.93], rng.integers(0, 1 << 62, rng.integers(0, 30), np.uint64)])) for _ in range(90)]
    tree = similar_docs.CountTree(sets)
    for i, a in enumerate(sets):
        close = {j for j, b in enumerate(sets) if 175 * len(np.intersect1d(a, b)) >= 75 * (len(a) + len(b))}
        assert close <= set(tree.candidates(i, 75).tolist())


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(1, 30)] + [(50, 40), (40, 50), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {**{i: 1 for i in range(1, 31)}, 40: 40, 50: 40}


def test_packing_and_blocks_keep_every_id(spark, docs, empty):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(WORDS_FILE)
    ids = {i: whole.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts())}
    rows = packing.pack_documents(docs, WORDS_FILE, window=256, most_open=3).collect()
    for i in ids:
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == ids[i]
        assert [s for s, _ in pieces] == np.cumsum([0, *[len(p) // 4 for _, p in pieces]])[:-1].tolist()
    lengths = {r.sequence_id: r.sequence_tokens for r in rows}
    assert all(n == 256 or n & (n - 1) == 0 for n in lengths.values())
    path = scratch_path(spark, "blocks")
    token_blocks.write_tokens(docs, WORDS_FILE, path, segment_tokens=3000)
    back = token_blocks.read_tokens(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in back] == [None, *ids]
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in back if r.doc_id is not None} == ids
    assert [r.start for r in back] == np.cumsum([0, *[r.n_tokens for r in back]])[:-1].tolist()
    assert packing.pack_documents(empty, WORDS_FILE).count() == 0


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_blocks_of_any_ids(n):
    rng = np.random.default_rng(n)
    ids = np.where(rng.random(n) < 0.03, rng.integers(0, 1 << 32, n), rng.integers(0, 900, n)).astype(np.uint32)
    payload = token_blocks.encode_ids(ids)
    assert (token_blocks.decode_ids(payload) == ids).all()
    assert (token_blocks.decode_ids(payload, n // 3, n // 2 + 1) == ids[n // 3:n // 2 + 1]).all()
    full = np.full(600, 0xFFFFFFFF, np.uint32)
    full[::2] = 0
    assert (token_blocks.decode_ids(token_blocks.encode_ids(full)) == full).all()


def test_token_counts_are_stored_once_per_text(spark, docs, empty):
    from sentencepiece import SentencePieceProcessor

    model, cache = SentencePieceProcessor(model_file=PIECES_FILE), scratch_path(spark, "counts")
    for _ in range(2):
        out = {r.doc_id: r for r in token_counts.count_tokens(docs, PIECES_FILE, cache).collect()}
        for i, t in enumerate(texts()):
            assert (out[i].n_bytes, out[i].n_tokens) == (len((t or "").encode()), len(model.encode(t or "")))
        stored = token_counts.read_cache(spark, cache)
        assert stored.count() == len({t or "" for t in texts()} | {"a line that several documents share"})
    assert token_counts.count_tokens(empty, PIECES_FILE, scratch_path(spark, "counts")).count() == 0


def test_url_rules_and_reputation(spark):
    rules = [url_filter.UrlRule("good.com", "/a/", True), url_filter.UrlRule("com", "/bad", False), url_filter.UrlRule("good.com", "/a/b", False)]
    urls = ["http://x.Good.com/a/1?q=/bad", "http://good.com/a/b", "http://notgood.com/a/1", None, "no scheme", "http://h.net?x#y",
            *["http://spam.com/bad/%d" % i for i in range(40)], "http://spam.com/else"]
    pages = spark.createDataFrame([(i, u, *"xyz") for i, u in enumerate(urls)], "page_id long, url string, rule string, bad_sd string, n_known string")
    out = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [(out[i].host, out[i].path, out[i].rule) for i in range(6)] == [
        ("x.good.com", "/a/1", "good.com/a/"), ("good.com", "/a/b", "good.com/a/b"), ("notgood.com", "/a/1", None),
        ("", "", None), ("", "", None), ("h.net", "", None)]
    assert (out[0].verdict, out[1].verdict, out[46].verdict) == ("allow", "block", "block")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((1500, 16))
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(None, [1.0] * 16), (9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10, block_rows=400).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 20):
        s = x @ x[q]
        s[q] = -np.inf
        hits += len(set(found[q]) & set(np.argsort(-s)[:10].tolist()))
    assert set(found) == set(range(0, 1500, 20)) and hits >= 0.9 * 750
    assert nearest.nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_near_copies_do_not_narrow_the_search_for_others(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((6000, 32))
    x[:2000] = x[0] + 0.01 * x[:2000]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = collections.defaultdict(set)
    for r in nearest.nearest_vectors(table, F.col("vec_id") % 40 == 0).collect():
        found[r.query_id].add(r.vec_id)
    for queries in (range(0, 2000, 40), range(2000, 6000, 40)):
        best = {q: [i for i in np.argsort(-(x @ x[q])) if i != q][:20] for q in queries}
        assert sum(len(found[q] & set(best[q])) for q in queries) >= 0.9 * 20 * len(queries)


def labelled(spark):
    rows = []
    for i in range(400):
        words = prose(i, 60)
        kind = "junk" if i % 5 == 0 else "toxic" if i % 5 == 1 else "clean"
        rows.append((i, " ".join(w + "###" for w in ["the", *words]) if kind == "junk" else " ".join([*words, "insult"] if kind == "toxic" else words), kind))
    return spark.createDataFrame(rows, "doc_id long, text string, domain string")


def test_quality_model_separates_unseen_texts(spark, docs):
    known = labelled(spark).withColumn("quality", (F.col("domain") != "junk").cast("int"))
    model = quality_model.fit_quality_model(known, known.where("doc_id % 3 > 0").select("doc_id", "quality"))
    scored = quality_model.score_quality(known, model).where("doc_id % 3 = 0")
    assert scored.where((F.col("quality_score") >= 0.5) != (F.col("quality") == 1)).count() <= 2
    odd = quality_model.score_quality(docs, model)
    assert odd.where("quality_score BETWEEN 0 AND 1").count() == docs.count()
    none = quality_model.fit_quality_model(known, known.limit(0).select("doc_id", "quality"))
    assert quality_model.score_quality(docs, none).where("quality_score = 0.5").count() == docs.count()


def test_mixing_reaches_targets_and_keeps_clean_texts(spark, docs):
    known = labelled(spark)
    labels, targets = known.select("doc_id", "domain"), {"clean": 0.9, "toxic": 0.1, "junk": 0.0}
    mixed = mixing.mix_documents(known, labels, targets)
    by = {r.domain: r for r in mixed.groupBy("domain").agg(F.min("copies").alias("least"), F.max("copies").alias("most"), F.sum(F.col("rate") * F.col("tokens")).alias("n")).collect()}
    total = sum(r.n for r in by.values())
    assert abs(by["toxic"].n / total - 0.1) < 0.03 and by["junk"].n / total < 0.02
    assert (by["clean"].least, by["clean"].most, by["junk"].most) == (1, 1, 0)
    assert mixing.repeat_by_rate(mixed).columns == known.columns
    assert mixing.mix_documents(docs, labels, targets).count() == docs.count()
    assert mixing.mix_documents(docs.limit(0), labels, targets).count() == 0


def test_mixing_meets_small_targets_from_uncertain_posteriors(spark):
    targets = np.array([0.995, 0.005, 0.0])
    rows = [(80_000, [0.998, 0.002, 0.0]), (8000, [0.9, 0.08, 0.02]), (7000, [0.1, 0.9, 0.0]), (5000, [0.05, 0.0, 0.95])]
    members = spark.createDataFrame(rows, "tokens long, posterior array<double>")
    r = mixing.rate(mixing.fit_rates(members, targets, hold=1e-3), 4.0)
    kept = np.array([x.tokens * x.r * np.array(x.posterior) for x in members.withColumn("r", r).collect()]).sum(0)
    assert abs(kept[1] / kept.sum() - 0.005) <= 0.0005 and kept[2] / kept.sum() <= 0.001 and kept[0] > 75_000


def test_mixing_rates_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(8)
    p = np.round(rng.dirichlet([2.0, 0.3, 0.2], 40), 4)
    tokens, hold = rng.integers(50, 3000, 40), 0.03
    members = spark.createDataFrame([(int(n), x.tolist()) for n, x in zip(tokens, p)], "tokens long, posterior array<double>")
    steps = mixing.fit_rates(members, np.array([1.0, 0.0, 0.0]), hold=hold, close=1e-5, rounds=80)
    found = {tuple(x.posterior): x.r for x in members.withColumn("r", mixing.rate(steps, 4.0)).collect()}
    share = tokens / tokens.sum()
    have = share @ p
    want, r = np.array([have[0], 0, 0]), np.ones(40)
    for _ in range(400):  # one rate at a time is set to its best value
        for i in range(40):
            miss = (share * r) @ p - want - share[i] * r[i] * p[i]
            held = hold * p[i, 0]
            r[i] = np.clip((held - (p[i] * miss / have).sum()) / (share[i] * (p[i] ** 2 / have).sum() + held), 0, 4)
    assert max(abs(found[tuple(x)] - y) for x, y in zip(p.tolist(), r)) < 0.01


def test_mixing_keeps_clean_texts_of_the_tables(spark, sf0001, sf001):
    from audiencekit.llm import queries

    for tables in (sf0001, sf001):
        clean = queries.domain_labels(queries.read(spark, tables, "labels")).where("domain = 'clean'")
        found = queries.mixing_rates(spark, tables).join(clean, "doc_id").agg(F.count("*").alias("n"), F.count_if(F.col("copies") == 1).alias("kept")).first()
        assert found.kept >= 0.98 * found.n > 0


def test_digest_of_kept_text(spark):
    one = spark.createDataFrame([(1, "a\n\nb")], "doc_id long, text string")
    assert drop_shared_lines(one).select(F.sha2("text", 256)).first()[0] == hashlib.sha256(b"a\n\nb").hexdigest()
