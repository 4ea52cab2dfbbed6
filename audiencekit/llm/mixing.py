"""Mix documents so that the domains they belong to reach target shares of all tokens.

Membership is soft: a classifier learned from labelled documents says how far a text belongs to
each domain.  Each document then gets a rate, how often it should occur.  Nonnegative least squares
fits the rates, so that the expected tokens of each domain come close to its target.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.sampling import labelled_sample
from audiencekit.llm.staging import kept


#: Chi-squared statistic that hardly any of a million unrelated words reaches.
CHANCE = 30.0


def _array(values) -> Column:
    return F.array(*[_array(v) if isinstance(v, (list, tuple, np.ndarray)) else F.lit(v if isinstance(v, str) else float(v)) for v in values])


#: Runs of letters and digits, all but ASCII counting as such, and runs of other marks.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+")


def _terms(text: bytes) -> set[bytes]:
    """Words without the marks beside them, A-Z lower-cased, and the marks.

    Two signs with a space, which no term has, tell of words said again and again and of a text in capitals.
    """
    low = text.lower()
    terms, words = set(TERM.findall(low)), low.split()
    if 10 * sum(map(eq, words, words[1:])) > len(words):
        terms.add(b"said again")
    if text.isupper():
        terms.add(b"in capitals")
    return terms


def _utf8(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


@dataclass(frozen=True)
class DomainModel:
    """Log-linear model over telling words: those that a text holds add their weights for each domain."""
    domains: tuple[str, ...]
    base: tuple[float, ...]
    words: dict[str, tuple[float, ...]]

    def with_posterior(self, docs: DataFrame) -> DataFrame:
        """Add ``tokens``, the number of words, and ``posterior``, the probability of each of ``domains``.

        Probabilities have four decimals, so that many texts share theirs.
        """
        at = {w.encode(): i for i, w in enumerate(self.words)}
        base = np.array(self.base)
        weights = np.array(list(self.words.values())).reshape(-1, len(base))

        def read(texts: pa.Array) -> pa.Array:
            sizes, odds = np.zeros(len(texts), np.int64), np.tile(base, (len(texts), 1))
            for i, text in enumerate(texts):
                text = text.as_py()
                sizes[i] = len(text.split())
                if found := at.keys() & _terms(text):
                    odds[i] += weights[sorted(map(at.get, found))].sum(0)
            p = np.exp(odds - odds.max(1, keepdims=True, initial=-np.inf))
            p = np.round(p / p.sum(1, keepdims=True), 4)
            ends = pa.array(np.arange(len(texts) + 1) * len(base), pa.int32())
            return pa.StructArray.from_arrays([pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array(p.ravel()))], ["tokens", "posterior"])

        found = F.arrow_udf(read, "tokens long, posterior array<double>")(_utf8())
        return docs.withColumn("_found", found).withColumns({k: F.col(f"_found.{k}") for k in ("tokens", "posterior")}).drop("_found")


def _word_counts(sample: DataFrame) -> DataFrame:
    """``word``, ``label`` and ``n``, the texts of that label with the word."""

    def count(batches):
        for b in batches:
            found: dict[int, Counter] = {}
            for label, text in zip(b["label"].to_pylist(), b["text"]):
                found.setdefault(label, Counter()).update(_terms(text.as_py()))
            for label, n in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(n, pa.binary()), pa.array([label] * len(n), pa.int32()), pa.array(n.values(), pa.int64())], ["word", "label", "n"])

    parts = sample.select("label", _utf8().alias("text")).mapInArrow(count, "word binary, label int, n long")
    return parts.groupBy("word", "label").agg(F.sum("n").alias("n"))


def _presence(words: list[str]) -> Column:
    """1.0 or 0.0 for each of ``words``, whether ``text`` holds it."""
    at = {w.encode(): i for i, w in enumerate(words)}

    def read(texts: pa.Array) -> pa.Array:
        held = np.zeros((len(texts), len(at)))
        for i, text in enumerate(texts):
            held[i, [at[w] for w in at.keys() & _terms(text.as_py())]] = 1.0
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(at), pa.int32()), pa.array(held.ravel()))

    return F.arrow_udf(read, "array<double>")(_utf8())


def fit_domains(docs: DataFrame, labels: DataFrame, domains: tuple[str, ...], *, most_rows: int = 20_000,
                n_words: int = 128) -> DomainModel:
    """Learn from about ``most_rows`` documents that ``labels`` (``doc_id``, ``domain``) puts in one of ``domains``.

    The features are up to ``n_words`` words whose presence differs most between domains, and by more
    than ``CHANCE`` lets rare words do.
    """
    index = F.array_position(_array(domains), F.col("domain")) - 1
    sample = labelled_sample(docs, labels.where(F.col("domain").isin(*domains)), "domain", most_rows)
    sample = sample.select(index.cast("int").alias("label"), "text")
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n = sum(sizes.values())
    prior = tuple(float(np.log((sizes.get(k, 0) + 0.5) / (n + 1))) for k in range(len(domains)))
    if len(sizes) < 2:
        return DomainModel(domains, prior, {})
    counts = _word_counts(sample).groupBy("word").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in sizes])
    differs = sum((F.col(f"n{k}") - F.col("n") * (m / n)) ** 2 / (F.col("n") * (m / n)) for k, m in sizes.items())
    top = counts.where((F.col("n") >= min(10, max(1, n // 20))) & (differs > CHANCE)).orderBy(F.desc(differs), "word").limit(n_words)
    words = [bytes(r.word).decode() for r in top.select("word").collect()]
    if not words:
        return DomainModel(domains, prior, {})
    held = kept(sample.select(F.col("label").cast("double").alias("label"), _presence(words).alias("held")), "domain-sample")
    fit = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60, standardization=False).fit(
        held.select("label", array_to_vector("held").alias("features")).coalesce(8))
    weights, base = np.zeros((len(domains), len(words))), np.full(len(domains), -30.0)
    m = fit.numClasses
    weights[:m], base[:m] = fit.coefficientMatrix.toArray(), fit.interceptVector.toArray()
    base[[k for k in range(len(domains)) if k not in sizes]] = -30.0
    return DomainModel(domains, tuple(map(float, base)), {w: tuple(map(float, c)) for w, c in zip(words, weights.T)})


@dataclass(frozen=True)
class Step:
    """One gradient step: as far as a document belongs to a domain, ``pull`` lowers its rate and ``back`` draws it towards 1."""
    pull: tuple[float, ...]
    back: tuple[float, ...]


def _belongs(weights: Sequence[float]) -> Column:
    """Sum of ``weights`` over domains, each by the document's membership."""
    return sum((F.get("posterior", F.lit(i)) * float(x) for i, x in enumerate(weights)), F.lit(0.0))


def rate(steps: Sequence[Step], most_copies: float) -> Column:
    """A document's rate, which starts at 1 and is kept from 0 to ``most_copies`` after each of ``steps``."""
    r = F.lit(1.0)
    for s in steps:
        back = _belongs(s.back)
        r = F.least(F.greatest((1 - back) * r + back - _belongs(s.pull), F.lit(0.0)), F.lit(float(most_copies)))
    return r


def fit_rates(members: DataFrame, targets: np.ndarray, *, most_copies: float = 4.0, hold: float = 0.03, rounds: int = 40,
              close: float = 1e-3) -> list[Step]:
    """Steps for ``rate`` that bring the domains' expected tokens to fixed amounts.

    ``members`` has ``tokens`` and ``posterior``; rows may stand for many documents with the same
    posterior, since the rate depends on nothing else.  The domain with the largest target share keeps
    the tokens it has, and the amounts of the others follow from it.

    Minimised is the sum over domains of the squared miss, relative to the domain's size, plus ``hold``
    times the squared change of the rates, as far as a text belongs to a wanted domain.  So texts of
    which little is known stay near 1 even where a target can't be reached, and unwanted ones go.

    Each round takes a projected gradient step on all rates at once, of the length that the last two
    gradients suggest.  It ends when rates move by less than ``close``.  It sums over all documents;
    only the domains' totals reach the driver.
    """
    k, t = len(targets), F.col("tokens")
    p = [F.get("posterior", F.lit(i)) for i in range(k)]
    total = lambda x: F.coalesce(F.sum(t * x), F.lit(0.0))
    n, *have = map(float, members.agg(total(F.lit(1.0)), *map(total, p)).first())
    if not n:
        return []
    have = np.array(have) / n
    lead = int(np.argmax(targets))
    want, weight = targets / targets[lead] * have[lead], 1 / np.maximum(have, 1e-3)
    held = hold * (targets > 0)
    steps, length, miss = [], 1 / (k + hold), have - want
    for _ in range(rounds):
        steps.append(Step(tuple((length * weight * miss).tolist()), tuple((length * held).tolist())))
        new, old = rate(steps, most_copies), rate(steps[:-1], most_copies)
        change = (new - old) * (new - old)
        moved, bent, *got = map(float, members.agg(total(change), total(change * _belongs(held)), *[total(q * new) for q in p]).first())
        moved, last, miss = moved / n, miss, np.array(got) / n - want
        if moved <= close * close:
            break
        length = moved / ((weight * (miss - last) ** 2).sum() + bent / n)
    return steps


def mix_documents(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], *, most_copies: float = 4.0,
                  whole: float = 0.25, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``tokens``, ``posterior`` (per domain), ``rate`` and ``copies``.

    ``targets`` gives each domain's share of all tokens; ``labels`` (``doc_id``, ``domain``) shows
    which texts belong where.  Tokens are counted as words.  ``copies`` is the rate rounded up or
    down by a hash of the id, so that the totals hold on average; rates within ``whole`` of 1 mean
    one copy, so that texts of a wanted domain stay.  Null and empty texts have no tokens and get the rate of texts without telling words.
    Repeated rows get the same rate.  Columns of ``docs`` named like a new one are replaced.

    Texts are read once, and the result is stored before the rates are fitted; without ``keep_text``
    it lacks the texts.
    """
    docs = docs.drop("tokens", "posterior", "rate", "copies")
    shares = np.array(list(targets.values()), float)
    read = fit_domains(docs, labels, tuple(targets)).with_posterior(docs)
    read = kept(read if keep_text else read.drop("text"), "domain-members")
    alike = kept(read.groupBy("posterior").agg(F.sum("tokens").alias("tokens")), "domain-totals")
    steps = fit_rates(alike, shares / shares.sum(), most_copies=most_copies)
    r = F.col("rate")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1e6
    copies = F.when(F.abs(r - 1) <= whole, 1).otherwise(F.floor(r + chance))
    return read.withColumn("rate", rate(steps, most_copies)).withColumn("copies", copies.cast("int"))


def repeat_by_rate(mixed: DataFrame) -> DataFrame:
    """The documents of ``mix_documents``, each as often as its ``copies`` say."""
    again = mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return again.drop("_copy", "tokens", "posterior", "rate", "copies")
