"""Rule-based quality filter whose cutoffs follow each language and source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.line_dedup import WHITE
from audiencekit.llm.staging import kept

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from the column ``words``: how many of them lie inside ``WINDOW``-word
    windows that occur at least twice, the first included.

    Each step is a column of its own, so that arrays are built once and not for each element.
    """
    words, windows, sorted_, at = map(F.col, ("words", "_windows", "_sorted", "_at"))
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    empty = F.array().cast("array<bigint>")
    # equal windows become neighbours once sorted; most texts have none and skip that
    in_order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.zip_with(sorted_, F.slice(sorted_, 2, F.greatest(F.size(sorted_), F.lit(1))),
                       lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"])).otherwise(F.array().cast("array<int>")))
    covered = F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                          lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
                          lambda s: s["n"])
    return (docs.withColumn("_windows", F.when(F.size(words) > WINDOW, hashes).otherwise(empty))
            .withColumn("_sorted", F.when(F.size(F.array_distinct(windows)) < F.size(windows), in_order))
            .withColumn("_at", F.array_sort(F.array_distinct(F.flatten(pairs))))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_windows", "_sorted", "_at"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    return F.size(lines) - F.size(F.array_distinct(lines))


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts on which the rules rest; a null text counts as ''."""
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", "lang", "source", text.alias("text")).withColumn("words", words_of(F.col("text")))
    return with_repeated_words(read).select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", WHITE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"), "n_repeat_words")


@dataclass(frozen=True)
class Fence:
    """A share ``count / size``, and the two quantiles between which it usually varies.

    With ``upper_only`` no value is too low.
    """
    count: str
    size: str
    low: float = 0.25
    high: float = 0.75
    upper_only: bool = True

    @property
    def share(self) -> Column:
        return F.col(self.count) / F.greatest(self.size, F.lit(1)).cast("double")


#: Most texts repeat nothing and some repeat a passage, so that the range of repeats shows only near its end.
FENCES = {"symbol_share": Fence("n_symbols", "word_chars"), "repeat_share": Fence("n_repeat_words", "n_words", 0.5, 0.99),
          "word_length": Fence("word_chars", "n_words", upper_only=False)}
#: So many usual ranges, and chance deviations of a text's own count, may a text lie from the middle.
REACH = 3.0


def fences(counts: DataFrame, rules: Mapping[str, Fence] = FENCES) -> DataFrame:
    """The middle (``*_mid``) and usual range (``*_range``) of each share per language and source, and the usual sizes of texts (``*_usual``).

    They come from quantile sketches over all documents that pass the base rules.  Each is the second
    of three values: that of the source, of its language and of all documents.  So limits follow a
    source, but one of mostly junk can't set its own.

    The sketches are mergeable and of fixed size, so a source with most of the rows is summed by
    many tasks.  Sketches can also be kept and merged with those of later data.
    """
    sizes = {r.size for r in rules.values()}
    shares = {k: r.share for k, r in rules.items()} | {k: F.col(k).cast("double") for k in sizes}
    sketches = kept(counts.where("NOT base_failed").groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(x).alias(k) for k, x in shares.items()]), "text-sketches")
    merged = lambda *by: sketches.groupBy(*by).agg(*[F.kll_merge_agg_double(k).alias(k) for k in shares])
    at = lambda k, q: F.kll_sketch_get_quantile_double(k, F.lit(q))
    found = {f"{k}_mid": at(k, 0.5) for k in rules} | {f"{k}_range": at(k, r.high) - at(k, r.low) for k, r in rules.items()} \
        | {f"{k}_usual": at(k, 0.5) for k in sizes}
    level = lambda name: [x.alias(f"{k}_{name}") for k, x in found.items()]
    langs = merged("lang").select(F.col("lang").alias("_of"), *level("lang"))
    # grouped, since without documents there is no sketch to read
    whole = merged(F.lit(0).alias("_one")).select(*level("all"))
    second = lambda a, b, c: F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))
    return (sketches.select("lang", "source", *level("source")).join(langs, F.col("lang").eqNullSafe(F.col("_of")))
            .crossJoin(F.broadcast(whole))
            .select("lang", "source", *[second(*[F.col(f"{k}_{x}") for x in ("source", "lang", "all")]).alias(k) for k in found]))


def filter_by_rules(docs: DataFrame, rules: Mapping[str, Fence] = FENCES) -> DataFrame:
    """Counts per document, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 10 words or more than 20% of them in repeated
    windows.  Of the others, those far outside the usual range of their language and source are not
    kept.  The range is taken to be at least one more or less in a text of usual size, since smaller
    shares don't show there, and the deviation that chance gives a text of the document's size is
    added.  So a long text may have more symbols than a short one.

    Null languages and sources form groups of their own; null and empty texts fail; repeated rows are
    judged alike.  Returns ``doc_id`` and new columns only.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = kept(text_counts(docs).withColumn("base_failed", failed), "text-counts")
    limits = fences(counts, rules).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    fits = F.lit(True)
    for k, r in rules.items():
        off, size = r.share - F.col(f"{k}_mid"), F.greatest(r.size, F.lit(1))
        width = F.col(f"{k}_range") + 1 / F.greatest(f"{r.size}_usual", F.lit(1.0))
        chance = F.sqrt(1 + size * (F.col(f"{k}_mid") + width)) / size
        fits &= (off if r.upper_only else F.abs(off)) <= REACH * (width + chance)
    # a group of which all documents failed the base rules has no limits, and needs none
    return counts.join(limits, same, "left").select(
        *[c for c in counts.columns if c not in ("lang", "source")],
        (~F.col("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept"))
