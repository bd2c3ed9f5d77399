"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule compares one measure of a text with a cutoff. Cutoffs are chosen on labelled
documents, apart for each stratum (by default the language). For one cutoff, the number of good
labelled documents beyond it bounds the true share it would reject: the exact binomial bound.
Cutoffs are tested from the loosest to the strictest, and the strictest that passes is taken.
This order needs no correction among the cutoffs of a rule; the error level is divided by the
number of rules and strata. With probability ``CONFIDENCE`` all cutoffs together reject at most
``FALSE_REJECTION`` of the good documents of every stratum. Too few labels give no cutoff, and
the rule then rejects nothing.

Everything is built from DataFrame functions and stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

WORD, SPACES, SYMBOLS = r"[^\x20\x09-\x0D]+", " \t\n\x0b\f\r", "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FALSE_REJECTION, CONFIDENCE = 0.025, 0.95

#: Each rule's measure and its cutoffs, from strict to loose. Larger values are worse.
RULES: dict[str, tuple[Callable[[], Column], tuple[float, ...]]] = {
    "symbols": (lambda: F.col("n_symbols") / F.col("n_words"), (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0)),
    "duplicate_lines": (lambda: F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)),
    "repetition": (lambda: F.col("n_repeat_words") / F.col("n_words"), (0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45)),
    "capitals": (lambda: F.col("n_capitals") / F.col("word_chars"), (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5)),
    "long_words": (lambda: F.col("word_chars") / F.col("n_words"), (7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 30.0)),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three that occurs again in the array.

    Every run becomes one number: a hash above, its place in the lowest bits. Sorting brings
    equal runs together, and their places then tell which words they cover.
    """

    def count(words: Column) -> Column:
        one = F.lit(1).cast("long")
        return _with(F.call_function("shiftleft", one, F.length(F.bin(F.size(words)))) - 1, lambda low: covered(words, low))

    def covered(words: Column, low: Column) -> Column:
        run = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: run(i).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
        return _with(F.sort_array(runs), lambda ordered: places(ordered, low))

    def places(ordered: Column, low: Column) -> Column:
        same = lambda a, b: F.coalesce(a.bitwiseXOR(b) <= low, F.lit(False)) & F.coalesce(a.bitwiseXOR(b) >= 0, F.lit(False))
        again = F.filter(ordered, lambda run, i: same(run, F.get(ordered, i - 1)) | same(run, F.get(ordered, i + 1)))
        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("words"))
        cover = lambda done, at: F.struct(at.alias("last"), (done["words"] + F.least(F.lit(3).cast("long"), at - done["last"])).alias("words"))
        return F.aggregate(F.sort_array(F.transform(again, lambda run: run.bitwiseAND(low))), start, cover)["words"]

    return F.when(F.size(words) > 3, count(words)).otherwise(F.lit(0).cast("long"))


def measure_texts(docs: DataFrame, *keep: str) -> DataFrame:
    """(doc_id, keep..., n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines,
    n_capitals, base_failed) for every row of ``docs``; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    words = _with(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("again")))
    lines = _with(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lambda n: F.struct(F.size(n).cast("long").alias("n"), (F.size(n) - F.size(F.array_distinct(n))).cast("long").alias("again")))
    measured = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *keep,
        words.alias("w"),
        lines.alias("l"),
        without(SPACES).cast("long").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length(text) - without(CAPITALS)).cast("long").alias("n_capitals"),
    )
    counts = measured.select("doc_id", *keep, F.col("w.n").alias("n_words"), "word_chars", "n_symbols", F.col("l.again").alias("n_dup_lines"), F.col("w.again").alias("n_repeat_words"), F.col("l.n").alias("n_lines"), "n_capitals")
    return counts.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def most_rejections(n: Column, share: float, level: Column) -> Column:
    """The largest count that shows, among ``n`` cases, a true share below ``share``.

    That is the largest k with P(Binomial(n, share) <= k) <= level, or -1 if there is none. The
    distribution is summed in logarithms, so large samples don't underflow.
    """
    add = lambda a, b: F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))
    odds = F.log(F.lit(share / (1 - share)))
    start = F.struct((n * F.log(F.lit(1 - share))).alias("term"), F.lit(-1e300).alias("sum"), F.lit(-1).cast("long").alias("most"))

    def step(state: Column, k: Column) -> Column:
        total = add(state["sum"], state["term"])
        return F.struct((state["term"] + F.log((n - k) / (k + 1)) + odds).alias("term"), total.alias("sum"), F.when(total <= F.log(level), k).otherwise(state["most"]).alias("most"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * share)), start, step)["most"]


def choose_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """(stratum, n_good, one cutoff per rule) from ``labels`` (doc_id, quality); null: no cutoff.

    A document is good if all its labels say 1. Only documents that pass the base rules count.
    """
    good = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality")).filter("quality = 1").select("doc_id")
    beyond = [F.array(*(F.sum((measure() > cutoff).cast("long")) for cutoff in cutoffs)).alias(name) for name, (measure, cutoffs) in RULES.items()]
    counted = measured.filter(~F.col("base_failed")).join(good, "doc_id", "left_semi").groupBy(stratum).agg(F.count(F.lit(1)).alias("n_good"), *beyond)
    strata = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))  # a row per stratum by now
    leveled = counted.withColumn("level", (1 - CONFIDENCE) / (len(RULES) * strata))
    allowed = leveled.withColumn("most", most_rejections(F.col("n_good"), FALSE_REJECTION / len(RULES), F.col("level")))
    strictest = lambda name, cutoffs: F.array_min(F.filter(F.transform(F.array(*map(F.lit, cutoffs)), lambda c, i: F.when(F.get(name, i) <= F.col("most"), c)), F.isnotnull))
    return allowed.select(stratum, "n_good", *(strictest(name, cutoffs).alias(name) for name, (_, cutoffs) in RULES.items()))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, failed_rules).

    One row for every row of ``docs`` (doc_id, text and the stratum). A document fails the base
    rules with fewer than 50 words or if over half of its words are in repeated runs of three.
    ``failed_rules`` names the rules whose cutoff it exceeds. A null stratum is a stratum of its
    own. Without labels only the base rules apply.
    """
    measured = reliable_checkpoint(measure_texts(docs, stratum))
    cutoffs = reliable_checkpoint(choose_cutoffs(measured, labels, stratum).withColumnRenamed(stratum, "_stratum").select("_stratum", *(F.col(name).alias(f"_{name}") for name in RULES)))
    judged = measured.join(cutoffs, measured[stratum].eqNullSafe(cutoffs["_stratum"]), "left")
    failed = F.array_compact(F.array(*(F.when(measure() > F.col(f"_{name}"), name) for name, (measure, _) in RULES.items())))
    kept = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, F.when(F.col("n_words") > 0, failed).otherwise(F.expr("CAST(array() AS array<string>)")).alias("failed_rules")).select(*columns, kept.alias("kept"), "failed_rules")
