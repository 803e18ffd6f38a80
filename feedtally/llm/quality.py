"""Quality rules with cutoffs whose false rejections are controlled.

Every text gets a few measures (symbols a word, repeated lines, repeated word
triples, word length). A rule rejects a text whose measure exceeds a cutoff.
The cutoffs come from labelled documents. In each stratum (language) sets of
cutoffs for all rules are tested in a fixed order, each stricter than the one
before: the number of good documents that a set would reject is held against the
exact binomial distribution. A set is certified when so few rejections would be
improbable if it rejected more than the allowed rate. The first set that fails
ends the search, so the error is split over strata only, and the last certified
set is used. With four strata, 217 good documents without a rejection certify a
set; a stratum with too few labels gets no cutoffs and keeps its documents.

Odd input: a null text counts as one without words and fails the base rules; a
null language is a stratum of its own; labels that are null or contradict each
other for a document are left out; repeated rows are judged alike; extra
columns pass through untouched in ``row``; an empty table gives no rows.

All of it is DataFrame functions. Word triples are compared by 64-bit hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.common import corpus_table, sized_for_join, stored

BLANKS = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"

#: Measure of each rule and the cutoffs that may be chosen for it.
RULES = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0),
    "dup_line_share": (0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9),
    "repeat_word_share": (0.05, 0.1, 0.15, 0.2, 0.3, 0.4),
    "chars_per_word": (9.0, 10.0, 11.0, 12.0, 15.0, 20.0, 30.0),
}

#: Each step makes one rule stricter: first the looser half of all cutoffs, then the others.
#: Rules on repetition come last in each half, since good texts repeat themselves now and then.
STEPS = [(rule, cut) for strict in (False, True) for rule in ("symbols_per_word", "chars_per_word", "dup_line_share", "repeat_word_share")
         for at, cut in reversed(list(enumerate(RULES[rule]))) if (at < len(RULES[rule]) // 2) == strict]


def measure(docs: DataFrame) -> DataFrame:
    """Each document as ``row`` (all its columns) with the measures of its text."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    words = rows.select("row", F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: F.trim(F.translate(x, BLANKS, " " * len(BLANKS))) != "").alias("lines"))
    hashed = words.select("row", "lines", F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    triples = hashed.select("row", "lines", F.size("words").alias("n"), F.expr(
        "sort_array(transform(if(size(words) > 2, slice(words, 1, size(words) - 2), array()),"
        " (w, i) -> struct(xxhash64(w, get(words, i + 1), get(words, i + 2)) as h, i as at)))").alias("triples"))
    repeated = triples.select("row", "lines", "n", F.expr(
        "sort_array(transform(filter(triples, (t, i) -> coalesce(t.h = get(triples, i - 1).h, false)"
        " or coalesce(t.h = get(triples, i + 1).h, false)), t -> t.at))").alias("at"))
    covered = F.expr("aggregate(at, struct(-3 as last, 0L as total),"
                     " (a, x) -> struct(x as last, a.total + least(3, x - a.last) as total), a -> a.total)")
    counted = repeated.select(
        "row", F.col("n").cast("long").alias("n_words"), without(BLANKS).cast("long").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"), F.size("lines").alias("n_lines"))
    return counted.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        F.xxhash64(F.coalesce(F.col("row.lang"), F.lit(""))).alias("stratum"),
        (F.col("n_symbols") / F.greatest("n_words", F.lit(1))).alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_share"),
        (F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))).alias("repeat_word_share"),
        (F.col("word_chars") / F.greatest("n_words", F.lit(1))).alias("chars_per_word"))


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term from logarithms."""
    def add(total, i):
        term = F.when(i == 0, n * F.log1p(F.lit(-p))).otherwise(
            total["term"] + F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p))))
        return F.struct(term.alias("term"), (total["sum"] + F.exp(term)).alias("sum"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), k.cast("long")),
                       F.struct(F.lit(0.0).alias("term"), F.lit(0.0).alias("sum")), add, lambda total: total["sum"])


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per stratum with the certified cutoff of each rule, or null.

    With probability 1 - ``error``, in all strata at once, all rules together
    reject at most the share ``max_rejected`` of good documents that pass the
    base rules. ``labels`` holds doc_id and quality (1: good).
    """
    good = (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
            .agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = 1 and high = 1").select("doc_id"))
    rejected_at = F.least(*[F.when(F.col(r) > cut, i) for i, (r, cut) in enumerate(STEPS)])
    seen = (measured.where(~F.col("base_failed")).withColumn("doc_id", F.col("row.doc_id")).join(good, "doc_id")
            .select("stratum", rejected_at.alias("rejected_at")))
    strata = stored(seen.groupBy("stratum").agg(
        F.count("*").alias("n"), F.array(*[F.count_if(F.col("rejected_at") <= i) for i in range(len(STEPS))]).alias("rejected")))
    level = error / max(1, strata.count())
    tests = strata.select("stratum", "n", F.posexplode("rejected").alias("step", "k"))
    # More rejections than the allowed rate itself never certify, so their sums are not needed.
    certified = F.when(F.col("k") <= F.col("n") * max_rejected, binomial_cdf(F.col("k"), F.col("n"), max_rejected) <= level).otherwise(False)
    ends = tests.groupBy("stratum").agg(F.coalesce(F.min(F.when(~certified, F.col("step"))), F.lit(len(STEPS))).alias("end"))
    return ends.select("stratum", *[F.least(*[F.when(F.col("end") > i, cut) for i, (rule, cut) in enumerate(STEPS) if rule == r]).alias(f"{r}_cutoff")
                                    for r in RULES])


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: passes the base rules and its stratum's cutoffs."""
    rejected = reduce(lambda a, b: a | b, [F.coalesce(F.col(r) > F.col(f"{r}_cutoff"), F.lit(False)) for r in RULES])
    return measured.join(sized_for_join(stored(cutoffs)), "stratum", "left").withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(~rejected))  # one condition, which stays above the measures


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = stored(measure(docs).withColumn("row", F.struct("row.doc_id", "row.lang")))
    judged = judge(measured, fit_cutoffs(measured, corpus_table(spark, tables_dir, "labels")))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", *[f"{r}_cutoff" for r in RULES])
