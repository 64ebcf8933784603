"""Quality rules whose cutoffs are certified to spare good documents.

Each document gets a few shares between 0 and 1 (symbols, capitals, repeated phrases, repeated
lines); a rule rejects a document whose share reaches a cutoff. Cutoffs are not guessed: labelled
documents that took no part in setting the ladder of candidate cutoffs serve as holdout, and a
cutoff may be used in a stratum (a language) only if an exact binomial test shows that it
rejects at most ``limit`` of the good documents there. Within one rule the ladder is walked from
the most lenient cutoff and stops at the first that fails, which needs no correction; the error
probability is divided among all rules and strata (Bonferroni), so that all cutoffs hold
together with probability ``1 - error``. ``limit`` holds for each rule by itself: a document goes if
any rule rejects it, so the four rules together are certified to reject at most four times ``limit``
of a stratum's good documents, 8 % by default.

A stratum with too few labels certifies nothing and keeps all its documents. Null texts count
as texts without words. Everything runs as Spark expressions inside the row; a text is never
exploded into words across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake import store
from pitlake.llm.stats import binomial_tail

SPACES = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Shares a rule can act on, and what each is a share of.
RULES = {
    "symbols": ("n_symbols", "n_chars_seen"),
    "capitals": ("n_capitals", "n_chars_seen"),
    "phrases": ("n_repeat_words", "n_words"),
    "lines": ("n_dup_lines", "n_lines"),
}
STEPS = 100  # candidate cutoffs per rule: 0.01, 0.02 .. 1.00


def _without(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def measure(docs: DataFrame) -> DataFrame:
    """Add ``m``, a struct of counts, to ``docs`` packed as ``doc``.

    ``doc`` keeps every input column untouched. Counts: words (separated by ASCII white space),
    characters in words, symbols, capitals, lines with a word, lines equal to an earlier one,
    and words inside a three-word window that occurs at least twice in the text.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    bare = F.btrim(text, F.lit(SPACES))
    df = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        F.when(bare == "", F.array().cast("array<string>"))
        .otherwise(F.split(bare, r"[\x20\x09-\x0D]+")).alias("w"),
        F.filter(F.split(text, "\n"), lambda s: F.btrim(s, F.lit(SPACES)) != "").alias("lines"),
        _without(text, r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
        _without(text, r"\p{Lu}+").cast("long").alias("n_capitals"))
    n = F.size("w")
    windows = F.arrays_zip(F.col("w").alias("a"), F.slice("w", 2, F.greatest(n, F.lit(1))).alias("b"),
                           F.slice("w", 3, F.greatest(n, F.lit(1))).alias("c"))
    df = df.select(
        "doc", "n_symbols", "n_capitals",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(F.slice(windows, 1, F.greatest(n - 2, F.lit(0))),
                    lambda x: F.xxhash64(x["a"], x["b"], x["c"])).alias("h"))
    # Texts without a repeated window, most of them, skip the sort.
    df = df.withColumn("s", F.when(F.size(F.array_distinct("h")) < F.size("h"), F.sort_array(
        F.transform("h", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))
    again = F.filter("s", lambda x, i: (F.get("s", i + 1)["h"].eqNullSafe(x["h"]))
                     | (F.get("s", i - 1)["h"].eqNullSafe(x["h"])))
    df = df.withColumn("p", F.sort_array(F.transform(again, lambda x: x["i"])))
    covered = F.transform("p", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("p", i + 1) - x, F.lit(3))))
    df = df.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long")))
    return df.select("doc", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines",
        F.greatest("word_chars", F.lit(1)).alias("n_chars_seen")).alias("m"))


def base_failed(m: Column) -> Column:
    """Too short, or made up mostly of repeated phrases: rejected whatever the labels say."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def _step(m: Column, rule: str) -> Column:
    part, whole = RULES[rule]
    return F.least(F.floor(STEPS * m[part] / F.greatest(m[whole], F.lit(1))), F.lit(STEPS)).cast("int")


def certified_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = 0.02, error: float = 0.05,
                      good_cost: float = 10.0) -> DataFrame:
    """One row per stratum and rule: the cutoff in use, with the figures that certify it.

    ``labels``: doc_id and quality (1 good, 0 bad); a document labelled both ways counts as bad,
    and null ids or labels are ignored. Documents that fail the base rules are left out, as the
    cutoffs never see them. Among certified cutoffs the one that rejects the most bad documents
    is taken, less ``good_cost`` for each good one; on a tie the most lenient.
    """
    truth = (labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("q")).dropna()
             .groupBy("id").agg((F.min("q") >= 1).alias("good")))
    seen = (measured.where(~base_failed(F.col("m")))
            .select(F.col("doc.doc_id").alias("id"), stratum(F.col("doc")).alias("stratum"),
                    F.array(*[F.struct(F.lit(r).alias("rule"), _step(F.col("m"), r).alias("step"))
                              for r in RULES]).alias("steps"))
            .join(truth, "id"))
    # At most STEPS + 1 rows per stratum and rule.
    counts = store.write_table(
        seen.select("stratum", "good", F.inline("steps")).groupBy("stratum", "rule", "step")
        .agg(F.count(F.when(F.col("good"), 1)).alias("good"), F.count(F.when(~F.col("good"), 1)).alias("bad")),
        "quality_ladder")
    share = error / max(1, counts.select("stratum").distinct().count() * len(RULES))
    all_of = Window.partitionBy("stratum", "rule")
    down = all_of.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    ladder = (counts.select("stratum", "rule", "step", F.sum("good").over(all_of).alias("n_good"),
                            F.sum("good").over(down).alias("good_lost"), F.sum("bad").over(down).alias("bad_caught"))
              .withColumn("p_value", binomial_tail(F.col("n_good"), F.col("good_lost"), limit))
              .withColumn("fails", F.max((F.col("p_value") > share).cast("int")).over(down))
              .withColumn("gain", F.col("bad_caught") - good_cost * F.col("good_lost"))
              .where((F.col("fails") == 0) & (F.col("step") > 0) & (F.col("gain") > 0)))
    best = F.max_by(F.struct("step", "n_good", "good_lost", "bad_caught", "p_value"), F.struct("gain", "step"))
    return ladder.groupBy("stratum", "rule").agg(best.alias("b")).select("stratum", "rule", "b.*")


def stratum(doc: Column) -> Column:
    return F.coalesce(doc["lang"], F.lit("und"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``failed`` (base rules) and ``kept`` to measured documents.

    The cutoffs are written first, so Spark knows their size: a small table is broadcast, a large
    one joined by a shuffle that carries one row per stratum."""
    per_stratum = store.write_table(
        cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias("cut")),
        "quality_cutoffs")
    m = F.col("m")
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(_step(m, rule) >= F.col("cut")[rule], F.lit(False))
    return (measured.withColumn("stratum", stratum(F.col("doc"))).join(per_stratum, "stratum", "left")
            .select("doc", "m", base_failed(m).alias("failed"), (~base_failed(m) & ~rejected).alias("kept")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of ``docs`` that pass, with their own columns and nothing else.

    The measured documents are written: they are read twice, and a filter on counts that are still
    to be made would have the planner make them anew for every word."""
    measured = store.write_table(measure(docs), "quality_measured")
    return judge(measured, certified_cutoffs(measured, labels)).where("kept").select("doc.*")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: counts, base verdict and final verdict. Counts are made once and written,
    since both the calibration and the report read them."""
    counted = store.write_table(
        measure(docs.select("doc_id", "lang", "text")).select(
            F.struct("doc.doc_id", "doc.lang").alias("doc"), "m"), "quality_counts")
    return judge(counted, certified_cutoffs(counted, labels)).select(
        "doc.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        F.col("failed").alias("base_failed"), "kept")
