"""Quality rules whose cutoffs are set from labelled documents with a bounded risk.

Per stratum and rule, labelled good documents count how many each cutoff would reject. A cutoff
may be used only if an exact binomial test shows that its true share of false rejections stays
under the limit. The limit is divided over the rules and the test's error over all strata and
rules; cutoffs of one rule are tested from the loosest on, which needs no further correction.
Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.arrays import SPACE, once, split_words, total, windows
from tripmart.llm.storage import stored
from tripmart.operators.joins import sized_broadcast

#: Shares that reject a document when over a cutoff.
RULES = {
    "symbols": lambda: F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
    "dup_lines": lambda: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    "repeat_words": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
}
#: Cutoffs tried: 0, 1/200, ..., 1.
STEPS = 200


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three that occurs twice or more."""

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        beside = lambda all_runs, k: F.get(all_runs, k)["run"]
        again = once(
            ordered,
            lambda all_runs: F.filter(
                all_runs,
                lambda x, k: F.coalesce(x["run"] == F.when(k > 0, beside(all_runs, k - 1)), F.lit(False))
                | F.coalesce(x["run"] == beside(all_runs, k + 1), F.lit(False)),
            ),
        )
        places = F.sort_array(F.transform(again, lambda x: x["at"]))
        # Each run adds three words, less those that the next repeated run counts again.
        return once(places, lambda at: total(F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))).cast("long"))))

    return once(
        windows(words, 3, lambda run: F.xxhash64(*run)),
        lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(F.lit(0).cast("long")),
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts over each whole text; all 0 for null.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters of #*$%&|<>),
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (words in a run of three that occurs twice or more).
    """
    text = F.coalesce("text", F.lit(""))
    solid = F.array_join("words", "")
    counts = docs.select("doc_id", "stratum", text.alias("text"), split_words(text).alias("words"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.regexp_replace(line, SPACE + "+", "") != "")
    return counts.select(
        "doc_id",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.length(solid).cast("long").alias("word_chars"),
        (F.length(solid) - F.length(F.regexp_replace(solid, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        once(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    ).withColumns({"n_lines": F.col("lines.n").cast("long"), "n_dup_lines": F.col("lines.dup").cast("long")}).drop("lines")


def binomial_tail(hits: Column, trials: Column, share: float) -> Column:
    """The probability of at most ``hits`` successes in ``trials`` of probability ``share``."""
    start = trials * F.log1p(F.lit(-share))
    odds = F.log(F.lit(share / (1 - share)))

    def add(state: Column, j: Column) -> Column:
        term = state["term"] + F.log((trials - j + 1) / j) + odds
        return F.struct(term.alias("term"), (state["sum"] + F.exp(term)).alias("sum"))

    first = F.struct(start.alias("term"), F.exp(start).alias("sum"))
    return F.when(hits == 0, F.exp(start)).otherwise(F.aggregate(F.sequence(F.lit(1).cast("long"), hits), first, add, lambda s: s["sum"]))


def cutoffs(measured: DataFrame, labels: DataFrame, max_false: float, error: float) -> DataFrame:
    """The cutoff of each stratum and rule that may be used, as (stratum, rule, cutoff).

    Among the cutoffs that pass the test, the one with the most rejected bad documents less
    rejected good ones is taken, the loosest on a tie; a rule without gain is left out.
    """
    share = max_false / len(RULES)
    steps = F.array(*[F.struct(F.lit(name).alias("rule"), F.ceil(rule() * STEPS).alias("step")) for name, rule in RULES.items()])
    seen = stored(
        measured.where("not base_failed").join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
        .select("stratum", "quality", F.explode(steps).alias("r"))
        .groupBy("stratum", "r.rule", "r.step")
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")),
        "labelled-steps",
    )
    whole = Window.partitionBy("stratum", "rule")
    above = whole.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Cutting just below a step rejects that step and all above.
    tried = seen.where("step > 0").withColumns(
        {"rejected_good": F.sum("good").over(above), "rejected_bad": F.sum("bad").over(above)}
    ).join(seen.groupBy("stratum", "rule").agg(F.sum("good").alias("all_good")), ["stratum", "rule"])
    tests = max(1, seen.select("stratum", "rule").distinct().count())
    # Over the expected number of false rejections no test can pass, so long sums are left out.
    passed = (F.col("rejected_good") < F.col("all_good") * share) & (
        binomial_tail(F.col("rejected_good"), F.col("all_good"), share) <= F.lit(error / tests)
    )
    gain = F.col("rejected_bad") - F.col("rejected_good")
    best = F.max(F.struct(gain.alias("gain"), F.col("step"))).alias("best")
    tried = tried.where(passed).groupBy("stratum", "rule").agg(best)
    return tried.where("best.gain > 0").select("stratum", "rule", ((F.col("best.step") - 1) / STEPS).alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame, stratum: Column, max_false: float = 0.02, error: float = 0.05) -> DataFrame:
    """Which documents to keep, with the counts the rules use.

    ``docs`` needs a unique ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and ``quality``
    (1 good, 0 bad; others ignored); ``stratum`` groups documents, null being a group of its
    own. ``base_failed``: fewer than 50 words, or over half of them repeated. ``kept`` is false
    for those and for documents over a cutoff. With confidence 1 - ``error``, at most
    ``max_false`` of the good documents of any stratum are rejected by cutoffs; a stratum with
    too few labels to show that has none. An empty table gives an empty result.
    """
    counted = text_counts(docs.select("doc_id", "text", F.coalesce(stratum.cast("string"), F.lit("")).alias("stratum")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(counted.withColumn("base_failed", failed), "text-counts")
    limits = cutoffs(measured, labels, max_false, error).groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff"))
    limits = limits.select("stratum", *[F.col(r).alias(f"max_{r}") for r in RULES])
    over = [F.coalesce(rule() > F.col(f"max_{name}"), F.lit(False)) for name, rule in RULES.items()]
    kept = ~(F.col("base_failed") | over[0] | over[1] | over[2])
    return measured.join(sized_broadcast(stored(limits, "cutoffs")), "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept")
    )
