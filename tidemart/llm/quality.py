"""Judge documents by learned decision lists over text statistics.

Everything here is DataFrame work: the statistics of each text, the counts that
sequential covering needs, and the learned rules, which become one ordered
``CASE WHEN`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.tables import SPACE, read_table
from tidemart.session import cut_lineage

#: Texts with fewer words fail, as do those with a larger share of repeated words.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: Statistics the rules may test, each independent of the text's length.
FEATURES = {
    "mean_word_chars": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_word_share": "n_repeat_words / n_words",
    "capital_share": "n_capitals / word_chars",
    "stop_share": "n_short_words / n_words",
}


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that stand twice or more in the text.

    Windows are sorted by hash, so that equal ones are neighbours; the positions
    of repeated windows, sorted again, cover three words each, overlaps once.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                           i.alias("i")))
    same = lambda s, k, x: F.get(s, k)["h"].eqNullSafe(x["h"])
    starts = _let(F.sort_array(windows), lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, k: same(s, k - 1, x) | same(s, k + 1, x)), lambda x: x["i"])))
    covered = F.aggregate(
        starts, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")))["n"]
    return F.when(F.size(words) >= 4, covered).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the statistics of each whole text.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (of
    ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier
    line); ``n_repeat_words`` (words in repeated three-word windows);
    ``n_lines`` with a word; ``n_capitals`` and ``n_short_words`` (up to three
    characters). A NULL or empty text has zeros throughout.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))
    stats = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.char_length(x) <= 3)).cast("long").alias("n_short_words")))
    line_stats = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    marked = docs.withColumns({
        "_words": stats, "_lines": line_stats,
        "word_chars": F.char_length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": count(r"[#*$%&|<>]+").cast("long"), "n_capitals": count(r"\p{Lu}+").cast("long")})
    return marked.withColumns({
        **{c: F.col(f"_words.{c}") for c in ("n_words", "n_repeat_words", "n_short_words")},
        **{c: F.col(f"_lines.{c}") for c in ("n_lines", "n_dup_lines")}}).drop("_words", "_lines")


@dataclass(frozen=True)
class Test:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    threshold: float
    above: bool

    def sql(self) -> str:
        return f"({FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D)"


def _rule_sql(tests: tuple[Test, ...]) -> str:
    return " AND ".join(t.sql() for t in tests)


def learn_rejections(labelled: DataFrame, precision: float = 0.98, least_share: float = 0.01,
                     max_rules: int = 8, max_tests: int = 3, cuts: int = 24) -> list[tuple[Test, ...]]:
    """Learn rules that find bad rows (``good`` false) by sequential covering.

    Two thirds of the rows grow a rule, test by test, each time with the best
    gain in information over the bad rows; the others prune it, and keep it only
    if its precision there reaches ``precision``. Covered rows leave, and the
    next rule is grown. Thresholds come from ``cuts`` quantiles of each feature.
    Spark counts every labelled row; only these counts reach the driver. Without
    bad rows there are no rules. Rows without label or words take no part.
    """
    import math

    rows = cut_lineage(labelled.where("good is not null and n_words > 0").selectExpr(
        "good", "pmod(xxhash64(doc_id), 3) > 0 as grows", *(f"{e} as {f}" for f, e in FEATURES.items())), "labelled")
    # quantiles of either class, so that thresholds also fall among rare bad rows
    points = [i / cuts for i in range(cuts + 1)]
    found = rows.groupBy("good").agg(*(F.percentile_approx(f, points, 10_000).alias(f) for f in FEATURES)).collect()
    thresholds = {f: sorted({x for r in found for x in r[f] or ()}) for f in FEATURES}
    holds = lambda t: (F.col(t.feature) > t.threshold) if t.above else (F.col(t.feature) <= t.threshold)

    def all_hold(tests):
        condition = F.lit(True)
        for t in tests:
            condition = condition & holds(t)
        return condition

    def counts(condition):
        """Good and bad rows below or at each threshold, from one pass."""
        below = lambda f: F.array_size(F.filter(F.array(*map(F.lit, thresholds[f])), lambda t: t < F.col(f)))
        bins = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), below(f).alias("bin")) for f in FEATURES)))
        table = rows.where(condition & F.col("grows")).select("good", bins.alias("b")).groupBy("b", "good").count()
        at = {(r.b.feature, r.b.bin, r.good): r["count"] for r in table.collect()}
        total = {g: sum(n for (f, _, good), n in at.items() if f == "mean_word_chars" and good == g) for g in (True, False)}
        options = []
        for f, cut in thresholds.items():
            good = bad = 0
            for k, t in enumerate(cut):
                good, bad = good + at.get((f, k, True), 0), bad + at.get((f, k, False), 0)
                options += [(Test(f, t, False), good, bad), (Test(f, t, True), total[True] - good, total[False] - bad)]
        return total, options

    rules: list[tuple[Test, ...]] = []
    left = F.lit(True)
    all_bad = rows.where("not good").count()
    while all_bad and len(rules) < max_rules:
        tests: tuple[Test, ...] = ()
        while len(tests) < max_tests:
            total, options = counts(left & all_hold(tests))
            if not total[False] or not total[True] and tests:
                break
            before = math.log2(total[False] / (total[True] + total[False]))
            gain = lambda o: o[2] * (math.log2(o[2] / (o[1] + o[2])) - before) if o[2] else 0.0
            best = max(options, key=gain)
            if gain(best) <= 0:
                break
            tests += (best[0],)
        if not tests:
            break
        kept = [tests[:n] for n in range(1, len(tests) + 1)]
        held = rows.where(left & ~F.col("grows")).agg(*(
            F.count_if(all_hold(k) & (F.col("good") == g)).alias(f"{n}_{g}") for n, k in enumerate(kept) for g in (True, False))).first()
        scored = [(held[f"{n}_False"] / max(1, held[f"{n}_True"] + held[f"{n}_False"]), held[f"{n}_False"], k)
                  for n, k in enumerate(kept)]
        sound = [s for s in scored if s[0] >= precision and s[1] >= max(1, least_share * all_bad / 3)]
        if not sound:
            break
        rules.append(max(sound, key=lambda s: (s[1], -len(s[2])))[2])
        left = left & ~all_hold(rules[-1])
    return rules


def verdict(rules: list[tuple[Test, ...]]) -> Column:
    """The decision list as one ordered expression: the number of the first
    rule that rejects the row (from 1), or 0 where none does."""
    if not rules:
        return F.lit(0)
    cases = " ".join(f"WHEN {_rule_sql(r)} THEN {k}" for k, r in enumerate(rules, 1))
    return F.expr(f"CASE WHEN n_words = 0 THEN 0 {cases} ELSE 0 END")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with statistics, ``base_failed``, ``rule`` and ``kept``.

    ``labels`` says which documents are good (``quality`` 1) or bad (0); of
    several labels of a document the lowest counts, and NULL labels or ids do
    not. ``base_failed`` marks texts of under ``LEAST_WORDS`` words and those
    with over ``MOST_REPEATED_PERCENT`` percent repeated words; the learned
    rules judge the rest. Repeated rows are judged alike, and an empty table
    gives no rows.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    measured = cut_lineage(text_statistics(docs), "statistics")
    rules = learn_rejections(measured.drop("text").join(known, "doc_id"))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    judged = measured.withColumns({"base_failed": failed, "rule": verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    judged = judge_documents(read_table(spark, root, "documents").select("doc_id", "text"),
                             read_table(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")
