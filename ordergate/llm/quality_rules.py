"""A ledger of quality rules: measure once, judge by any policy.

``ledger`` measures each text and stores one bit per failed rule.  A policy is a
named, versioned set of rules, so a changed policy is a new mask over the stored
bits and never a second look at the texts.  ``ablation`` tells what each rule of a
policy adds to it, from counts of the masks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.texts import documents

#: Rule, and the SQL condition on the measurements under which a text fails it.  A rule's place is its bit.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "few_letters": "10 * n_letter_words < 7 * n_words",
    "cut_off_lines": "10 * n_cut_lines > 3 * n_lines",
    "bullet_lines": "10 * n_bullet_lines > 9 * n_lines",
}

#: Policies by name and version; later versions never change earlier ones.
POLICIES = {
    "base-1": ("too_few_words", "repeated_passages"),
    "web-1": ("too_few_words", "repeated_passages", "symbols", "duplicate_lines", "word_length"),
    "web-2": ("too_few_words", "repeated_passages", "symbols", "duplicate_lines", "word_length", "few_letters", "cut_off_lines", "bullet_lines"),
}

WINDOW = 5
_SPACE = r"[\x20\x09-\x0D]+"


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _repeat_words(words: Column) -> Column:
    """Words inside windows of five words that the text holds more than once."""
    size = F.size(words) - WINDOW + 1
    windows = _with(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
        F.sequence(F.lit(0), size - 1), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW)))))
    return F.when(size < 2, 0).otherwise(_with(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(h))))


def _covered(windows: Column) -> Column:
    """Words that windows with an equal cover: each adds those up to the next such window, five at most."""
    placed = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))  # equal ones side by side
    repeated = _with(placed, lambda s: F.array_sort(F.transform(F.filter(
        s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])), lambda x: x["i"])))
    return _with(repeated, lambda p: F.aggregate(F.transform(
        p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b))


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_letter_words, n_symbols, n_lines, n_dup_lines, n_cut_lines, n_bullet_lines, n_repeat_words and failed_rules.

    Lines are those with a word.  Cut lines end in an ellipsis, bullet lines begin with a bullet.

    A null or empty text has no words, so it fails the first rule.  Columns of
    ``docs`` with these names are replaced; repeated rows are judged each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # A leading or trailing separator makes an empty first or last part, which is no word.
    words = F.array_remove(F.split(text, _SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.withColumn("_m", _with(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size(F.filter(w, lambda x: x.rlike(r"\p{L}"))).cast("long").alias("n_letter_words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"),
            F.size(F.filter(x, lambda line: line.rlike(r"(?:\.\.\.|…)[\x20\x09-\x0D]*\z"))).cast("long").alias("cut"),
            F.size(F.filter(x, lambda line: line.rlike(r"\A[\x20\x09-\x0D]*[-*•‣◦]"))).cast("long").alias("bullet"))).alias("lines"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
    )))
    measured = measured.withColumns({
        "n_words": F.col("_m.n_words"), "word_chars": F.col("_m.word_chars"), "n_symbols": F.col("_m.n_symbols"),
        "n_letter_words": F.col("_m.n_letter_words"), "n_lines": F.col("_m.lines.n"), "n_dup_lines": F.col("_m.lines.dup"),
        "n_cut_lines": F.col("_m.lines.cut"), "n_bullet_lines": F.col("_m.lines.bullet"), "n_repeat_words": F.col("_m.n_repeat_words"),
    }).drop("_m")
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0) for bit, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(judged: DataFrame, policy: str) -> DataFrame:
    """rule, failed, failed_alone: texts that fail each rule of the policy, and those that pass without it."""
    rules = POLICIES[policy]
    whole = F.col("failed_rules").bitwiseAND(F.lit(mask(rules)))
    counts = judged.agg(*(F.struct(
        F.lit(rule).alias("rule"),
        F.count_if(whole.bitwiseAND(F.lit(mask((rule,)))) != 0).alias("failed"),
        F.count_if(whole == mask((rule,))).alias("failed_alone"),
    ).alias(rule) for rule in rules))
    return counts.select(F.inline(F.array(*rules)))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of every document: the base policy's, and the web policy's."""
    return ledger(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base-1")).alias("base_failed"), passes("web-1").alias("kept"), "failed_rules")


def ablate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What each rule of the latest web policy removes from the documents, and what it alone removes."""
    return ablation(ledger(documents(spark, folder).select("text")), "web-2")
