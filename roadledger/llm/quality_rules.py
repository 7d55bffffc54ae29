"""Quality rules whose results are kept as bits, so that policies can change without reading texts again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import WHITE, WORD, whole_text

SYMBOLS = "#*$%&|<>"
# A text fails a rule where its condition over the measurements holds. A rule's
# place in this list is its bit, so rules are only ever added at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
# The rules that remove a document, by version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "standard": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "odd_word_length"),
}


def mask(rules) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def measured(docs: DataFrame) -> DataFrame:
    """Count what the rules look at, in every whole text."""
    text = whole_text()
    split = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, f"[{WHITE}]+"), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    n_words = F.size("words")
    windows = F.transform(F.slice("words", 1, F.greatest(n_words - 2, F.lit(0))), lambda word, i: F.struct(
        F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("window"), i.alias("at")))
    counted = split.select("doc_id", n_words.cast("long").alias("n_words"),
                           F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                           (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                           F.size("lines").cast("long").alias("n_lines"),
                           (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                           F.sort_array(windows).alias("windows"))

    def found_twice(window: Column, i: Column) -> Column:
        same = lambda other: F.coalesce(F.get("windows", other)["window"] == window["window"], F.lit(False))
        return same(i - 1) | same(i + 1)

    again = counted.withColumn("again", F.filter("windows", found_twice))
    covered = F.array_distinct(F.flatten(F.transform("again", lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))
    return again.withColumn("n_repeat_words", F.size(covered).cast("long")).drop("windows", "again")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Every rule's result for every document: ``doc_id``, the measurements and ``failures``, one bit per rule.

    Words are separated by ASCII white space. ``n_repeat_words`` counts the words
    that lie in a window of three words found at least twice in the text.
    ``n_dup_lines`` counts lines with a word that equal an earlier line. NULL text
    counts as empty, which fails ``few_words`` alone. Rows are judged one by one.
    """
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0) for bit, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured(docs).withColumn("failures", failures)


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``failed`` documents, and ``only_here``, those that no other rule removes.

    The ledger is reduced to one row per combination of bits first.
    """
    combinations = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).alias("bit")) for rule in POLICIES[policy]]))
    failed = combinations.withColumn("r", rules)
    here, bit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("r.bit")
    return (failed.groupBy("r.rule").agg(F.sum(F.when(here, F.col("count")).otherwise(0)).alias("failed"),
                                         F.sum(F.when(F.col("bits") == bit, F.col("count")).otherwise(0)).alias("only_here")))
