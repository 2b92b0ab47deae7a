"""Quality rules: every rule is evaluated once into a ledger of failure bits.

The ledger holds a document's measurements and one bit for each rule it fails.
A policy is a set of rules, so another policy, or the question what one rule
costs, needs only bit operations on the ledger, not the texts.  Everything is
made of built-in column functions.

A null or blank text has no words; it fails the rule ``few_words``.  Repeated
rows are judged one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tables import read_table

GAP = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]

# Rule name -> condition of failure, over the measurements.  The position is the bit.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

BASE = ("few_words", "repeated_passages")
POLICIES = {
    "v1": BASE,
    "v2": (*BASE, "symbols", "duplicate_lines", "capitals", "word_length"),
}


def policy_mask(policy: str | tuple[str, ...]) -> int:
    """The bits of a policy's rules, given its version or the rules themselves."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in (POLICIES[policy] if isinstance(policy, str) else policy))


def _repeated_words(starts: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that begin at the sorted positions ``starts``."""
    steps = F.transform(starts, lambda at, i: F.when(i > 0, F.least(at - F.get(starts, i - 1), F.lit(WINDOW))).otherwise(WINDOW))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the measurements of each text."""
    source = docs.select(F.struct(*[docs[c] for c in keep]).alias("_key"), F.coalesce(docs[text], F.lit("")).alias("_text"))
    split = source.select(
        "_key",
        "_text",
        F.array_remove(F.split("_text", GAP), "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("_lines"),
    )
    hashed = split.select(
        "*",
        F.when(
            F.size("_words") >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size("_words") - WINDOW),
                lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
            ),
        ).alias("_windows"),
    )
    # Most texts repeat no window: only the others sort theirs, to find the repeats side by side.
    ordered = hashed.select(
        "*",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ).alias("_sorted"),
    )
    repeats = ordered.select(
        "*",
        F.sort_array(
            F.transform(
                F.filter(
                    "_sorted",
                    lambda x, i: F.coalesce(F.get("_sorted", i - 1)["hash"] == x["hash"], F.lit(False))
                    | F.coalesce(F.get("_sorted", i + 1)["hash"] == x["hash"], F.lit(False)),
                ),
                lambda x: x["at"],
            )
        ).alias("_starts"),
    )
    return repeats.select(
        *[F.col("_key")[c].alias(c) for c in keep],
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated_words(F.col("_starts")), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.regexp_count("_text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )


def ledger(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, the measurements, and ``failures``: bit k is set if the document fails rule k."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0).cast("long") for k, rule in enumerate(RULES.values())]
    return measure(docs, text, keep).withColumn("failures", reduce(Column.bitwiseOR, bits))


def passes(policy: str | tuple[str, ...], failures: str = "failures") -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col(failures).bitwiseAND(policy_mask(policy)) == 0


def ablation(rows: DataFrame, policy: str | tuple[str, ...]) -> DataFrame:
    """For each rule of a policy, how many documents fail it, and how many would pass without it."""
    mask = policy_mask(policy)
    failed = F.col("failures").bitwiseAND(mask)
    rules = [(name, 1 << k) for k, name in enumerate(RULES) if mask >> k & 1]
    counted = rows.agg(
        F.array(
            *[
                F.struct(F.lit(name).alias("rule"), F.count_if(failed.bitwiseAND(bit) != 0).alias("n_failed"), F.count_if(failed == bit).alias("n_only"))
                for name, bit in rules
            ]
        ).alias("rules")
    )
    return counted.select(F.inline("rules"))


def keep_good(docs: DataFrame, policy: str = "v2") -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their columns unchanged."""
    rows = ledger(docs.select(F.struct("*").alias("_row"), F.col("text").alias("_body")), "_body", ("_row",))
    # A filter would be pushed below the measurements and compute them anew in its condition.
    return rows.select(F.inline(F.when(passes(policy), F.array("_row"))))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger and verdict of every document, under the current policy."""
    return ledger(read_table(spark, folder, "documents")).select(
        "doc_id",
        *MEASURES[:5],
        (~passes(BASE)).alias("base_failed"),
        passes("v2").alias("kept"),
        *MEASURES[5:],
        "failures",
    )
