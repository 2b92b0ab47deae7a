"""The quality ledger against a word-by-word computation."""

import random
import re
from collections import Counter

from pricelake.llm import quality_rules

SCHEMA = "doc_id bigint, text string"


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered |= set(range(i, i + 5))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), n_symbols, len(lines) - len(set(lines)), len(covered)


def odd_texts():
    """Made-up texts: blank, short, repetitive, with symbols and with characters outside the basic plane."""
    rng = random.Random(0)
    texts = [None, "", " \t\n\r\x0b\x0c", "one", "a b c d e", "a a a a a a a", "é 😀 ü x", "#*$ %&| <>\n#*$ %&| <>\n", "x\n\nx\n x\nx", "w " * 5000]
    for _ in range(60):
        texts.append("".join(rng.choice("abc") + rng.choice([" ", "  ", "\n", " \t"]) for _ in range(rng.randint(1, 60))))
    return texts


def test_measures_equal_those_of_a_plain_loop(spark):
    texts = odd_texts()
    rows = quality_rules.ledger(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {r.doc_id: tuple(r[c] for c in quality_rules.MEASURES[:5]) for r in rows} == {i: measured(t) for i, t in enumerate(texts)}
    for r in rows:
        assert bool(r.failures & quality_rules.policy_mask(quality_rules.BASE)) == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_ablation_counts_documents_that_one_rule_alone_rejects(spark):
    ledger = quality_rules.ledger(spark.createDataFrame(list(enumerate(odd_texts())), SCHEMA))
    rows, mask = ledger.collect(), quality_rules.policy_mask("v2")
    for found in quality_rules.ablation(ledger, "v2").collect():
        bit = quality_rules.policy_mask((found.rule,))
        assert found.n_failed == sum(bool(r.failures & bit) for r in rows)
        assert found.n_only == sum(r.failures & mask == bit for r in rows)


def test_good_rows_keep_all_their_columns(spark):
    good = "The river runs past the old mill and under a bridge built of stone."
    docs = spark.createDataFrame([(1, good, 5), (2, "too short", 6), (3, None, 7), (1, good, 5)], "doc_id bigint, text string, n_words int")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(1, good, 5)] * 2
    assert quality_rules.keep_good(docs.limit(0)).count() == 0
