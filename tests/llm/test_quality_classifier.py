"""The quality classifier: its model against a plain Kneser-Ney computation, and its verdicts on labelled documents."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pytest

from pricelake.llm import quality_classifier


def plain_model(grams, asked, order):
    """Probability of each asked n-gram's last character, interpolated modified Kneser-Ney, from a list of n-grams."""
    levels = {order: Counter(grams)}
    for size in range(order - 1, 0, -1):
        levels[size] = Counter(gram[1:] for gram in levels[size + 1])
    characters = {gram[-1] for gram in [*grams, *asked]}
    rules = {}
    for size in range(1, order + 1):
        counts = levels[size]
        n = [sum(v == k for v in counts.values()) for k in range(5)]
        share = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        cuts = [min(k, max(0.1, k - (k + 1) * share * n[k + 1] / n[k])) if n[k] else 0.5 * k for k in (1, 2, 3)]
        total, spare = Counter(), defaultdict(float)
        for gram, c in counts.items():
            total[gram[:-1]] += c
            spare[gram[:-1]] += cuts[min(c, 3) - 1]
        rules[size] = counts, cuts, total, spare

    def probability(gram):
        if not gram:
            return 1 / len(characters)
        counts, cuts, total, spare = rules[len(gram)]
        below, context, c = probability(gram[1:]), gram[:-1], counts.get(gram, 0)
        if not total[context]:
            return below
        return ((c - cuts[min(c, 3) - 1] if c else 0) + spare[context] * below) / total[context]

    return {gram: probability(gram) for gram in asked}


def test_probabilities_equal_a_plain_computation_and_sum_to_one(spark):
    rng, order = random.Random(0), 3
    text = "".join(rng.choices("aбc ", [8, 4, 2, 1], k=60))
    grams = [text[i : i + order] for i in range(len(text) - order + 1)]
    asked = ["".join(g) for g in product("aбc 中", repeat=order)]
    counts = spark.createDataFrame(list(Counter(grams).items()), "gram string, n bigint")
    got = quality_classifier.kneser_ney(counts, spark.createDataFrame([(g,) for g in asked], "gram string"), order).collect()
    got = {r.gram: r.p for r in got}
    assert got == pytest.approx(plain_model(grams, asked, order))
    for context in product("aбc 中", repeat=order - 1):
        assert sum(got["".join(context) + c] for c in "aбc 中") == pytest.approx(1)


def grams_of(text):
    text = "   " + re.sub(r"[\0\t-\r]", " ", text)
    return [text[i : i + 4] for i in range(len(text) - 3)]


def test_perplexity_equals_a_plain_computation(spark):
    learned = ["The river runs past\tthe old mill.", "Река течёт мимо старой мельницы.", "The mill is old."]
    docs = [(1, learned[0]), (2, None), (3, ""), (4, "Река"), (5, "Ркеа"), (6, "x"), (7, "old mill\0" * 3000), (1, learned[0]), (8, "中国")]
    texts = spark.createDataFrame([(t,) for t in learned], "text string")
    asked = {gram for _, text in docs for gram in grams_of(text or "")}
    model = plain_model([gram for text in learned for gram in grams_of(text)], asked, 4)
    want = {doc: pytest.approx(math.exp(-sum(math.log(model[g]) for g in grams_of(text)) / len(text))) if text else None for doc, text in docs}
    table = spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1)
    counts = quality_classifier.count_ngrams(texts)
    rows = quality_classifier.perplexity(table, counts).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r.perplexity for r in rows} == want


def test_texts_are_cut_in_blocks_in_order(monkeypatch):
    monkeypatch.setattr(quality_classifier, "BLOCK_BYTES", 5)
    texts = pa.array(["abc", None, "é", "", "0123456789", "a", "b"])
    assert [texts[block].to_pylist() for block in quality_classifier.cut_in_blocks(texts)] == [["abc", None, "é", ""], ["0123456789"], ["a", "b"]]
    assert list(quality_classifier.cut_in_blocks(texts[:0])) == []


def test_junk_letters_of_any_script_score_worse_than_text(spark):
    sentence = "Тихая река течёт мимо старой мельницы и большого сада. "
    letters = list(sentence * 4)
    random.Random(3).shuffle(letters)
    docs = [(1, sentence * 3, "ru"), (2, "Тихая река течёт мимо большого сада.", "ru"), (3, "".join(letters), "ru")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, lang string")
    rows = {r.doc_id: r for r in quality_classifier.classify(docs, spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")).collect()}
    assert rows[3].perplexity > 3 * rows[2].perplexity
    assert (rows[1].kept, rows[2].kept, rows[3].kept) == (True, True, False)


def test_keeps_documents_labelled_as_good(spark, data_dir):
    rows = quality_classifier.quality_classifier(spark, f"{data_dir}/sf0.01").toPandas()
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").toPandas()
    rows = rows.merge(labels, on="doc_id")
    good, bad = rows[rows.quality == 1].kept.mean(), rows[rows.quality == 0].kept.mean()
    assert good > 0.97
    assert bad < good - 0.2


def test_keeps_few_documents_labelled_as_bad(spark, data_dir):
    rows = quality_classifier.quality_classifier(spark, f"{data_dir}/sf0.1").toPandas()
    rows = rows.merge(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").toPandas(), on="doc_id")
    assert rows[rows.quality == 0].kept.mean() < 0.15
    assert rows[rows.quality == 1].kept.mean() > 0.99


def test_odd_documents(spark):
    text = "The river runs past the old mill. "
    docs = [(1, text * 3, "en"), (2, None, "en"), (3, "", None), (4, "%%##@@ 99$$ ZZQQ", "en"), (5, text, None), (1, text * 3, "en")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (5, 1), (5, 0), (9, 1)], "doc_id bigint, quality int")
    rows = sorted((r.doc_id, r.kept) for r in quality_classifier.classify(docs, labels).collect())
    assert rows == [(1, True), (1, True), (2, False), (3, False), (4, False), (5, True)]
    assert {r.kept for r in quality_classifier.classify(docs, labels.limit(0)).collect()} == {False}
    assert quality_classifier.classify(docs.limit(0), labels).count() == 0
