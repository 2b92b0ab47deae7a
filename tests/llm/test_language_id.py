"""Language identification: accuracy on documents that nothing was learned from."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelake.llm import language_id


@pytest.fixture(scope="module")
def predicted(spark, data_dir):
    return language_id.language_id(spark, f"{data_dir}/sf0.01").toPandas()


def test_held_out_accuracy(spark, data_dir, predicted):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang").toPandas()
    rows = predicted.merge(docs, on="doc_id")
    assert len(rows) == len(docs) == len(predicted)
    rows = rows[rows.held_out & rows.lang.notna() & (rows.lang_pred != "und")]
    assert len(rows) > 100
    assert (rows.lang == rows.lang_pred).mean() > 0.97
    assert predicted.score.between(0, 1).all()


def test_text_without_letters_has_no_language(spark):
    docs = [(1, "le chat et la souris", "fr"), (2, "the cat and the mouse", "en"), (3, None, "en"), (4, "12 34 !", None), (5, "", None), (6, "the mouse", None)]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, lang string")
    rows = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(docs, language_id.train(docs)).collect()}
    assert rows[3] == rows[4] == rows[5] == ("und", 0.0)
    assert (rows[1][0], rows[6][0]) == ("fr", "en")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language_id.predict(docs, language_id.train(unlabelled)).collect()} == {"und"}
    assert language_id.predict(docs.limit(0), language_id.train(docs.limit(0))).count() == 0


def test_a_text_cut_in_pieces_scores_as_a_whole_one(monkeypatch):
    texts = pa.array(["le chat et la souris " * 20, "the cat and the mouse " * 20, None, "cat souris " * 9])

    def counts():
        found = {}
        for rows, starts, sizes in language_id.ngram_buckets(texts):
            for row, a, b in zip(rows, starts, [*starts[1:], len(sizes[0])]):
                for buckets in sizes:
                    for x in buckets[a:b][buckets[a:b] < language_id.BUCKETS].tolist():
                        found[row, x] = found.get((row, x), 0) + 1
        return found

    want = counts()
    monkeypatch.setattr(language_id, "PIECE", 17)
    assert counts() == want


def plain_buckets(text):
    """The bucket of each pair and triple of neighbouring characters, with a line break at either end."""
    text, found = f"\n{text or ''}\n".lower(), []
    for n in (2, 3):
        for at in range(len(text) - n + 1):
            key = 0
            for c in text[at : at + n]:
                key = (key ^ ord(c)) * 0x9E3779B1 % 2**32
            found.append(key >> 16)
    return found


@pytest.mark.parametrize("languages", [400, 2, 1])
def test_equals_a_plain_naive_bayes_for_any_number_of_languages_in_a_pass(spark, languages):
    docs = [(1, "le chat et la souris", "fr"), (2, "The cat and the mouse", "en"), (3, "die Katze und die Maus", "de"), (4, "кошка и мышь", "ru")]
    docs += [(5, "le mouse", None), (6, "Maus и cat", None), (7, "q", None), (2, "The cat and the mouse", "en"), (8, "ça alors !", "fr"), (9, "xx", "aa"), (10, "xx", "ab")]
    counts = defaultdict(Counter)
    for _, text, lang in docs:
        if lang:
            counts[lang].update(plain_buckets(text))
    want = {}
    for doc, text, _ in docs:
        logs = {}
        for lang, seen in sorted(counts.items()):
            total = sum(seen.values()) + 0.5 * 65536
            logs[lang] = sum(math.log((seen[b] + 0.5) / total) for b in plain_buckets(text))
        best = max(logs, key=logs.get)
        want[doc] = (best, pytest.approx(1 / sum(math.exp(v - logs[best]) for v in logs.values())))
    table = spark.createDataFrame(docs, "doc_id bigint, text string, lang string")
    rows = language_id.predict(table, language_id.train(table, languages)).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.lang_pred, r.score) for r in rows} == want
