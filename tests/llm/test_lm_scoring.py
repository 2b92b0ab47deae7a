"""Language-model scoring: base scores against plain counts, and a better fit on held-out documents."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricelake.llm import lm_scoring
from pricelake.llm.word_blocks import list_of, pack
from pricelake.llm.words import split_words


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def check_base(docs, rows):
    learned = Counter(t for doc, text in docs if zlib.crc32(str(doc).encode()) % 10 for t in tokens(text))
    total = sum(learned.values())
    want = {}
    for doc, text in docs:
        counts = [learned[t] for t in tokens(text)]
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (len(learned) + 1))) for c in counts)
        want[doc] = (len(counts), sum(c > 0 for c in counts), total, pytest.approx(base))
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows} == want


def test_base_scores_and_held_out_fit(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    rows = lm_scoring.score_documents(docs).collect()
    check_base([tuple(r) for r in docs.collect()], rows)
    unseen = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) for r in rows)
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)


def test_groups_of_texts_do_not_change_the_classes(monkeypatch):
    texts = pa.array(["a b c a", None, "b b b b b b b", "", "c"])
    words, lengths = split_words(texts)
    row = {"lengths": list_of(lengths, [5]), "words": list_of(words.dictionary, [3]), "codes": pa.array([pack(words.indices.to_numpy())])}

    def pairs():
        groups = list(lm_scoring._class_sequences(row, np.empty(0, np.uint64)))
        return [np.concatenate([g[k] for g in groups]).tolist() for k in (1, 3, 4)]

    whole = pairs()
    assert len(whole[1]) == 12 + 5
    monkeypatch.setattr(lm_scoring, "GROUP_WORDS", 2)
    assert pairs() == whole


def test_class_probabilities_sum_to_one_and_beat_the_noise():
    rng = np.random.default_rng(0)
    pairs = rng.poisson(np.outer(rng.random(30), rng.random(30)) * 40) * (rng.random((30, 30)) < 0.3)
    table = lm_scoring.fit_classes(pairs.astype(float))
    assert np.exp(table).sum(axis=1) == pytest.approx(1)
    alone = np.log((pairs.sum(axis=0) + 0.1) / (pairs.sum() + 3))
    assert (pairs * table).sum() > (pairs * alone).sum()


def test_odd_documents(spark):
    docs = [(1, "a b A"), (2, None), (3, ""), (4, " \n"), (5, "é É b"), (6, "x" * 9000), (27, "a zzz")]
    check_base(docs, lm_scoring.score_documents(spark.createDataFrame(docs, "doc_id bigint, text string")).collect())
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert lm_scoring.score_documents(empty).count() == 0
    unseen = [(doc, "a b") for doc in range(200) if lm_scoring.is_held_out(doc)][:1]
    row = lm_scoring.score_documents(spark.createDataFrame(unseen, "doc_id bigint, text string")).first()
    assert (row.n_known, row.train_tokens, row.n_tokens) == (0, 0, 3)
