"""Ranked search against a plain computation of every score."""

import math
import random
import re
from collections import Counter

import pytest

from pricelake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, score int"
ITEMS = "item_id bigint, text string, doc_id int"


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain_search(docs, items, top):
    counted = [(doc, Counter(terms_of(text))) for doc, text, *_ in docs]
    counted = [(doc, counts) for doc, counts in counted if counts]
    n, total = len(counted), sum(sum(counts.values()) for _, counts in counted)
    held = Counter(term for _, counts in counted for term in counts)
    queries = {}
    for item, text, *_ in items:
        queries.setdefault(item, set()).update(terms_of(text))
    result = set()
    for item, terms in queries.items():
        scores = []
        for doc, counts in counted:
            m = 10 + 90 * sum(counts.values()) * n // total
            gains = [math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms if counts[t]]
            scores.append((-sum(gains), doc is None, doc))
        result |= {(item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top]) if score < 0}
    return result


@pytest.mark.parametrize("query_terms", [100_000, 60])
def test_ranks_equal_plain_scores(spark, monkeypatch, query_terms):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", query_terms)
    monkeypatch.setattr(lexical_search, "CELLS", 3000)
    rng = random.Random(query_terms)
    words = [f"w{k}" for k in range(60)] + ["Über", "éCOLE", "日本", "İx", "a b", "42", "x-y", "q_r"]
    text = lambda n: rng.choice([" ", ", ", "\n", "\0"]).join(rng.choices(words, range(len(words), 0, -1), k=n))
    docs = [(doc, text(rng.choice([1, 5, 40, 40, 900])), 7) for doc in range(300)]
    docs += [(doc + 1000, docs[3][1], 7) for doc in range(15)] + docs[:3]
    docs += [(2000, None, 7), (2001, "", 7), (2002, " .,;", 7), (None, docs[8][1], 7), (2003, "w1 " * 50_000, 7)]
    topics = [text(8) for _ in range(5)]
    items = [(item, f"{rng.choice(topics)} {text(rng.choice([0, 3]))}", 1) for item in range(40)]
    items += [items[0], (1, "w59 Über", 1), (None, "w3", 1), (100, None, 1), (101, "?!", 1), (102, "unseen", 1), (103, "w4 " * 1000, 1)]
    found = lexical_search.search(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS))
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_search(docs, items, 10)


def test_shared_terms_are_scored_once():
    items = {k: ["common", "words", f"own{k}"] for k in range(50)}
    shared = lexical_search.SharedSets([(item, term) for item, terms in items.items() for term in terms])
    assert shared.sets == 51 and shared.nodes == 52


@pytest.mark.parametrize("docs,items", [([], [(1, "a", 1)]), ([(1, "a", 1)], []), ([(1, None, 1)], [(1, "a", 1)])])
def test_empty_tables(spark, docs, items):
    assert lexical_search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).count() == 0
