"""The n-gram Jaccard join against a comparison of all pairs."""

import random
import re

import numpy as np

from pricelake.llm import jaccard_join

SCHEMA = "doc_id bigint, text string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(sets):
    """Smallest linked id of each id, by comparing all pairs."""
    low = {i: i for i in sets}

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                low[b] = a
    return {i: root(i) for i in ids}


def edited_copies(seed, n):
    """Made-up texts: groups of copies with a few words changed, and short odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one  two\n", "é É", "é é"]
    while len(texts) < n:
        words = rng.choices(vocabulary, k=rng.randint(3, 150))
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
            words = copy if rng.random() < 0.5 else words
    rng.shuffle(texts)
    return texts


def check(spark, texts):
    rows = jaccard_join.link_documents(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in rows} == components(sets)


def test_equals_comparison_of_all_pairs(spark):
    check(spark, edited_copies(1, 250))


def test_shingles_shared_within_and_between_groups_of_texts(spark, monkeypatch):
    """Made-up texts with one passage in common, split into groups of a few texts each."""
    monkeypatch.setattr(jaccard_join, "GROUP_BYTES", 600)
    monkeypatch.setattr(jaccard_join, "SHARD_SHINGLES", 500)
    check(spark, [f"{'the same six words everywhere here'} {text}" if text else text for text in edited_copies(4, 90)])


def test_clusters_larger_than_a_chunk_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK_SHINGLES", 150)
    check(spark, edited_copies(2, 120))


def test_incremental_answers_equal_direct_ones():
    rng = np.random.default_rng(3)
    for _ in range(30):
        base = rng.choice(10_000, 200, replace=False).astype(np.int64)
        sets = []
        for _ in range(rng.integers(2, 40)):
            gone = rng.integers(0, 40)
            sets.append(np.unique(np.append(base[gone:], rng.integers(10_000, 20_000, rng.integers(0, 30)))))
        names = components({i: set(s.tolist()) for i, s in enumerate(sets)})
        group = jaccard_join.group_sets(sets)
        pairs = {(g, names[i]) for i, g in enumerate(group.tolist())}
        assert len(pairs) == len({g for g, _ in pairs}) == len({n for _, n in pairs})


def test_empty_table_and_repeated_rows(spark):
    assert jaccard_join.link_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c"), (3, None)], SCHEMA)
    assert sorted(r.doc_id for r in jaccard_join.keep_one_of_each(docs).collect()) == [1, 3]
