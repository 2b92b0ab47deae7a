"""Removal of repeated passages against a dictionary of all strings."""

import hashlib
import random

import numpy as np
import pytest

from pricelake.llm import repeated_passages

SCHEMA = "doc_id bigint, text string, kept string"


def plain_cut(rows, length=50):
    docs = [(2**63 - 1 if doc is None else doc, (text or "").encode()) for doc, text, *_ in rows]
    first = {}
    for doc, text in docs:
        for k in range(len(text) - length + 1):
            window = text[k : k + length]
            first[window] = min(doc, first.get(window, doc))
    result = []
    for doc, text in docs:
        gone = [False] * len(text)
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < doc:
                gone[k : k + length] = [True] * length
        spans = [k for k in range(len(text)) if gone[k] and (k == 0 or not gone[k - 1])]
        kept = bytes(b for b, g in zip(text, gone) if not g)
        result.append((None if doc == 2**63 - 1 else doc, len(text), sum(gone), len(spans), hashlib.sha256(kept).hexdigest()))
    return sorted(result, key=str)


def texts(seed):
    rng = random.Random(seed)
    words = ["über", "日本", "\0", "a"] + [f"w{rng.randrange(10**5)}" for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(rng.choice([8, 12, 30])) for _ in range(12)]
    rows = []
    for doc in range(250):
        parts = [rng.choice(passages) if rng.random() < 0.3 else prose(rng.choice([1, 5, 40])) for _ in range(rng.randrange(6))]
        rows.append((doc * 7 % 250, "".join(parts), "x"))
    whole = rows[17][1]
    rows += [(300 + k, whole, "x") for k in range(20)] + rows[:4]
    rows += [(400, None, "x"), (401, "", "x"), (None, rows[30][1], "x"), (402, "ab" * 3000, "x"), (403, "x" + "ab" * 2000, "x"), (404, "a" * 50, "x"), (405, "a" * 51, "x")]
    # Lengths around that of a window.
    rows += [(500 + n, ("0123456789" * 10)[:n], "x") for n in (48, 49, 50, 51, 52)]
    return rows


@pytest.mark.parametrize("large_share,batch_windows", [(10**9, 50_000), (3000, 300)])
def test_removed_parts_equal_plain_search(spark, workdir, monkeypatch, large_share, batch_windows):
    monkeypatch.setattr(repeated_passages, "SHARE_BYTES", 30_000)
    monkeypatch.setattr(repeated_passages, "KEY_BYTES", 50_000)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 50_000)
    rows = texts(1)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    cut = repeated_passages.cut_repeats(docs, large_share, batch_windows)
    found = []
    for row in cut.collect():
        removed = sum(span.end - span.begin for span in row.removed)
        assert row.n_bytes == removed + len(row.kept)
        found.append((row.doc_id, row.n_bytes, removed, len(row.removed), hashlib.sha256(row.kept).hexdigest()))
    assert sorted(found, key=str) == plain_cut(rows)


def test_table_of_removals(spark, workdir):
    rows = texts(2)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    assert sorted(map(tuple, repeated_passages.repeated_passages(spark, workdir).collect()), key=str) == plain_cut(rows)


def test_levels_stay_few():
    rng = np.random.default_rng(0)
    levels, seen = repeated_passages.Levels(), {}
    for doc in range(60):
        windows = rng.integers(0, 3000, 100).astype("S50")
        first = levels.add(windows, np.full(100, doc))
        for window in windows:
            seen.setdefault(window, doc)
        assert first.tolist() == [seen[window] for window in windows]
    assert len(levels.levels) <= 7


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, "short", ""), (2, "short", "")]])
def test_tables_without_passages(spark, rows):
    cut = repeated_passages.cut_repeats(spark.createDataFrame(rows, SCHEMA))
    assert [len(row.removed) for row in cut.collect()] == [0] * len(rows)
