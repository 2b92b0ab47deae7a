"""Vector codes against plain rounds of exact assignment and averaging."""

import hashlib
import math
import random

import pytest

from pricelake.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def plain_codes(rows, parts, k, rounds):
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = -(-max((len(r[1]) for r in rows), default=1) // parts)
    cells = [[max(-(2**26), min(2**26, math.floor(256 * x))) for x in r[1]] + [0] * (parts * width - len(r[1])) for r in rows]
    split = [[tuple(c[p * width : (p + 1) * width]) for p in range(parts)] for c in cells]
    books = [[v[p] for v in split[:k]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in split:
                groups.setdefault(nearest(p, v[p])[1], []).append(v[p])
            books[p] = [tuple(sum(c) // len(groups[i]) for c in zip(*groups[i])) if i in groups else e for i, e in enumerate(books[p])]
    found = [[nearest(p, v[p]) for p in range(parts)] for v in split]
    return [(r[0], r[2], bytes(i for _, i in f), sum(d for d, _ in f)) for r, f in zip(rows, found)], books


@pytest.mark.parametrize("spread,count", [(0.3, 900), (0.01, 500), (4000.0, 300), (0.3, 20)])
def test_codes_equal_plain_rounds(spark, spread, count):
    rng = random.Random(count)
    centres = [[rng.gauss(0, spread) for _ in range(8)] for _ in range(30)]
    rows = []
    for i in range(count):
        # Few decimals make ties common.
        vector = [round(c + rng.gauss(0, spread / 5), 2) for c in rng.choice(centres)]
        rows.append((i * 7 % 1000, vector, rng.choice([None, 1, 2]), "x"))
    rows = [(i, [float(x) for x in v], label, c) for i, v, label, c in rows]
    rows += rows[:5] + [(2000, None, 1, ""), (2001, [0.5, None] * 4, 1, ""), (2002, [float("nan")] * 8, 1, ""), (2003, [float("inf")] * 8, 1, "")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
    exact = [tuple(r) for r in df.collect()]  # components as single-precision numbers
    codes, books = vector_codes.fit_and_encode(df, parts=4, entries=24, rounds=3)
    want, want_books = plain_codes(exact, 4, 24, 3)
    assert [[tuple(e) for e in b] for b in books.tolist()] == want_books
    key = lambda r: (r[0], r[2], r[1] or 0)
    assert sorted((tuple(r) for r in codes.collect()), key=key) == sorted(want, key=key)


def test_odd_lengths_and_missing_ids(spark):
    rows = [(None, [1.0, 2.0, 3.0], None, ""), (1, [], 1, ""), (2, [1e30], 1, ""), (3, [0.25] * 5, 1, "")]
    codes, books = vector_codes.fit_and_encode(spark.createDataFrame(rows, SCHEMA), parts=2, entries=3, rounds=1)
    want, want_books = plain_codes(rows, 2, 3, 1)
    assert [[tuple(e) for e in b] for b in books.tolist()] == want_books
    assert sorted(map(tuple, codes.collect()), key=str) == sorted(want, key=str)


def test_table_of_codes(spark, workdir):
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(64)], rng.choice([None, 1, 2]), "x") for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/embeddings.parquet")
    stored = [tuple(r) for r in spark.read.parquet(f"{workdir}/embeddings.parquet").collect()]
    want, books = plain_codes(stored, 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    errors = {}
    for _, label, _, error in want:
        errors[label] = errors.get(label, 0) + error
    got = vector_codes.vector_codes(spark, workdir)
    assert {tuple(r) for r in got.collect()} == {(i, c.hex(), e, errors[label], digest) for i, label, c, e in want}


def test_empty_table(spark, workdir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{workdir}/embeddings.parquet")
    assert vector_codes.vector_codes(spark, workdir).count() == 0
