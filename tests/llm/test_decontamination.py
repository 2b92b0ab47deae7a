"""Benchmark decontamination against the edit distance by dynamic programming."""

import random

from pricelake.llm import decontamination


def distance(item, text):
    """Smallest edit distance between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return min(row)


def edited(rng, text, n):
    text = list(text)
    for _ in range(n):
        at = rng.randrange(len(text))
        text[at : at + 1] = rng.choice([[], ["x"], [text[at], "q"]])
    return "".join(text)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(0)
    for _ in range(200):
        item = "".join(rng.choices("abc", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 60)))
        assert decontamination.best_match(item, text)[0] == distance(item, text)


def test_finds_exactly_the_items_within_the_budget(spark):
    rng = random.Random(1)
    words = ["river", "stone", "lamp", "seven", "quiet", "orchard", "é", "Bridge"]
    items = [" ".join(rng.choices(words, k=rng.randint(5, 12))) for _ in range(12)]
    items = [(i, t) for i, t in enumerate(items)] + [(50, None), (51, ""), (52, "short"), (53, items[0])]
    docs = [(0, None), (1, ""), (2, items[0][1].upper().replace(" ", " \n"))]
    for doc in range(3, 90):
        item = rng.choice(items[:12])[1]
        docs.append((doc, " ".join(rng.choices(words, k=8)) + " " + edited(rng, item, rng.randint(0, 5)) + " " + " ".join(rng.choices(words, k=8))))
    docs.append(docs[-1])
    want = set()
    for doc, text in docs:
        for i, item in items:
            item = decontamination.normalize(item)
            if len(item) >= 20 and distance(item, decontamination.normalize(text)) <= len(item) * 5 // 100:
                want.add((doc, i))
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block_chars in (1_000_000, 100):
        got = decontamination.find_items(docs, benchmark, block_chars=block_chars).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want
    left = decontamination.remove_contaminated(docs, benchmark)
    assert {r.doc_id for r in left.collect()} == set(range(90)) - {doc for doc, _ in want}
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_items(docs.limit(0), benchmark).count() == 0


def test_short_items_are_found_whole_and_cost_a_document_only_if_they_say_enough(spark):
    items = [(1, "Why is it so?"), (2, "yes"), (3, "中国的首都是哪座城市？"), (4, " \n"), (5, "首都")]
    docs = [(1, "He asked: why  is it SO? Yes."), (2, "eyes, yesterday"), (3, "问题中国的首都是哪座城市？答案"), (4, "why is it sos?"), (5, "中国的首都是那座城市？"), (6, "yes")]
    docs = spark.createDataFrame([(*d, "own") for d in docs], "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, benchmark).collect()}
    assert got == {(1, 1), (1, 2), (3, 3), (3, 5), (5, 5), (6, 2)}
    left = decontamination.remove_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {1, 2, 4, 5, 6}


def test_an_item_in_a_very_long_text_is_found(spark):
    item = "the seven quiet lamps of the orchard bridge"
    docs = [(1, "river stone " * 100_000 + item + " lamp" * 1000), (2, "river stone " * 100_000)]
    docs, benchmark = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id, r.distance) for r in decontamination.find_items(docs, benchmark).collect()] == [(1, 7, 0)]
