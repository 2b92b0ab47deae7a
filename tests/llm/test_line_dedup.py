"""Line dedup against exact distinct counts of sites."""

import random
from collections import defaultdict

from pricelake.llm import line_dedup

SCHEMA = "doc_id bigint, source string, text string, cut string, n_removed int"
BLANK = " \t\n\r\x0b\x0c"


def cleaned(rows, min_sites):
    sites = defaultdict(set)
    for _, source, text, *_ in rows:
        for line in (text or "").split("\n"):
            if line.strip(BLANK) and source is not None:
                sites[line.strip(BLANK)].add(source)
    common = {line for line, s in sites.items() if len(s) >= min_sites}
    result = []
    for doc, _, text, *_ in rows:
        lines = text.split("\n") if text is not None else []
        left = [line for line in lines if line.strip(BLANK) not in common]
        result.append((doc, None if text is None else "\n".join(left), len(lines) - len(left)))
    return result


def test_lines_of_many_sites_go_and_all_others_stay(spark):
    rng = random.Random(0)
    rows = [(0, "s0", None, "c", 9), (1, None, "line 0", "c", 9), (2, "s1", "", "c", 9), (3, "s2", "\n \n", None, 9)]
    for doc in range(4, 400):  # line k is on about k sites
        lines = [f"line {k}" for k in range(30) if rng.random() < 0.3 and doc % 40 <= k]
        rows.append((doc, f"s{doc % 40}", "\n".join(rng.choice(["", " ", "\t"]) + line for line in lines), "c", 9))
    rows += rows[-3:]
    got = line_dedup.remove_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=10)
    assert sorted((r.doc_id, r.text or "", r.text is None, r.n_removed) for r in got.collect()) == sorted(
        (doc, text or "", text is None, n) for doc, text, n in cleaned(rows, 10)
    )
    assert "cut" in got.columns


def test_copied_documents_keep_their_own_lines(spark):
    rng = random.Random(1)
    prose = lambda: "\n".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(9))
    copied, edited = prose(), prose()
    rows = [(k, f"s{k}", f"{copied}\nSubscribe to our newsletter", None, 0) for k in range(15)]
    # Each near copy has another last word.
    rows += [(20 + k, f"s{k}", f"{edited} end{k}", None, 0) for k in range(15)]
    rows += [(40 + k, f"s{k}", f"{prose()}\nSubscribe to our newsletter", None, 0) for k in range(12)]
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {doc: text.replace("\nSubscribe to our newsletter", "") for doc, _, text, *_ in rows}


def test_short_lines_that_are_common_by_chance_stay(spark):
    rng = random.Random(2)
    words = ["and", "the", "to", *(f"w{k}" for k in range(60))]
    rows = []
    for doc in range(300):
        lines = [" ".join(rng.choices(words, [40, 40, 40] + [3] * 60, k=rng.choice([1, 9, 12]))).capitalize() + "." for _ in range(8)]
        rows.append((doc, f"s{doc % 30}", "\n".join([*lines, "Imprint"] if doc % 3 else lines), None, 0))
    assert len({source for _, source, text, *_ in rows if "And." in text.split("\n")}) >= 10
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {doc: text.removesuffix("\nImprint") for doc, _, text, *_ in rows}


def test_own_columns_stay_and_untouched_documents_lose_nothing(spark):
    rows = [(k, f"s{k}", f"Follow us on the usual channels\nown text {k} of this page", "c", 77) for k in range(12)] + [(99, "s1", "a\nb\nc", "c", 77)]
    docs = spark.createDataFrame(rows, SCHEMA)
    own = line_dedup.remove_boilerplate(docs, count=None)
    assert own.columns == docs.columns and {r.n_removed for r in own.collect()} == {77}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert {r.doc_id: r.n_removed for r in line_dedup.remove_boilerplate(docs).collect()} == {99: 0} | {k: 1 for k in range(12)}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_empty_table(spark):
    assert line_dedup.remove_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
