"""The corpus pipeline from documents to token ids, on made-up texts."""

import hashlib
import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_removed string, component_id string, failures string, n_words string"
QUESTION = "Which river flows past the old mill before it reaches the northern harbour?"


def prose(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8))) for _ in range(90)]
    return "\n".join(" ".join(words[i : i + 30]) for i in (0, 30, 60))


def tables(spark, folder, texts):
    rows = [(doc, text, "en", f"site{doc}", None if text is None else len(text), "own a", "own b", None, "own c") for doc, text in texts]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_acts_and_leaves_other_documents_alone(spark, workdir):
    good = {doc: prose(doc) for doc in (1, 2, 3)}
    long = " ".join(prose(seed) for seed in range(100, 400))
    shared = "all rights to this page and its pictures belong to the owners of the network"
    sites = {doc: prose(doc) for doc in range(20, 50)}
    texts = [
        *good.items(),
        (3, good[3]),  # a repeated row
        (4, good[1] + " extra"),  # a near copy
        (5, None),
        (6, ""),
        (7, "too short"),
        (8, f"{prose(8)}\n{QUESTION}\n{prose(9)}"),
        (10, long),
        *((doc, f"{text}\n{shared}") for doc, text in sites.items()),
    ]
    tables(spark, workdir, texts)
    want = good | {10: long} | sites

    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, workdir), "stage")
        assert kept.columns == docs.columns, name
        docs = kept
    rows = docs.collect()
    assert sorted(r.doc_id for r in rows) == sorted(want)
    assert {r.doc_id: r.text.strip() for r in rows} == want
    assert {(r.n_removed, r.component_id, r.failures, r.n_words) for r in rows} == {("own a", "own b", None, "own c")}
    assert all(r.n_chars == len(r.text) for r in rows)

    name, encode = corpus_pipeline.STAGES[-1]
    digests = {r.doc_id: (r.n_tokens == len(r.ids), r.decoded_sha256) for r in encode(spark, docs, workdir).collect()}
    assert digests == {r.doc_id: (True, hashlib.sha256(r.text.encode()).hexdigest()) for r in rows}


def test_empty_table(spark, workdir):
    tables(spark, workdir, [])
    assert corpus_pipeline.run(spark, workdir).count() == 0
