"""The best documents for each of many queries, by the words that they share.

Queries about one subject share terms.  Terms that occur in the same queries
form a set, and the sets of all queries form a tree: a query is a path from
the root, and queries that begin with the same sets share that part of it.  A
document's score for a node is its parent's score plus that of the node's own
set, so a set that many queries share is scored once for all of them.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with
A-Z lower-cased.  A term weighs more the fewer documents hold it, and counts
less for each repeat and in long documents.  Weights and scores are whole
numbers, so results do not depend on the order of the work.

Documents are read in packed blocks: first the counts of the terms that occur in queries are
stored, then they are scored with the counts of the whole corpus.
Queries are taken in blocks too, one pass for each, so that what a task holds does not grow with their number.

- Null texts, and texts without a term, are in no result and do not count as documents.
- Rows with the same item id are one query with the terms of all of them.
- Repeated documents are ranked each; equal scores rank by ascending ``doc_id``.
- A text may have any length.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.tables import read_table, stored, summed
from pricelake.llm.word_blocks import list_of
from pricelake.llm.words import split_words

TOP = 10
QUERY_TERMS = 100_000  # terms of the queries in one block, about
CELLS = 4_000_000  # scores held at once

# ASCII other than letters and digits separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

COUNTS = "docs array<bigint>, lengths array<bigint>, places array<int>, terms array<int>, counts array<int>, held array<bigint>, totals array<bigint>"


def split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of ``texts`` in order, dictionary-encoded, and the number of terms of each text."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.string())])
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(TERM_BYTES))
    return split_words(pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, plain], offset=texts.offset), lower=False)


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id`` and ``term``, each pair once."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, lengths = split_terms(batch["text"])
            items = batch["item_id"].take(pa.array(np.repeat(np.arange(batch.num_rows), lengths)))
            yield pa.RecordBatch.from_arrays([items, terms.cast(pa.string())], ["item_id", "term"])

    rows = queries.select(F.col("item_id").cast("bigint"), "text")
    return rows.mapInArrow(split, "item_id bigint, term string").distinct()


class SharedSets:
    """The tree of term sets that a block of queries shares.

    ``vocabulary`` lists the terms and ``set_of`` the set of each of them.
    ``levels`` holds the nodes by depth, as arrays of node, parent and set;
    node 0 is the root.  ``ends`` is the last node of each query in ``items``.
    """

    def __init__(self, pairs: list[tuple[int | None, str]]):
        holders = defaultdict(list)
        for item, term in sorted(pairs, key=lambda p: (p[0] is not None, p[0] or 0, p[1])):
            holders[term].append(item)
        alike = defaultdict(list)
        for term, items in holders.items():
            alike[tuple(items)].append(term)
        self.vocabulary = sorted(holders)
        place = {term: k for k, term in enumerate(self.vocabulary)}
        self.set_of = np.zeros(len(place), np.int64)
        sets_of = defaultdict(list)
        # Sets that most queries share come first, near the root.
        for number, (items, terms) in enumerate(sorted(alike.items(), key=lambda s: (-len(s[0]), s[1]))):
            self.set_of[[place[term] for term in terms]] = number
            for item in items:
                sets_of[item].append(number)
        self.sets = len(alike)
        self.items = list(sets_of)
        nodes, levels, self.ends = {}, defaultdict(list), []
        for sets in sets_of.values():
            node = 0
            for depth, number in enumerate(sets):
                step = (node, number)
                if step not in nodes:
                    nodes[step] = len(nodes) + 1
                    levels[depth].append((nodes[step], *step))
                node = nodes[step]
            self.ends.append(node)
        self.nodes = len(nodes) + 1
        self.levels = [np.array(level).T for _, level in sorted(levels.items())]

    def scores(self, sets: np.ndarray) -> np.ndarray:
        """Each query's scores, from the scores of each set (a row) in some documents (the columns)."""
        nodes = np.zeros((self.nodes, sets.shape[1]), np.int64)
        for node, parent, number in self.levels:
            nodes[node] = nodes[parent] + sets[number]
        return nodes[self.ends]


def term_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Blocks of documents with their counts of the terms in ``vocabulary``.

    ``held`` is the number of the block's documents with each term, ``totals`` the
    number of its documents with any term, and of all their terms.
    """
    size = len(vocabulary)
    wanted = pa.array(vocabulary, pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, lengths = split_terms(batch["text"])
            known = pc.index_in(terms.dictionary, wanted).fill_null(-1).to_numpy()[terms.indices.to_numpy()]
            places = np.repeat(np.arange(batch.num_rows), lengths)[known >= 0]
            cells, counts = np.unique(places * size + known[known >= 0], return_counts=True)
            places, terms = np.divmod(cells, size)
            held = np.bincount(terms, minlength=size)
            columns = [batch["doc_id"], lengths, places.astype(np.int32), terms.astype(np.int32), counts.astype(np.int32), held]
            columns.append(np.array([(lengths > 0).sum(), lengths.sum()]))
            yield pa.RecordBatch.from_arrays([list_of(column, [len(column)]) for column in columns], COUNTS.replace(",", "").split()[::2])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, COUNTS)


def best_of(scores: np.ndarray, docs: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and document places of each query's ``top`` positive scores, ties to the smaller ``docs``."""
    if scores.shape[1] > top:
        least = np.partition(scores, scores.shape[1] - top, axis=1)[:, -top]
        query, place = np.nonzero(scores >= np.maximum(least, 1)[:, None])
    else:
        query, place = np.nonzero(scores > 0)
    order = np.lexsort((docs[place], -scores[query, place], query))
    query, place = query[order], place[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < top], place[rank < top]


def block_results(blocks: DataFrame, shared: SharedSets, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """The best documents of each block for each query."""
    step = max(1, CELLS // (shared.nodes + shared.sets))
    items = pa.array(shared.items, pa.int64())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(batch.num_rows):
                docs, lengths, places, terms, counts = (batch[c][block].values for c in ("docs", "lengths", "places", "terms", "counts"))
                # Documents without an id come last.
                ids = docs.fill_null(2**63 - 1).to_numpy()
                length = np.array([10 + 90 * n * n_docs // n_terms for n in lengths.to_pylist()] if n_terms else [], np.int64)
                places, terms, counts = places.to_numpy(), terms.to_numpy(), counts.to_numpy().astype(np.int64)
                gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[places]))
                for low in range(0, len(ids), step):
                    part = slice(*np.searchsorted(places, [low, low + step]))
                    sets = np.zeros((shared.sets, min(step, len(ids) - low)), np.int64)
                    np.add.at(sets, (shared.set_of[terms[part]], places[part] - low), gains[part])
                    scores = shared.scores(sets)
                    query, place = best_of(scores, ids[low : low + step], top)
                    columns = [items.take(pa.array(query)), docs.take(pa.array(place + low)), pa.array(scores[query, place])]
                    yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return blocks.select("docs", "lengths", "places", "terms", "counts").mapInArrow(score, "item_id bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each query's ``top`` documents with a score.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    """
    pairs = stored(query_terms(queries), "query-terms")
    passes = pairs.count() // QUERY_TERMS + 1
    found = None
    for number in range(passes):
        chosen = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        shared = SharedSets([tuple(row) for row in chosen.collect()])
        blocks = stored(term_counts(docs, shared.vocabulary), "term-counts")
        totals = summed(blocks, "totals")
        n_docs, n_terms = map(int, totals if len(totals) else (0, 0))
        held = summed(blocks, "held")
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in held], np.int64)
        results = block_results(blocks, shared, weights, n_docs, n_terms, top)
        found = results if found is None else found.union(results)
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
