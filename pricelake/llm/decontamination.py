"""Benchmark decontamination: find test items in documents, allowing for small edits.

An item is in a document if some stretch of the text is within its error budget
of 5 % of its characters, as edit distance.  Case and runs of white space do not
count.  An item split into one piece more than it may have errors has at least
one piece without error.  So documents are searched for exact pieces, all at
once, and only around a hit the distance is computed, by Myers' bit-parallel
algorithm.

Items of fewer than 20 characters have no error budget, and count only where they
don't begin or end inside a word.  An item without text, or null, is nowhere, and
a null text has no items.  Equal items are reported each, and so are repeated
documents.  Long texts are searched whole; time grows with their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tables import read_table, small_side, stored

ERROR_PERCENT = 5
REMOVAL_BYTES = 20  # an item with less text may stand in a document by chance, so it doesn't cost the document
BLOCK_CHARS = 2_000_000  # benchmark text searched for in one pass over the documents
# Thai to Lao, Burmese, Khmer, kana and Chinese characters: their words are not set apart by blanks
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def normalize(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def split_pieces(item: str, n: int) -> Iterator[tuple[int, str]]:
    """``n`` pieces of nearly equal length, with their offsets."""
    bounds = [len(item) * k // n for k in range(n + 1)]
    return ((a, item[a:b]) for a, b in zip(bounds, bounds[1:]))


def cuts_word(text: str, at: int) -> bool:
    """Whether position ``at`` lies inside a word of ``text``."""
    around = text[max(0, at - 1) : at + 1]
    return 0 < at < len(text) and around[0].isalnum() and around[1].isalnum() and not UNSPACED.search(around)


def best_match(item: str, text: str) -> tuple[int, int]:
    """The smallest edit distance between ``item`` and any part of ``text``, and where the first such part ends.

    Myers' algorithm: bit i of the masks tells how the distance changes from
    one character of the item to the next, so a character of the text takes a
    few operations on whole masks.
    """
    full = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        equal = where.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right = down | (full & ~(diagonal | up))
        left = up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | (full & ~((equal | down) | right)), right & (equal | down)
        if distance < best[0]:
            best = (distance, end)
    return best


def _search(items: list[tuple[int, str]], percent: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, pieces = ahocorasick.Automaton(), {}
        for which, (_, item) in enumerate(items):
            for offset, piece in split_pieces(item, len(item) * percent // 100 + 1):
                pieces.setdefault(piece, []).append((which, offset))
        for piece, places in pieces.items():
            finder.add_word(piece, (len(piece), places))
        finder.make_automaton()
        for batch in batches:
            docs, found = batch["doc_id"].to_pylist(), []
            for doc, text in zip(docs, map(normalize, batch["text"].to_pylist())):
                tried, matched = set(), set()
                for last, (length, places) in finder.iter(text) if pieces else ():
                    for which, offset in places:
                        start = last + 1 - length - offset
                        if which in matched or (which, start) in tried:
                            continue
                        tried.add((which, start))
                        number, item = items[which]
                        budget = len(item) * percent // 100
                        if not budget and (cuts_word(text, start) or cuts_word(text, start + len(item))):
                            continue
                        low = max(0, start - budget)
                        distance, end = best_match(item, text[low : start + len(item) + budget])
                        if distance <= budget:
                            matched.add(which)
                            found.append((doc, number, distance, low + end))
            columns = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "distance", "end_at"])

    return search


def _blocks(rows: Iterable, max_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for number, text in rows:
        item = normalize(text)
        if not item:
            continue
        if block and size + len(item) > max_chars:
            yield block
            block, size = [], 0
        block.append((number, item))
        size += len(item)
    yield block


def find_items(docs: DataFrame, benchmark: DataFrame, percent: int = ERROR_PERCENT, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``item_id``, ``distance`` and ``end_at`` of every item found in a document.

    ``end_at`` is where the match ends in the normalized text.  A benchmark of
    any size is read in blocks; each is one pass over the documents.  The hits of
    a block are stored before the next one is read, so only one is held at a time.
    """
    docs, found = docs.select("doc_id", "text"), []
    for block in _blocks(benchmark.select("item_id", "text").toLocalIterator(), block_chars):
        if found:
            found[-1] = stored(found[-1], "benchmark-hits")
        found.append(docs.mapInArrow(_search(block, percent), "doc_id bigint, item_id bigint, distance bigint, end_at bigint"))
    return reduce(DataFrame.unionByName, found)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, min_bytes: int = REMOVAL_BYTES) -> DataFrame:
    """``docs`` without those in which a benchmark item of at least ``min_bytes`` of text was found."""
    telling = benchmark.where(F.octet_length(F.trim(F.regexp_replace("text", r"\s+", " "))) >= min_bytes)
    bad = stored(find_items(docs, telling).select("doc_id").distinct(), "contaminated")
    return docs.join(small_side(bad), "doc_id", "left_anti")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item in every document."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
