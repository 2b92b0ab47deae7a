"""Language-model scoring with a log-bilinear neural model.

The model predicts each word from the one before.  A word belongs to a class:
the most frequent words have one each, all others share classes by their last two
letters, and the end of a text has its own.  The probability of a word is that of
its class, given the class before, times the word's smoothed share of its class.

The class part is log-bilinear: the vector of the class before, passed through
a matrix, is multiplied with the vectors of all classes.  It is trained in numpy by
noise-contrastive estimation, on the numbers of neighbouring classes in the whole
training text; the expectation over the noise is exact, not sampled.  One
product of matrices then gives the normalised log probabilities of all classes
after each class.

Word counts cover the whole training text.  Blocks of documents send theirs to
shards by hash, and get back the totals of the words they have.

A null text is scored as an empty one: it has only its end.  Repeated rows are
scored, and learned from, each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tables import read_table, stored
from pricelake.llm.word_blocks import hash_order, list_of, packed, shard_bounds, shard_count, unpack
from pricelake.llm.words import split_words

FREQUENT = 383  # words with a class of their own
ENDINGS = 128
CLASSES = FREQUENT + ENDINGS + 1
END = CLASSES - 1
SMOOTHING = 0.1
DIMENSIONS = 48
NOISE = 10  # noise words for each word
STEPS = 400
RATE = 0.05
GROUP_WORDS = 1 << 18


def is_held_out(doc: int) -> bool:
    """A tenth of the documents, chosen by their id, from which nothing is learned."""
    return zlib.crc32(str(doc).encode()) % 10 == 0


def _training_words(docs: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """For each word of a block, whether the model may learn from it."""
    return np.repeat([not is_held_out(doc) for doc in docs.to_pylist()], lengths)


def _endings(words: pa.Array) -> np.ndarray:
    """The ending class of each word, from its last two bytes."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8).astype(np.int64)
    last, previous = data[ends[1:] - 1], data[np.maximum(ends[1:] - 2, ends[:-1])]
    return (last * 31 + previous * 7) % ENDINGS


def _deal(shards: int):
    """How often each block's words occur in training text, split over the shards by hash."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, block in enumerate(batch["block"].to_pylist()):
                words = batch["words"].slice(k, 1).flatten()
                learned = _training_words(batch["docs"].slice(k, 1).flatten(), batch["lengths"].slice(k, 1).flatten().to_numpy())
                counts = np.bincount(unpack(batch["codes"][k].as_py())[learned], minlength=len(words))
                hashes, order = hash_order(words)
                sizes = np.diff(shard_bounds(hashes, shards))
                used = np.flatnonzero(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used, pa.int64()),
                        pa.array(np.full(len(used), block), pa.int64()),
                        list_of(hashes.view(np.int64), sizes[used]),
                        list_of(pa.array(counts[order], pa.int32()), sizes[used]),
                        list_of(pa.array(_endings(words)[order], pa.int16()), sizes[used]),
                    ],
                    ["shard", "block", "keys", "counts", "endings"],
                )

    return deal


def _total(rows: pa.Table) -> pa.Table:
    """Totals of a shard's words for each block, and a last row that describes the shard's distinct words."""
    lists = rows["keys"].combine_chunks()
    keys, first, place = np.unique(lists.flatten().to_numpy(), return_index=True, return_inverse=True)
    totals = np.bincount(place, weights=rows["counts"].combine_chunks().flatten().to_numpy(), minlength=len(keys)).astype(np.int64)
    endings = rows["endings"].combine_chunks().flatten().to_numpy()[first]
    sizes = np.diff(lists.offsets.to_numpy())
    top = np.argsort(-totals, kind="stable")[:FREQUENT]
    top = top[totals[top] > 0]
    n = rows.num_rows
    return pa.table(
        {
            "block": pa.array([*rows["block"].to_pylist(), None], pa.int64()),
            "shard": pa.array([*rows["shard"].to_pylist(), rows["shard"][0].as_py()], pa.int64()),
            "totals": list_of(totals[np.append(place, top)], np.append(sizes, len(top))),
            "top": list_of(keys[top], [0] * n + [len(top)]),
            "top_endings": list_of(pa.array(endings[top], pa.int16()), [0] * n + [len(top)]),
            "distinct": list_of(np.bincount(endings[totals > 0], minlength=ENDINGS), [0] * n + [ENDINGS]),
        }
    )


TOTALS = "block bigint, shard bigint, totals array<bigint>, top array<bigint>, top_endings array<smallint>, distinct array<bigint>"


def _classes(words: pa.Array, frequent: np.ndarray) -> np.ndarray:
    """The class of each word; ``frequent`` holds the sorted hashes of the frequent words."""
    hashes, order = hash_order(words)
    found = FREQUENT + _endings(words)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        same = frequent[place] == hashes
        found[order[same]] = place[same]
    return found


def _class_sequences(row: dict, frequent: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """A block's texts in groups of about ``GROUP_WORDS`` words, which bounds the arrays made for each word.

    Yields the texts of the group, the places of their words in the block's list,
    where each text ends among them, and, with the ends of texts as tokens, the
    class of each token and of the one before.
    """
    lengths = row["lengths"].flatten().to_numpy()
    class_of = _classes(row["words"].flatten(), frequent).astype(np.int32)
    codes, ends, low = unpack(row["codes"][0].as_py()), np.cumsum(lengths), 0
    while low < len(lengths):
        start = ends[low] - lengths[low]
        high = max(low + 1, int(np.searchsorted(ends, start + GROUP_WORDS, "right")))
        mine, end_at = codes[start : ends[high - 1]], ends[low:high] - start
        classes = np.insert(class_of[mine], end_at, END)
        yield slice(low, high), mine, end_at, classes, np.concatenate([[END], classes[:-1]])  # a text begins after an end
        low = high


def _count_pairs(frequent: np.ndarray):
    """How often each class follows each other one in this task's training text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch[name].slice(k, 1) for name in batch.schema.names}
                docs, lengths = row["docs"].flatten(), row["lengths"].flatten().to_numpy() + 1
                for texts, _, _, classes, before in _class_sequences(row, frequent):
                    learned = _training_words(docs[texts], lengths[texts])
                    pairs += np.bincount((before * CLASSES + classes)[learned], minlength=len(pairs))
        used = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(pairs[used], pa.int64())], ["pair", "n"])

    return count


def fit_classes(pairs: np.ndarray, seed: int = 0) -> np.ndarray:
    """Log probability of each class (column) after each class (row), by a log-bilinear model.

    ``pairs`` counts the classes (columns) that follow each class (rows).  The
    gradient of the noise-contrastive objective is taken over all pairs at once.
    """
    total = pairs.sum()
    if not total:
        return np.full(pairs.shape, -np.log(len(pairs)))
    noise = (pairs.sum(axis=0) + SMOOTHING) / (total + SMOOTHING * len(pairs))
    share = pairs / total
    noise_share = NOISE * share.sum(axis=1, keepdims=True) * noise
    random = np.random.default_rng(seed)
    n = len(pairs)
    weights = [random.normal(0, 0.1, (n, DIMENSIONS)), np.eye(DIMENSIONS), random.normal(0, 0.1, (n, DIMENSIONS)), np.log(noise)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        context, matrix, target, bias = weights
        moved = context @ matrix
        score = moved @ target.T + bias
        chance = 1 / (1 + np.exp(np.clip(np.log(NOISE * noise) - score, -50, 50)))  # that a word is text, not noise
        slope = share * (1 - chance) - noise_share * chance
        back = slope @ target
        gradients = [back @ matrix.T, context.T @ back, slope.T @ moved, slope.sum(axis=0)]
        rate = RATE * (1 - step / (STEPS + 1))
        for w, g, m, s in zip(weights, gradients, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-12)
    context, matrix, target, bias = weights
    score = context @ matrix @ target.T + bias
    score -= score.max(axis=1, keepdims=True)
    return score - np.log(np.exp(score).sum(axis=1, keepdims=True))


def _score(frequent: np.ndarray, table: np.ndarray, mass: np.ndarray, ends: int, n_tokens: int, n_distinct: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch[name].slice(k, 1) for name in batch.schema.names}
                words, docs = row["words"].flatten(), row["docs"].flatten()
                counts = np.zeros(len(words), np.int64)
                counts[hash_order(words)[1]] = row["totals"].flatten().to_numpy()
                for texts, mine, end_at, classes, before in _class_sequences(row, frequent):
                    here = np.insert(counts[mine], end_at, ends)
                    last = end_at + np.arange(len(end_at))
                    starts = np.concatenate([[0], last[:-1] + 1])
                    seen = np.log10(here + SMOOTHING)
                    base = seen - np.log10(n_tokens + SMOOTHING * (n_distinct + 1))
                    own = np.where((classes < FREQUENT) | (classes == END), 0.0, seen - mass[classes])
                    yield pa.RecordBatch.from_arrays(
                        [
                            docs[texts],
                            pa.array([is_held_out(doc) for doc in docs[texts].to_pylist()]),
                            pa.array(last + 1 - starts, pa.int64()),
                            pa.array(np.add.reduceat(here > 0, starts, dtype=np.int64)),
                            pa.array(np.full(len(starts), n_tokens), pa.int64()),
                            pa.array(np.add.reduceat(base, starts)),
                            pa.array(np.add.reduceat(table[before, classes] + own, starts)),
                        ],
                        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                    )

    return score


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model learned from those that are not held out.

    ``base_score`` is the log10 probability by smoothed word counts alone,
    ``score`` that of the neural model.
    """
    blocks = packed(docs, split_words, "words")
    dealt = blocks.mapInArrow(_deal(shard_count(blocks)), "shard bigint, block bigint, keys array<bigint>, counts array<int>, endings array<smallint>")
    totals = stored(dealt.groupBy("shard").applyInArrow(_total, TOTALS), "word-totals")

    shards = totals.where("block IS NULL")
    top = shards.select(F.explode(F.arrays_zip("top", "totals", "top_endings")).alias("w")).select("w.*")
    top = top.orderBy(F.desc("totals"), "top").limit(FREQUENT).toArrow()
    frequent = np.sort(top["top"].to_numpy().view(np.uint64))
    distinct = shards.select(F.posexplode("distinct")).groupBy("pos").agg(F.sum("col").alias("n")).toArrow()
    per_ending = np.zeros(ENDINGS, np.int64)
    per_ending[distinct["pos"].to_numpy()] = distinct["n"].to_numpy()

    counted = blocks.mapInArrow(_count_pairs(frequent), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    pairs = pairs.reshape(CLASSES, CLASSES)
    per_class, n_tokens = pairs.sum(axis=0), int(pairs.sum())
    ends = int(per_class[END])
    n_distinct = int(per_ending.sum()) + (ends > 0)
    shared = per_ending - np.bincount(top["top_endings"].to_numpy().astype(np.int64), minlength=ENDINGS)
    mass = np.zeros(CLASSES)
    mass[FREQUENT:END] = np.log10(per_class[FREQUENT:END] + SMOOTHING * (shared + 1))
    table = fit_classes(pairs) / np.log(10)

    parts = totals.where("block IS NOT NULL").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "totals"))).alias("parts"))
    parts = parts.select("block", F.flatten("parts.totals").alias("totals"))
    joined = blocks.join(parts, "block", "left").withColumn("totals", F.coalesce("totals", F.array().cast("array<bigint>")))
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return joined.mapInArrow(_score(frequent, table, mass, ends, n_tokens, n_distinct), schema)


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document, learned from nine tenths of them."""
    return score_documents(read_table(spark, folder, "documents"))
