"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every pair and triple of neighbouring characters of the lower-cased text falls
into one of 65,536 buckets.  Training counts buckets per language over all
labelled texts; the table of log probabilities has one row per language, so it
is small and broadcast.  A text's score for a language is the sum over its
n-grams.  Beyond ``LANGUAGES`` languages there are several such tables, each used
in a pass of its own that carries the best language so far along.

A text that is null or has no letter is ``und`` with score 0.  Rows without a
language label teach nothing.  Equal scores go to the language first in order.
Repeated rows are judged, and learned from, each; long texts are scored in pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tables import read_table, stored

BUCKETS = 1 << 16
SIZES = (2, 3)
PIECE = 1 << 20  # characters scored at once
SMOOTHING = 0.5
LANGUAGES = 400  # scored in one pass: 200 MB of log probabilities
UNKNOWN = "und"


def _pieces(texts: pa.Array) -> Iterator[tuple[int, str, bool]]:
    """Row number, text, and whether it goes on; the pieces of a long text share the characters of one n-gram less one."""
    step = PIECE - max(SIZES) + 1
    for row, text in enumerate(texts.to_pylist()):
        text = f"\n{text or ''}\n".lower()
        for start in range(0, max(1, len(text) - max(SIZES) + 1), step):
            yield row, text[start : start + PIECE], start + PIECE < len(text)


def ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Rows, first positions, and the bucket of the n-gram of each size at each position.

    N-grams that would reach into the next piece are in bucket ``BUCKETS``.
    """
    rows, parts, open_ends, size = [], [], [], 0

    def bundle():
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len(p) for p in parts])
        ends = np.cumsum(lengths)
        found = []
        for n in SIZES:
            key = np.zeros(len(codes), np.uint32)
            for k in range(n):
                key[: len(codes) - k] = (key[: len(codes) - k] ^ codes[k:]) * np.uint32(0x9E3779B1)
            buckets = (key >> np.uint32(16)).astype(np.int32)
            for k in range(1, n):
                buckets[ends - k] = BUCKETS
            for k in range(n, max(SIZES)):  # n-grams that begin in the shared characters count in the next piece
                buckets[ends[np.array(open_ends)] - k] = BUCKETS
            found.append(buckets)
        return np.array(rows), ends - lengths, found

    for row, part, goes_on in _pieces(texts):
        if parts and size + len(part) > 2 * PIECE:
            yield bundle()
            rows, parts, open_ends, size = [], [], [], 0
        rows.append(row)
        parts.append(part)
        open_ends.append(goes_on)
        size += len(part)
    if parts:
        yield bundle()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each language and bucket that this task has seen."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for rows, starts, sizes in ngram_buckets(batch["text"]):
            lengths = np.diff(np.append(starts, len(sizes[0])))
            names, of_row = np.unique(langs[rows].astype(str), return_inverse=True)
            of_char = np.repeat(of_row, lengths)
            for k, name in enumerate(names.tolist()):
                mine = of_char == k
                for buckets in sizes:
                    counts = np.bincount(buckets[mine], minlength=BUCKETS + 1)
                    totals[name] = totals.get(name, 0) + counts
    for name, counts in totals.items():
        used = np.flatnonzero(counts[:BUCKETS])
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used)), pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], ["lang", "bucket", "n"]
        )


def train(labelled: DataFrame, languages: int = LANGUAGES) -> Iterator[tuple[list[str], np.ndarray]]:
    """Languages in order, and their log probability of each bucket, from all rows with ``text`` and ``lang``.

    Yields up to ``languages`` of them at a time.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = labelled.mapInArrow(_count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = stored(counts, "language-counts")
    every = sorted(row.lang for row in counts.select("lang").distinct().collect())
    for first in range(0, len(every), languages):
        names = every[first : first + languages]
        table = counts.where(F.col("lang").isin(names)).toArrow()  # at most one row for each language and bucket
        matrix = np.full((len(names), BUCKETS + 1), SMOOTHING)
        place = {name: k for k, name in enumerate(names)}
        rows = np.array([place[x] for x in table["lang"].to_pylist()], np.int64)
        matrix[rows, table["bucket"].to_numpy()] += table["n"].to_numpy()
        matrix = np.log(matrix / matrix[:, :BUCKETS].sum(axis=1, keepdims=True))
        matrix[:, BUCKETS] = 0
        yield names, matrix


def _compare(names: list[str], model: Broadcast, keep: list[str]):
    """Score each text for the languages ``names``, and keep the best of them and of those before.

    ``spread`` is the log of the sum of all languages' likelihoods, relative to the best one's.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros((len(names), batch.num_rows))
            for rows, starts, sizes in ngram_buckets(batch["text"]):
                for k, weights in enumerate(model.value):
                    for buckets in sizes:
                        np.add.at(total[k], rows, np.add.reduceat(weights[buckets], starts))
            here, top = total.argmax(axis=0), total.max(axis=0)
            spread = np.log(np.exp(total - top).sum(axis=0))
            before, before_spread = batch["best"].to_numpy(), batch["spread"].to_numpy()
            best = np.maximum(top, before)
            spread = np.logaddexp(spread + top - best, before_spread + before - best)
            leaders = [names[k] if new else old for k, new, old in zip(here, top > before, batch["lang_pred"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(leaders, pa.string()), pa.array(best), pa.array(spread)], [*keep, "lang_pred", "best", "spread"])

    return compare


def predict(docs: DataFrame, models: Iterable[tuple[list[str], np.ndarray]], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score``, the probability of that language."""
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    nothing = F.lit(float("-inf"))
    rows = docs.select(*keep, "text", has_letter, F.lit(UNKNOWN).alias("lang_pred"), nothing.alias("best"), F.lit(0.0).alias("spread"))
    models = iter(models)
    following = next(models, None)
    known = F.col("has_letter") & F.lit(following is not None)
    while following:
        (names, matrix), following = following, next(models, None)
        columns = [*keep, "has_letter", *(["text"] if following else [])]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*columns).schema)
        model = docs.sparkSession.sparkContext.broadcast(matrix)
        rows = rows.mapInArrow(_compare(names, model, columns), f"{schema}, lang_pred string, best double, spread double")
        if following:
            rows = stored(rows, "language-scores")
    return rows.select(*keep, F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), F.when(known, F.exp(-F.col("spread"))).otherwise(0.0).alias("score"))


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, chosen by their id, from which nothing is learned."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    return predict(docs, train(docs.where("NOT held_out")), keep=("doc_id", "held_out"))
