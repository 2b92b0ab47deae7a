"""Quality classifier: perplexity under a model of trusted text.

An interpolated modified Kneser-Ney model of order 4 is trained on texts that
people labelled as good.  Its units are characters of any script, so spelling,
capitals and symbols all count; white space of any kind is a blank.

N-gram counts are a table, sharded by n-gram.  Documents are packed in blocks, and
the distinct n-grams of each block are joined with the model.  So what travels is
one entry for each block and n-gram, however often the n-gram occurs.

A document is kept if its perplexity is at most that of nearly all trusted
documents of its language.  Languages without trusted documents
use the threshold over all languages.  A null or empty text has no perplexity
and isn't kept.  Repeated rows are judged each; a document with several labels
is trusted if one of them is good and none is bad.  A text longer than a block has
one of its own, and is judged whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tables import read_table, small_side, stored, stored_in_buckets
from pricelake.llm.word_blocks import list_of

ORDER = 4
MIN_CUT = 0.1  # taken off each count at least: copied texts make high counts common, and new endings need some room
QUANTILE = 0.995
BLOCK_BYTES = 1 << 22  # text of one block


def cut_in_blocks(texts: pa.Array) -> Iterator[slice]:
    """Runs of neighbouring texts with at most ``BLOCK_BYTES`` together, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    low = 0
    while low < len(ends):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        yield slice(low, high)
        low = high


def ngrams(texts: list[str | None]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct n-grams of ``texts``, the place among them of the one that ends at each character, and the length of each text.

    Before a text there are blanks.  The same texts always give the same order.
    """
    padding = " " * (ORDER - 1)
    lengths = np.array([len(text or "") for text in texts], np.int64)
    joined = "".join(padding + (text or "") for text in texts) + padding
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    codes[(codes == 0) | (codes >= 0x09) & (codes <= 0x0D)] = 0x20
    pairs = pa.array(codes[:-1] << 32 | codes[1:]).dictionary_encode()
    pair_at = pairs.indices.to_numpy().astype(np.int64)
    starts = np.cumsum(lengths + len(padding)) - lengths - len(padding)
    real = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    grams = pa.array(pair_at[real] << 32 | pair_at[real + 2]).dictionary_encode()
    distinct, pair = grams.dictionary.to_numpy(), pairs.dictionary.to_numpy()
    halves = np.stack([pair[distinct >> 32], pair[distinct & 0xFFFFFFFF]], axis=1)
    letters = np.stack([halves >> 32, halves & 0xFFFFFFFF], axis=2).astype("<u4")
    text = letters.tobytes().decode("utf-32-le")
    return pa.array([text[k : k + ORDER] for k in range(0, len(text), ORDER)], pa.string()), grams.indices.to_numpy(), lengths


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in cut_in_blocks(batch["text"]):
            grams, places, _ = ngrams(batch["text"][block].to_pylist())
            yield pa.RecordBatch.from_arrays([grams, pa.array(np.bincount(places, minlength=len(grams)), pa.int64())], ["gram", "n"])


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``gram`` and ``n``: how often each n-gram occurs in all ``text``."""
    return texts.select("text").mapInArrow(_count, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame, asked: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram`` and ``p``: the probability of an n-gram's last character after the others, for each distinct ``gram`` of ``asked``.

    ``counts`` has ``gram`` and ``n``.  Below the highest order, a count is the
    number of different characters seen before the n-gram.  Characters that only
    ``asked`` holds get their share too.
    """
    levels, wanted = {order: stored(counts, "ngram-counts")}, {order: asked}
    for size in range(order - 1, 0, -1):
        ending = F.substring("gram", 2, size).alias("gram")
        levels[size] = stored(levels[size + 1].groupBy(ending).agg(F.count("*").alias("n")), "ngram-counts")
        wanted[size] = stored(wanted[size + 1].select(ending).distinct(), "asked-ngrams")
    characters = levels[1].select("gram").union(wanted[1]).distinct().count()
    shorter = asked.sparkSession.createDataFrame([("", 1 / max(characters, 1))], "ending string, lower double")
    for size in range(1, order + 1):
        level = levels[size]
        n1, n2, n3, n4 = level.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
        share = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        cuts = [min(k, max(MIN_CUT, k - (k + 1) * share * b / a)) if a else 0.5 * k for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        context = F.substring("gram", 1, size - 1).alias("context")
        level = level.select("gram", context, "n", cut.alias("cut"))
        contexts = level.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("spare"))
        grams = wanted[size].select("gram", context, F.substring("gram", 2, size - 1).alias("ending"))
        grams = grams.join(contexts, "context", "left").join(level.select("gram", "n", "cut"), "gram", "left").join(shorter, "ending")
        known = (F.coalesce(F.col("n") - F.col("cut"), F.lit(0.0)) + F.col("spare") * F.col("lower")) / F.col("total")
        result = stored(grams.select("gram", F.coalesce(known, "lower").alias("p")), "ngram-probabilities")
        shorter = result.select(F.col("gram").alias("ending"), F.col("p").alias("lower"))
    return result


def _pack(keep: tuple[str, ...]):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for block in cut_in_blocks(batch["text"]):
                texts = batch["text"][block]
                grams = ngrams(texts.to_pylist())[0]
                columns = [list_of(batch[c][block], [len(texts)]) for c in (*keep, "text")]
                name = pa.array([TaskContext.get().partitionId() << 32 | number], pa.int64())
                yield pa.RecordBatch.from_arrays([name, *columns, list_of(grams, [len(grams)])], ["block", *keep, "text", "grams"])
                number += 1

    return pack


def _score(keep: tuple[str, ...]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows = {c: batch[c].slice(k, 1).flatten() for c in (*keep, "text", "places", "logs")}
                _, places, lengths = ngrams(rows["text"].to_pylist())
                logs = np.empty(len(rows["logs"]))
                logs[rows["places"].to_numpy()] = rows["logs"].to_numpy()
                total, filled = np.zeros(len(lengths)), np.flatnonzero(lengths)
                if len(filled):
                    total[filled] = np.add.reduceat(logs[places], (np.cumsum(lengths) - lengths)[filled])
                values = pa.array(np.exp(-total / np.maximum(lengths, 1)), mask=lengths == 0)
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in keep), values], [*keep, "perplexity"])

    return score


def perplexity(docs: DataFrame, counts: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, and ``perplexity`` for each character of the text, by a model with the n-gram ``counts``."""
    types = {f.name: f.dataType.simpleString() for f in docs.select(*keep).schema}
    lists = ", ".join(f"`{c}` array<{t}>" for c, t in types.items())
    blocks = docs.select(*keep, "text").mapInArrow(_pack(keep), f"block bigint, {lists}, text array<string>, grams array<string>")
    blocks = stored_in_buckets(blocks, "block", 1, "text-blocks")
    places = blocks.select("block", F.posexplode("grams").alias("pos", "gram"))
    model = kneser_ney(counts, stored(places.select("gram").distinct(), "asked-ngrams"))
    # Two plain lists, filled in the same order, take half the space of one list of pairs.
    logs = places.join(model, "gram").groupBy("block").agg(F.collect_list("pos").alias("places"), F.collect_list(F.log("p").cast("float")).alias("logs"))
    joined = blocks.select("block", *keep, "text").join(logs, "block", "left")
    columns = ", ".join(f"`{c}` {t}" for c, t in types.items())
    return joined.mapInArrow(_score(keep), f"{columns}, perplexity double")


def classify(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id``, ``perplexity``, the ``threshold`` of the document's language, and ``kept``."""
    trusted = stored(labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id"), "trusted")
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    counts = count_ngrams(docs.join(small_side(trusted), "doc_id", "left_semi"))
    scored = stored(perplexity(docs, counts, ("doc_id", "lang")), "perplexities")
    good = scored.join(small_side(trusted), "doc_id", "left_semi")
    # The model knows the texts that it learned from better than others, the more so the fewer they are.
    room = 1 + 1 / F.sqrt(F.greatest(F.count("perplexity"), F.lit(1)))
    limit = (F.percentile_approx("perplexity", quantile, 10_000) * room).alias("threshold")
    overall = good.agg(limit).first()[0]
    limits = small_side(stored(good.groupBy("lang").agg(limit), "thresholds"))
    scored = scored.join(limits, "lang", "left").withColumn("threshold", F.coalesce("threshold", F.lit(overall).cast("double")))
    return scored.select("doc_id", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("kept"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict of every document, by a model of those labelled as good."""
    return classify(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
