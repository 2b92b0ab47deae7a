"""Documents packed in blocks: the distinct words of many texts, and the texts as numbers of words.

A word that occurs in every document would dominate a shuffle of single words.
In a block each distinct word appears once, so what travels between tasks is
one entry for each block and distinct word, however often the word occurs.

``words`` holds the distinct words, the most frequent first; ``codes`` the
places of all words of the texts in ``words``, in order, compressed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.words import hash_words
from pricelake.session import scratch_folder

SHARD_WORDS = 500_000  # entries of one shard


def pack(codes: np.ndarray) -> bytes:
    """Codes under 2**32 as compressed bytes: all first bytes, then all second ones, and so on."""
    planes = np.ascontiguousarray(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def list_of(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """One list for each length, taken from ``values`` in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values))


def packed(docs: DataFrame, split: Callable[[pa.Array], tuple[pa.DictionaryArray, np.ndarray]], name: str) -> DataFrame:
    """Store ``doc_id`` and ``text`` as blocks, bucketed by ``block``.

    A later join on ``block`` then shuffles only its other side.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(batches):
            words, lengths = split(batch["text"])
            places = words.indices.to_numpy()
            order = np.argsort(-np.bincount(places, minlength=len(words.dictionary)), kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            distinct = words.dictionary.cast(pa.binary()).take(pa.array(order))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([TaskContext.get().partitionId() << 32 | k], pa.int64()),
                    list_of(batch["doc_id"], [batch.num_rows]),
                    list_of(pa.array(lengths, pa.int64()), [batch.num_rows]),
                    list_of(distinct, [len(distinct)]),
                    pa.array([pack(rank[places])], pa.binary()),
                ],
                ["block", "docs", "lengths", "words", "codes"],
            )

    spark = docs.sparkSession
    blocks = docs.select("doc_id", "text").mapInArrow(
        pack_batches, "block bigint, docs array<bigint>, lengths array<bigint>, words array<binary>, codes binary"
    )
    folder = scratch_folder(spark, name)
    table = folder.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.write.bucketBy(buckets, "block").option("path", folder).option("compression", "zstd").saveAsTable(table)
    result = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the name, which this call made: the files stay
    return result


def hash_order(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of ``words`` in ascending order, and the places they come from."""
    hashes = hash_words(words)
    order = np.argsort(hashes, kind="stable")
    return hashes[order], order


def shard_bounds(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each of ``shards`` equal hash ranges begins in ascending ``hashes``, and the end."""
    lows = [(k << 64) // shards for k in range(shards)]
    return np.append(np.searchsorted(hashes, np.array(lows, np.uint64)), len(hashes))


def shard_count(blocks: DataFrame) -> int:
    return (blocks.agg(F.sum(F.size("words"))).first()[0] or 0) // SHARD_WORDS + 1
