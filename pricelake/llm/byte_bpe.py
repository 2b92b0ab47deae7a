"""Byte-level BPE encoding and decoding with each distinct word encoded once.

Texts are cut into pieces that are encoded independently of each other.  Each
block of documents lists its distinct pieces; those of all blocks are shuffled by
hash, so equal pieces meet and are encoded once.  The ids go back to the blocks,
where each document is put together from its pieces by position.  Decoding looks
ids up in the vocabulary's table of bytes.

A null text is encoded like an empty one: it has no ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.pretokens import PATTERN, cut_pieces
from pricelake.llm.tables import read_table
from pricelake.llm.token_files import ranges
from pricelake.llm.word_blocks import hash_order, list_of, packed, shard_bounds, shard_count, unpack

OUTPUT_DOCS = 500


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})


def _deal(shards: int):
    """The distinct pieces of each block, in order of their hashes, split over the shards."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, block in enumerate(batch["block"].to_pylist()):
                words = batch["words"].slice(k, 1).flatten()
                hashes, order = hash_order(words)
                sizes = np.diff(shard_bounds(hashes, shards))
                used = np.flatnonzero(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int64()), pa.array(np.full(len(used), block), pa.int64()), list_of(words.take(pa.array(order)), sizes[used])],
                    ["shard", "block", "words"],
                )

    return deal


def _encode_shard(path: str):
    """Encode each distinct piece of a shard once, and list the ids for every block that has it."""

    def encode(rows: pa.Table) -> pa.Table:
        lists = rows["words"].combine_chunks()
        pieces = lists.flatten().dictionary_encode()
        encoder = load_encoding(path).encode_ordinary
        found = [encoder(piece.decode("utf-8", "replace")) for piece in pieces.dictionary.to_pylist()]
        lengths = np.array([len(x) for x in found], np.int64)
        ids = np.array([i for x in found for i in x], np.int32)
        places = pieces.indices.to_numpy()
        sizes = np.diff(lists.offsets.to_numpy())
        starts, per_piece = (np.cumsum(lengths) - lengths)[places], lengths[places]
        per_row = np.add.reduceat(per_piece, np.cumsum(sizes) - sizes)
        return pa.table(
            {
                "block": rows["block"],
                "shard": rows["shard"],
                "n_ids": list_of(pa.array(per_piece, pa.int32()), sizes),
                "ids": list_of(ids[ranges(starts, per_piece)], per_row),
            }
        )

    return encode


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each document of a block, by the positions of its pieces."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch[name].slice(k, 1) for name in batch.schema.names}
            docs, counts = row["docs"].flatten(), row["lengths"].flatten().to_numpy()
            places = unpack(row["codes"][0].as_py())
            _, order = hash_order(row["words"].flatten())
            ids, sorted_lengths = row["ids"].flatten().to_numpy(), row["n_ids"].flatten().to_numpy().astype(np.int64)
            lengths, starts = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
            lengths[order], starts[order] = sorted_lengths, np.cumsum(sorted_lengths) - sorted_lengths
            ends = np.cumsum(counts)
            for low in range(0, len(docs), OUTPUT_DOCS):
                high = min(low + OUTPUT_DOCS, len(docs))
                mine = places[ends[low] - counts[low] : ends[high - 1]]
                before = np.concatenate([[0], np.cumsum(lengths[mine])])
                bounds = np.concatenate([[0], np.cumsum(counts[low:high])])
                yield pa.RecordBatch.from_arrays(
                    [docs[low:high], list_of(ids[ranges(starts[mine], lengths[mine])], np.diff(before[bounds]))], ["doc_id", "ids"]
                )


def _encoded_blocks(docs: DataFrame, ranks: str) -> DataFrame:
    """Blocks of documents, each with the ids of its distinct pieces."""
    blocks = packed(docs, cut_pieces, "pieces")
    shards = shard_count(blocks)
    dealt = blocks.select("block", "words").mapInArrow(_deal(shards), "shard bigint, block bigint, words array<binary>")
    encoded = dealt.groupBy("shard").applyInArrow(_encode_shard(ranks), "block bigint, shard bigint, n_ids array<int>, ids array<int>")
    parts = encoded.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "n_ids", "ids"))).alias("parts"))
    parts = parts.select("block", F.flatten("parts.n_ids").alias("n_ids"), F.flatten("parts.ids").alias("ids"))
    none = F.array().cast("array<int>")
    return blocks.join(parts, "block", "left").withColumns({c: F.coalesce(c, none) for c in ("n_ids", "ids")})


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each document, by the rank file ``ranks``."""
    return _encoded_blocks(docs, ranks).mapInArrow(_assemble, "doc_id bigint, ids array<int>")


def _decode(ranks: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {rank: token for token, rank in load_ranks(ranks).items()}
        for batch in batches:
            texts = [b"".join(map(table.__getitem__, ids.values.to_numpy().tolist())) for ids in batch["ids"]]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return decode


DECODED = "doc_id bigint, ids array<int>, decoded binary"


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``ids`` stand for."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(ranks), DECODED)


def encode_and_decode(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of each document; ``ranks`` defaults to the file for many languages in TOKENIZER_DIR."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decode = _decode(path)
    # Both steps in one Python process for each task, so the ids cross to it once.
    return _encoded_blocks(docs, path).mapInArrow(lambda batches: decode(_assemble(batches)), DECODED)


def byte_level_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of the ids and of the bytes."""
    return encode_and_decode(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
