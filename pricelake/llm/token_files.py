"""Token files: documents as token ids in Simple-8b words, in ascending doc_id order.

A token file is a Parquet file with one row for each document:

- ``doc_id``; ``part`` numbers the files in order, ``start`` is the number of ids before the document in its file;
- ``n_tokens``: the number of ids, the end id included;
- ``words``: 64-bit little-endian words.  The low four bits of a word select how
  many ids the other 60 bits hold, from 60 of one bit to one of 60 bits.
  Selector 0 is an escape: the whole next word is one id of more than 60 bits;
- ``offsets``: the first word of each block of 1,024 ids.  Blocks can be decoded
  on their own, so many are decoded at once.  The last word of a block may hold
  fewer ids than its selector says.

A null text is encoded like an empty one: its only id is the end id.  Repeated
rows are stored one after the other.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm.pretokens import cut_pieces
from pricelake.llm.tables import read_table
from pricelake.llm.word_blocks import list_of
from pricelake.session import scratch_folder

BLOCK = 1024
END_ID = 0
# Ids per word for selectors 1 to 14; each id has 60 // count bits.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

FILE_SCHEMA = "doc_id bigint, part int, start bigint, n_tokens bigint, words binary, offsets array<int>"


def _selectors(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For a word that begins at each id: the selector that holds the most ids up to the block's end."""
    best, at = np.zeros(len(ids), np.uint8), np.arange(len(ids))
    for selector in range(len(COUNTS) - 1, 0, -1):
        wide = np.flatnonzero(ids >> np.uint64(BITS[selector]))
        stops = np.append(wide, len(ids))
        stop = np.repeat(stops, np.diff(np.concatenate([[-1], stops])))[: len(ids)]
        best[(stop - at >= COUNTS[selector]) | (stop >= ends)] = selector
    return best


def encode_ids(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all blocks, and the number of words of each block.

    ``lengths`` are the numbers of ids of the blocks, which are all advanced together, a word at a time.
    """
    ids, ends = ids.astype(np.uint64), np.cumsum(lengths)
    selectors = _selectors(ids, np.repeat(ends, lengths))
    steps = np.maximum(COUNTS, 1)[selectors]
    at, live, starts, blocks = ends - lengths, np.flatnonzero(lengths), [], []
    while len(live):
        starts.append(at[live])
        blocks.append(live)
        at[live] += steps[at[live]]
        live = live[at[live] < ends[live]]
    if not starts:
        return np.empty(0, np.uint64), np.zeros(len(lengths), np.int64)
    starts, blocks = np.concatenate(starts), np.concatenate(blocks)
    order = np.argsort(starts, kind="stable")
    starts, blocks = starts[order], blocks[order]
    chosen = selectors[starts]
    places = np.cumsum(1 + (chosen == 0)) - 1 - (chosen == 0)
    words = np.zeros(len(starts) + (chosen == 0).sum(), np.uint64)
    words[places] = chosen
    words[places[chosen == 0] + 1] = ids[starts[chosen == 0]]
    for selector in np.unique(chosen[chosen > 0]).tolist():
        mine = chosen == selector
        first, last = starts[mine], ends[blocks[mine]]
        packed = np.zeros(len(first), np.uint64)
        for k in range(COUNTS[selector]):
            value = ids[np.minimum(first + k, len(ids) - 1)]
            value[first + k >= last] = 0
            packed |= value << np.uint64(4 + k * BITS[selector])
        words[places[mine]] |= packed
    return words, np.bincount(blocks, weights=1 + (chosen == 0), minlength=len(lengths)).astype(np.int64)


def decode_ids(words: np.ndarray, n_words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids of all blocks, given each block's number of words and of ids."""
    selectors = (words & np.uint64(15)).astype(np.int64)
    escaped = np.zeros(len(words) + 1, bool)
    for place in np.flatnonzero(selectors == 0).tolist():
        escaped[place + 1] = not escaped[place]  # the word after an escape is an id, whatever its low bits
    heads = np.flatnonzero(~escaped[:-1])
    chosen, block = selectors[heads], np.repeat(np.arange(len(n_words)), n_words)[heads]
    held = np.maximum(COUNTS, 1)[chosen]
    before = np.cumsum(held) - held
    first_head = np.searchsorted(block, np.arange(len(n_words)))
    starts = np.cumsum(lengths) - lengths
    inside = before - before[np.minimum(first_head, max(0, len(before) - 1))][block] if len(before) else before
    at, last = starts[block] + inside, (starts + lengths)[block]
    ids = np.zeros(int(lengths.sum()), np.uint64)
    for selector in np.unique(chosen).tolist():
        mine = chosen == selector
        if selector == 0:
            ids[at[mine]] = words[heads[mine] + 1]
            continue
        values, places, ends = words[heads[mine]] >> np.uint64(4), at[mine], last[mine]
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for k in range(COUNTS[selector]):
            real = places + k < ends
            ids[places[real] + k] = (values[real] >> np.uint64(k * BITS[selector])) & mask
    return ids


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # in a text, their strings are ordinary text
    return tokenizer


def _byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def encode_pieces(pieces: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each distinct piece, one after another, and their numbers."""
    tokenizer, letters = load_tokenizer(path), _byte_letters()
    merge, ids, lengths = tokenizer.model.tokenize, [], []
    for piece in pieces.to_pylist():
        text = piece.decode("utf-8", "replace")
        if (text[1:] if text[0] == " " else text).isalpha():  # one word: no need to split it again
            found = [token.id for token in merge(piece.decode("latin-1").translate(letters))]
        else:
            found = tokenizer.encode(text, add_special_tokens=False).ids
        ids += found
        lengths.append(len(found))
    return np.array(ids, np.int64), np.array(lengths, np.int64)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges of the given starts and lengths, one after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each followed by the end id, and their numbers."""
    pieces, counts = cut_pieces(texts)
    ids, lengths = encode_pieces(pieces.dictionary, path)
    ids, lengths = np.append(ids, END_ID), np.append(lengths, 1)  # the end is one more piece
    starts = np.cumsum(lengths) - lengths
    ends = np.cumsum(counts)
    places = np.insert(pieces.indices.to_numpy().astype(np.int64), ends, len(lengths) - 1)
    per_text = np.add.reduceat(lengths[places], ends - counts + np.arange(len(counts))) if len(counts) else counts
    return ids[ranges(starts[places], lengths[places])], per_text


def _block_lengths(n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of ids of every block, and the number of blocks of every document."""
    n_blocks = -(-n_tokens // BLOCK)
    lengths = np.full(n_blocks.sum(), BLOCK)
    lengths[np.cumsum(n_blocks)[n_blocks > 0] - 1] = (n_tokens - (n_blocks - 1) * BLOCK)[n_blocks > 0]
    return lengths, n_blocks


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> None:
    """Encode ``text`` by the tokenizer file ``tokenizer`` and write token files to ``folder``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            ids, n_tokens = token_ids(batch["text"], tokenizer)
            lengths, n_blocks = _block_lengths(n_tokens)
            words, n_words = encode_ids(ids, lengths)
            block_starts = np.cumsum(n_words) - n_words
            doc_of_block = np.repeat(np.arange(len(n_tokens)), n_blocks)
            first = np.cumsum(n_blocks) - n_blocks
            doc_words = np.bincount(doc_of_block, weights=n_words, minlength=len(n_tokens)).astype(np.int64)
            data, ends = words.astype("<u8").tobytes(), 8 * np.cumsum(doc_words)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["part"],
                    pa.array(written + np.cumsum(n_tokens) - n_tokens, pa.int64()),
                    pa.array(n_tokens, pa.int64()),
                    pa.array([data[a:b] for a, b in zip((ends - 8 * doc_words).tolist(), ends.tolist())], pa.binary()),
                    list_of(pa.array(block_starts - block_starts[first][doc_of_block], pa.int32()), n_blocks),
                ],
                ["doc_id", "part", "start", "n_tokens", "words", "offsets"],
            )
            written += int(n_tokens.sum())

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, FILE_SCHEMA).write.option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the token files, with ``start`` counted over all files."""
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # one row for each file
    before, offsets = 0, []
    for part, n in totals:
        offsets.append((part, before))
        before += n
    offsets = spark.createDataFrame(offsets, "part int, before bigint")
    return files.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def decode_documents(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents of a batch of token-file rows, and their numbers."""
    n_tokens = batch["n_tokens"].to_numpy()
    words = np.frombuffer(b"".join(batch["words"].to_pylist()), "<u8")
    lengths, n_blocks = _block_lengths(n_tokens)
    sizes = np.array([len(w) // 8 for w in batch["words"].to_pylist()], np.int64)
    starts = batch["offsets"].flatten().to_numpy() + np.repeat(np.cumsum(sizes) - sizes, n_blocks)
    return decode_ids(words, np.diff(np.append(starts, len(words))), lengths), n_tokens


def checksums(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the crc32 of the ids as 32-bit integers, decoded from token files."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n_tokens = decode_documents(batch)
            data, ends = memoryview(ids.astype("<u4").tobytes()), 4 * np.cumsum(n_tokens)
            sums = [zlib.crc32(data[a:b]) for a, b in zip((ends - 4 * n_tokens).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return files.mapInArrow(check, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_output(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document to token files and report what they hold."""
    target = scratch_folder(spark, "token-files")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, folder, "documents"), target, path)
    return checksums(read_token_files(spark, target))
