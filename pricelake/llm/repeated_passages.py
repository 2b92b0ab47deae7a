"""Removing long passages that an earlier document already holds.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts in a
document with a smaller id.  Strings never cross documents.

An index of everything seen so far would need a suffix for each byte.  It is
split among tasks: the smallest hash of the short pieces inside a window of
``LENGTH`` bytes depends on those bytes only, so equal windows meet in one
task, and neighbouring windows mostly travel together as one string.  Only
strings with a piece that occurs in two documents travel at all.

In its task, each share keeps a family of sorted arrays of windows (suffixes cut at ``LENGTH``).  Strings
arrive in batches of ascending document id.  A new batch is sorted, scanned
against the existing levels for matches, and what it brings that is new becomes a
level of its own; levels of about equal size are merged, so that there
are only a logarithmic number of them.

- A null text counts as an empty one, and documents shorter than ``LENGTH`` lose nothing.
- Rows with the same id remove nothing from each other; null ids come last.
- A text may have any length; it is hashed in slices.
- A passage that very many documents share travels once for each block of
  documents.  Where a piece has very many surroundings, its windows are dealt to
  further tasks by all of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tables import read_table, small_side, stored, stored_in_buckets
from pricelake.llm.word_blocks import list_of
from pricelake.llm.words import hash_words, mix

LENGTH = 50
PIECE = 24  # bytes of the pieces inside a window
BLOCK_BYTES = 4_000_000  # text of one block
BUCKET_BYTES = 32_000_000  # text of the blocks that one task joins
SHARE_BYTES = 4_000_000  # text for which there is one share of the index
KEY_BYTES = 64_000_000  # text for which there is one share of the keys
LARGE_SHARE = 64_000_000  # bytes of strings beyond which a share is split
BATCH_WINDOWS = 50_000  # windows of a new level
SLICE = 200_000  # windows hashed at a time

BLOCKS = "block bigint, docs array<bigint>, lengths array<bigint>, text binary"
STRINGS = (
    "block bigint, share bigint, numbers array<int>, firsts array<bigint>, skips array<int>, lengths array<int>, "
    "text binary, starts array<int>"
)
FOUND = "block bigint, numbers array<int>, lows array<int>, highs array<int>"


def text_blocks(docs: DataFrame) -> DataFrame:
    """Documents packed in blocks of about ``BLOCK_BYTES``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, count = [], [], 0, 0

        def block() -> pa.RecordBatch:
            columns = [
                pa.array([TaskContext.get().partitionId() << 32 | count], pa.int64()),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(text) for text in texts]], pa.list_(pa.int64())),
                pa.array([b"".join(texts)], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["block", "docs", "lengths", "text"])

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                ids.append(2**63 - 1 if doc is None else doc)
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, texts, size, count = [], [], 0, count + 1
        if ids:
            yield block()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, BLOCKS)


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    words = np.empty(len(data) - 7, np.uint64)
    for shift in range(8):
        part = data[shift : shift + (len(data) - shift) // 8 * 8]
        words[shift::8] = np.ascontiguousarray(part).view(np.uint64)
    return words


def window_keys(data: np.ndarray) -> np.ndarray:
    """The smallest hash of the pieces inside each window."""
    words = words_at(data)
    n = len(data) - PIECE + 1
    least = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    least += words[8 : n + 8] * np.uint64(0xC2B2AE3D27D4EB4F)
    least += words[16 : n + 16] * np.uint64(0x165667B19E3779F9)
    least = mix(least)
    covered, wanted = 1, LENGTH - PIECE + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


def runs_of_windows(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows of one document with the same key: first window, number of windows, and key."""
    ends = np.cumsum(lengths)
    edges = np.zeros(len(data) + 1, np.int8)
    long = lengths >= LENGTH
    edges[(ends - lengths)[long]] = 1
    edges[ends[long] - LENGTH + 1] = -1
    inside = np.cumsum(edges, dtype=np.int8) > 0
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for low in range(0, len(data) - LENGTH + 1, SLICE):
        key = window_keys(data[low : low + SLICE + LENGTH - 1])
        within = inside[low : low + len(key)]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (within[1:] != within[:-1])
        places = np.flatnonzero(new)
        sizes = np.diff(np.append(places, len(key)))
        real = within[places]
        found.append((places[real] + low, sizes[real], mix(key[places[real]])))
    starts, sizes, keys = (np.concatenate(column) for column in zip(*found))
    return starts, sizes, keys


def numbered(keys: np.ndarray, shares: int) -> np.ndarray:
    """Each key's share in the upper half, and its lower half as it is."""
    lower = np.uint64(32)
    return (((keys >> lower) * np.uint64(shares)) & np.uint64(0xFFFFFFFF << 32)) | (keys & np.uint64(0xFFFFFFFF))


def common_keys(blocks: DataFrame, shares: int) -> DataFrame:
    """For each ``block``, the numbered keys that another block holds too."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lengths, text in zip(*(batch[c] for c in ("block", "lengths", "text"))):
                keys = runs_of_windows(np.frombuffer(text.as_buffer(), np.uint8), lengths.values.to_numpy())[2]
                keys = np.unique(numbered(keys, shares))
                owners, firsts = np.unique(keys >> np.uint64(32), return_index=True)
                halves = [part.astype(np.uint32).tobytes() for part in np.split(keys, firsts[1:])] if len(keys) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owners.astype(np.int64)), pa.array([block.as_py()] * len(owners), pa.int64()), pa.array(halves, pa.binary())],
                    ["share", "block", "keys"],
                )

    def match(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(part.as_buffer(), np.uint32) for part in table["keys"]]
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        common = np.zeros(len(keys), bool)
        common[order[1:][same]] = common[order[:-1][same]] = True
        upper = np.uint64(table["share"][0].as_py() << 32)
        kept = [upper | part[flags] for part, flags in zip(parts, np.split(common, np.cumsum([len(part) for part in parts])[:-1]))]
        return pa.table({"block": table["block"], "keys": pa.array([part.tobytes() for part in kept], pa.binary())})

    dealt = blocks.select("block", "lengths", "text").mapInArrow(deal, "share bigint, block bigint, keys binary")
    matched = dealt.groupBy("share").applyInArrow(match, "block bigint, keys binary")
    return matched.where(F.length("keys") > 0).groupBy("block").agg(F.collect_list("keys").alias("keys"))


def pick(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The strings of ``data`` at ``starts``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    flat = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(flat)])


def joined_strings(strings: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The length of each string, and the bytes of each ``counts`` strings in a row, compressed."""
    strings = pa.concat_arrays([strings])
    lengths = pc.binary_length(strings).to_numpy(zero_copy_only=False)
    text = memoryview(strings.buffers()[2] or b"")
    bounds = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
    zstd = zstandard.ZstdCompressor(level=1)
    return lengths.astype(np.int32), pa.array([zstd.compress(text[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())


def single_strings(texts: pa.Array, lengths: np.ndarray) -> pa.Array:
    """The strings that ``joined_strings`` has joined."""
    zstd = zstandard.ZstdDecompressor()
    text = b"".join(zstd.decompress(part.as_buffer()) for part in texts)
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(text)])


def least_of(values: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    least = np.full(size, 2**63 - 1)
    np.minimum.at(least, groups, values)
    return least


def dealt_strings(blocks: DataFrame, common: DataFrame, key_shares: int, shares: int) -> DataFrame:
    """The strings whose windows may occur in two documents, once for each block, by share.

    ``numbers`` tell the strings of a block apart.  ``firsts`` are the smallest ids of
    its documents that hold each.  One more row for each block, without a share, tells
    at which ``starts`` its strings occur.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs, lengths, text, known in zip(*(batch[c] for c in ("block", "docs", "lengths", "text", "keys"))):
                data, lengths, docs = np.frombuffer(text.as_buffer(), np.uint8), lengths.values.to_numpy(), docs.values.to_numpy()
                starts, sizes, keys = runs_of_windows(data, lengths)
                doc = np.searchsorted(np.cumsum(lengths), starts, side="right")
                codes = numbered(keys, key_shares)
                known = np.frombuffer(b"".join(known.as_py() or []), np.uint64)
                # Keys that two documents of this block hold, and those that other blocks hold.
                distinct, group = np.unique(codes, return_inverse=True)
                latest = np.zeros(len(distinct), np.int64)
                latest[group] = doc
                elsewhere = np.zeros(len(distinct), bool)
                elsewhere[np.searchsorted(distinct, known)] = True
                wanted = (elsewhere | (least_of(doc, group, len(distinct)) < latest))[group]
                starts, sizes, keys, doc = starts[wanted], sizes[wanted], keys[wanted], doc[wanted]
                strings = pick(data, starts, sizes + LENGTH - 1).dictionary_encode()
                numbers = strings.indices.to_numpy()
                firsts = least_of(docs[doc], numbers, len(strings.dictionary))
                owner = np.zeros(len(firsts), np.int64)
                owner[numbers] = (numbered(keys, shares) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(owner, kind="stable")
                owners, counts = np.unique(owner, return_counts=True)
                size, joined = joined_strings(strings.dictionary.take(pa.array(order)), counts)
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([block.as_py()] * (len(owners) + 1), pa.int64()),
                        "share": pa.array([*owners.tolist(), None], pa.int64()),
                        "numbers": list_of(np.concatenate([order, numbers]).astype(np.int32), np.append(counts, len(numbers))),
                        "firsts": list_of(np.concatenate([firsts[order], firsts[numbers]]), np.append(counts, len(numbers))),
                        "skips": list_of(np.zeros(len(order), np.int32), np.append(counts, 0)),
                        "lengths": list_of(np.concatenate([size, sizes + LENGTH - 1]).astype(np.int32), np.append(counts, len(sizes))),
                        "text": pa.concat_arrays([joined, pa.nulls(1, pa.binary())]),
                        "starts": list_of(starts.astype(np.int32), np.append(np.zeros(len(owners), np.int64), len(starts))),
                    }
                )

    return blocks.join(common, "block", "left").select("block", "docs", "lengths", "text", "keys").mapInArrow(deal, STRINGS)


def windows_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``strings``, the string of each, and where in its string it begins."""
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset : strings.offset + len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2], np.uint8)
    counts = np.diff(offsets) - LENGTH + 1
    of = np.repeat(np.arange(len(strings)), counts)
    skips = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[offsets[of] + skips]
    return windows.view(f"S{LENGTH}").ravel(), of, skips


class Levels:
    """Sorted arrays of distinct windows, each with the first document that held it."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Take in a batch and return the first document of each of its windows."""
        order = np.argsort(windows)
        windows = windows[order]
        begins = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
        windows, firsts = windows[begins], np.minimum.reduceat(docs[order], begins)
        fresh = np.ones(len(windows), bool)
        for known, earlier in self.levels:
            place = np.minimum(np.searchsorted(known, windows), len(known) - 1)
            hit = known[place] == windows
            firsts[hit] = np.minimum(firsts[hit], earlier[place[hit]])
            fresh &= ~hit
        result = np.empty(len(order), np.int64)
        result[order] = np.repeat(firsts, np.diff(np.append(begins, len(order))))
        if fresh.any():
            self.merge(windows[fresh], firsts[fresh])
        return result

    def merge(self, windows: np.ndarray, firsts: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) < 2 * len(windows):
            known, earlier = self.levels.pop()
            windows, firsts = np.concatenate([known, windows]), np.concatenate([earlier, firsts])
            order = np.argsort(windows, kind="stable")  # takes advantage of the two sorted halves
            windows, firsts = windows[order], firsts[order]
        self.levels.append((windows, firsts))


def covered_parts(covered: np.ndarray, of: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String, begin and end of each maximal part that covered windows make up."""
    places = np.flatnonzero(covered)
    new = np.append(True, (np.diff(places) > 1) | (np.diff(of[places]) > 0))[: len(places)]
    last = np.append(new[1:], True)[: len(places)]
    return of[places[new]], skips[places[new]], skips[places[last]] + LENGTH


def find_earlier(batch_windows: int):
    """Search one share: which parts of its strings does a document with a smaller id hold?"""

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        rows = np.repeat(np.arange(len(table)), [len(numbers) for numbers in table["numbers"]])
        numbers, firsts, skips, lengths = (table[c].combine_chunks().flatten().to_numpy() for c in ("numbers", "firsts", "skips", "lengths"))
        strings = single_strings(table["text"], lengths).dictionary_encode()
        same = strings.indices.to_numpy()
        first = least_of(firsts, same, len(strings.dictionary))
        order = np.argsort(first, kind="stable")
        sizes = pc.binary_length(strings.dictionary).to_numpy()
        batches = np.cumsum(sizes[order] - LENGTH + 1) // batch_windows
        levels, parts = Levels(), []
        for batch in np.split(order, np.flatnonzero(np.diff(batches)) + 1):
            windows, of, places = windows_of(pa.concat_arrays([strings.dictionary.take(pa.array(batch))]))
            docs = first[batch][of]
            string, low, high = covered_parts(levels.add(windows, docs) < docs, of, places)
            parts.append((batch[string], low, high))
        string, low, high = (np.concatenate(column) for column in zip(*parts))
        by_string = np.argsort(string, kind="stable")
        string, low, high = string[by_string], low[by_string], high[by_string]
        # A string whose first document is not the first of all is covered as a whole.
        later = firsts > first[same]
        begin, end = np.searchsorted(string, same), np.searchsorted(string, same, side="right")
        count = np.where(later, 0, end - begin)
        row = np.repeat(np.arange(len(same)), count)
        part = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + begin[row]
        row, low, high = np.append(row, np.flatnonzero(later)), np.append(low[part], np.zeros(later.sum(), np.int64)), np.append(high[part], sizes[same[later]])
        by_row = np.argsort(row, kind="stable")
        row, low, high = row[by_row], low[by_row], high[by_row]
        counts = np.bincount(rows[row], minlength=len(table))
        columns = [list_of(column.astype(np.int32), counts) for column in (numbers[row], low + skips[row], high + skips[row])]
        return pa.table([table["block"], *columns], ["block", "numbers", "lows", "highs"])

    return search


def split_share(pieces: int):
    """Deal the windows of strings one by one, by all of their bytes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (block, share, numbers, firsts, lengths) in enumerate(zip(*(batch[c] for c in ("block", "share", "numbers", "firsts", "lengths")))):
                windows, of, skips = windows_of(single_strings(batch["text"][k : k + 1], lengths.values.to_numpy()))
                offsets = np.arange(len(windows) + 1, dtype=np.int32) * LENGTH
                windows = pa.Array.from_buffers(pa.binary(), len(windows), [None, pa.py_buffer(offsets), pa.py_buffer(windows)])
                piece = (hash_words(windows) % np.uint64(pieces)).astype(np.int64)
                order = pa.array(np.argsort(piece, kind="stable"))
                owners, counts = np.unique(piece, return_counts=True)
                of = pa.array(of).take(order)
                size, joined = joined_strings(windows.take(order), counts)
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([block.as_py()] * len(owners), pa.int64()),
                        "share": pa.array([share.as_py()] * len(owners), pa.int64()),
                        "piece": pa.array(owners),
                        "numbers": list_of(numbers.values.take(of), counts),
                        "firsts": list_of(firsts.values.take(of), counts),
                        "skips": list_of(pa.array(skips.astype(np.int32)).take(order), counts),
                        "lengths": list_of(size, counts),
                        "text": joined,
                    }
                )

    return split


def repeated_parts(strings: DataFrame, large_share: int, batch_windows: int) -> DataFrame:
    """For each block, the parts of its strings that a document with a smaller id holds."""
    columns = ["block", "share", "piece", "numbers", "firsts", "skips", "lengths", "text"]
    shares = strings.where("share IS NOT NULL")
    size = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, length: total + length)
    sizes = stored(shares.groupBy("share").agg(F.sum(size).alias("size")).where(F.col("size") > large_share), "large-shares")
    largest = sizes.agg(F.max("size")).first()[0]
    whole = shares.withColumn("piece", F.lit(0).cast("bigint"))
    if largest:
        # Each string has at most one window for each of its bytes.
        pieces = int(largest) * LENGTH // large_share + 1
        schema = "block bigint, share bigint, piece bigint, numbers array<int>, firsts array<bigint>, skips array<int>, lengths array<int>, text binary"
        split = shares.join(small_side(sizes), "share", "left_semi").mapInArrow(split_share(pieces), schema)
        whole = whole.join(small_side(sizes), "share", "left_anti").select(columns).union(split)
    return whole.select(columns).groupBy("share", "piece").applyInArrow(find_earlier(batch_windows), FOUND)


def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each block without the parts found in earlier ones."""
    names = ["docs", "lengths", "text", "numbers", "firsts", "starts", "sizes", "found"]
    for batch in batches:
        for docs, lengths, text, numbers, firsts, starts, sizes, found in zip(*(batch[c] for c in names)):
            data, lengths, ids = np.frombuffer(text.as_buffer(), np.uint8), lengths.values.to_numpy(), docs.values.to_numpy()
            numbers, firsts, starts, sizes = (column.values.to_numpy() for column in (numbers, firsts, starts, sizes))
            ends = np.cumsum(lengths)
            later = ids[np.searchsorted(ends, starts, side="right")] > firsts
            begins, stops = [starts[later]], [starts[later] + sizes[later]]
            if found.is_valid and len(found):
                parts = [found.values.field(k).flatten().to_numpy() for k in range(3)]
                number, low, high = (part[np.argsort(parts[0], kind="stable")] for part in parts)
                numbers, starts = numbers[~later], starts[~later]
                first = np.searchsorted(number, numbers)
                count = np.searchsorted(number, numbers, side="right") - first
                part = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
                begins.append(np.repeat(starts, count) + low[part])
                stops.append(np.repeat(starts, count) + high[part])
            marks = np.bincount(np.concatenate(begins), minlength=len(data) + 1) - np.bincount(np.concatenate(stops), minlength=len(data) + 1)
            gone = np.cumsum(marks)[:-1] > 0
            # A removed part ends with its document.
            edge = np.zeros(len(data) + 1, bool)
            edge[ends - lengths] = edge[-1] = True
            first = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])))
            last = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False)))
            doc = np.searchsorted(ends, first, side="right")
            begin = (ends - lengths)[doc]
            spans = pa.StructArray.from_arrays([pa.array(first - begin), pa.array(last + 1 - begin)], ["begin", "end"])
            left = np.append(0, np.cumsum(~gone))
            offsets = np.append(0, left[ends]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gone])])
            columns = [pa.array(ids, mask=ids == 2**63 - 1), pa.array(lengths), list_of(spans, np.bincount(doc, minlength=len(ids))), kept]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])


def cut_repeats(docs: DataFrame, large_share: int = LARGE_SHARE, batch_windows: int = BATCH_WINDOWS) -> DataFrame:
    """Each document's bytes without the strings that earlier documents hold.

    ``docs`` has ``doc_id`` and ``text``.  The result has ``doc_id``, ``n_bytes`` of the
    whole text, the ``removed`` parts (``begin`` and ``end``, in bytes) and the ``kept``
    bytes, which may begin or end inside a character.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = stored_in_buckets(text_blocks(docs), "block", size // BUCKET_BYTES + 1, "text-blocks")
    key_shares = size // KEY_BYTES + 1
    strings = stored(dealt_strings(blocks, common_keys(blocks, key_shares), key_shares, size // SHARE_BYTES + 1), "strings")
    parts = repeated_parts(strings, large_share, batch_windows)
    found = parts.where(F.size("numbers") > 0).groupBy("block").agg(F.collect_list(F.struct("numbers", "lows", "highs")).alias("found"))
    places = strings.where("share IS NULL").select("block", "numbers", "firsts", "starts", F.col("lengths").alias("sizes"))
    joined = blocks.join(places, "block").join(found, "block", "left")
    columns = joined.select("docs", "lengths", "text", "numbers", "firsts", "starts", "sizes", "found")
    return columns.mapInArrow(cut_blocks, "doc_id bigint, n_bytes bigint, removed array<struct<begin:bigint,end:bigint>>, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier ones hold, and a digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["begin"])
    return cut_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
