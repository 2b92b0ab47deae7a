"""N-gram Jaccard join: documents whose word shingles overlap by at least 80 %.

Two documents are linked when the Jaccard similarity of their sets of 5-word
shingles is at least 0.8.  The join is exact and returns connected groups, not
pairs, so a group of a million copies costs a million rows.

1. Equal sets are one class from here on.
2. A shingle that one document alone has cannot be in an intersection.  So a
   document with more than 20 % of such shingles has no link and is done.
   Shingles are counted in shards of their hash range.
3. The others are brought together with those they could be linked with: two
   linked sets share one of their rarest 20 % of shingles.
4. Within such a cluster, an index lists each shingle's sets in order of size.
   A set's overlaps with all others are read from the blocks of the lists that
   hold admissible sizes; the other blocks are skipped.  For a set that is very
   similar to one already answered, the overlaps follow from that answer and the
   lists of the few shingles in which the two differ.  A set whose possible
   partners are all in its group already needs no answer.

Words and sets are compared by hashes of 64 and 128 bits.
A document without words is linked with nothing.  Repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.llm.tables import read_table, small_side, stored
from pricelake.llm.words import hash_words, mix, split_words

WIDTH = 5
PERCENT = 80
SHARD_SHINGLES = 2_000_000  # shingles counted in one group
CHUNK_SHINGLES = 3_000_000  # a larger cluster is solved in pairs of chunks
LIST_BLOCK = 512  # sets in one block of the index lists
GROUP_BYTES = 4_000_000  # of texts split into words at once, or one longer text
PIVOTS = 8  # answered sets kept to derive others from


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words, counts = split_words(texts)
    hashes = mix(hash_words(words.dictionary))[words.indices.to_numpy()]
    windows = np.zeros(max(0, len(hashes) - WIDTH + 1), np.uint64)
    for k in range(WIDTH):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(windows)]
    windows = mix(windows)
    ends = np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        if end - start >= WIDTH:
            found = np.sort(windows[start : end - WIDTH + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif end > start:
            yield np.array([xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())], np.uint64)
        else:
            yield np.empty(0, np.uint64)


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The ids and shingle sets of all documents, in groups of about ``GROUP_BYTES``, which bounds a task's memory."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
        low = 0
        while low < batch.num_rows:
            start = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, start + GROUP_BYTES, "right")))
            yield batch["doc_id"].slice(low, high - low), list(shingle_sets(batch["text"].slice(low, high - low)))
            low = high


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, sets in _grouped(batches):
        ids = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [docs, pa.array(map(len, sets), pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_shingles", "set_id"]
        )


def _lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values, kind))


def _by_shard(shards: int):
    """Deal each document's shingles to shards by hash range, packed by group of texts.

    A shingle that several documents of a group have is counted here and sent once,
    without its documents, as a witness for other groups.  So a shingle of very many
    documents fills its shard with one value for each group.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, sets in _grouped(batches):
            keys = np.concatenate([np.empty(0, np.uint64), *sets])
            if not len(keys):
                continue
            ids, lengths = docs.to_numpy(), np.array([len(s) for s in sets])
            place = np.repeat(np.arange(len(sets)), lengths)
            order = np.argsort(keys, kind="stable")
            same = keys[order][1:] == keys[order][:-1]
            repeated = np.zeros(len(keys), bool)
            repeated[order[1:][same]] = repeated[order[:-1][same]] = True
            known = np.bincount(place[repeated], minlength=len(sets))
            witnesses = np.unique(keys[repeated])
            keys, place = keys[~repeated], place[~repeated]

            shard = _shard_of(keys, shards)
            order = np.argsort(shard, kind="stable")
            shard, place, keys = shard[order], place[order], keys[order]
            heads = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(shard, prepend=-1))
            every = np.arange(shards)
            docs_at, keys_at, witnesses_at = (np.searchsorted(x, [every, every + 1]) for x in (shard[heads], shard, _shard_of(witnesses, shards)))
            # The documents' own counts travel with any one shard, chosen anew for each group.
            carrier = every == xxhash.xxh3_64_intdigest(ids.tobytes()) % shards
            found = np.flatnonzero(known)
            used = (keys_at[1] > keys_at[0]) | (witnesses_at[1] > witnesses_at[0]) | carrier
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(every[used], pa.int64()),
                    _lists(ids[place[heads]], np.diff(docs_at, axis=0)[0][used], pa.int64()),
                    _lists(np.diff(np.append(heads, len(keys))), np.diff(docs_at, axis=0)[0][used], pa.int32()),
                    _lists(keys.astype(np.uint32).view(np.int32), np.diff(keys_at, axis=0)[0][used], pa.int32()),
                    _lists(witnesses.astype(np.uint32).view(np.int32), np.diff(witnesses_at, axis=0)[0][used], pa.int32()),
                    _lists(ids[found], carrier[used] * len(found), pa.int64()),
                    _lists(known[found], carrier[used] * len(found), pa.int64()),
                ],
                ["shard", "docs", "lengths", "keys", "witnesses", "known_docs", "known"],
            )

    return deal


DEALT = "shard bigint, docs array<bigint>, lengths array<int>, keys array<int>, witnesses array<int>, known_docs array<bigint>, known array<bigint>"


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _count_shared(shards: int):
    """How many of each document's shingles in a shard occur in another document too.

    The counts are packed by ``target``, where those of all shards are added up.
    """

    def count(rows: pa.Table) -> pa.Table:
        docs, lengths, keys, witnesses, known_docs, known = (rows[c].combine_chunks().flatten().to_numpy() for c in rows.column_names[1:])
        _, place, times = np.unique(np.concatenate([keys, witnesses]), return_inverse=True, return_counts=True)
        shared = np.concatenate([[0], np.cumsum(times[place[: len(keys)]] > 1)])
        ends = np.cumsum(lengths, dtype=np.int64)
        counts = shared[ends] - shared[ends - lengths]
        docs, counts = np.append(docs[counts > 0], known_docs), np.append(counts[counts > 0], known)
        target = (mix(docs.view(np.uint64)) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        used, sizes = np.unique(target, return_counts=True)
        return pa.table(
            {"target": used, "docs": _lists(docs[order], sizes, pa.int64()), "counts": _lists(counts[order], sizes, pa.int64())}
        )

    return count


def _add_up(rows: pa.Table) -> pa.Table:
    docs, place = np.unique(rows["docs"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    counts = np.bincount(place, weights=rows["counts"].combine_chunks().flatten().to_numpy(), minlength=len(docs))
    return pa.table({"doc_id": docs, "n_shared": counts.astype(np.int64)})


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sets in _grouped(batches):
        lengths = np.array([len(s) for s in sets], np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(lengths),
                _lists(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64), lengths, pa.int64()),
            ],
            ["set_id", "n", "shingles"],
        )


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``starts[i]`` to ``ends[i]``, one after another."""
    lengths = ends - starts
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class ListIndex:
    """For each shingle, the positions of the sets that have it, in blocks of positions."""

    def __init__(self, sets: list[np.ndarray]):
        self.n_sets = len(sets)
        self.tokens, flat = np.unique(np.concatenate(sets), return_inverse=True)
        position = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        self.sets = np.split(flat, np.cumsum([len(s) for s in sets])[:-1])
        self.blocks = []
        for low in range(0, len(sets), LIST_BLOCK):
            inside = slice(*np.searchsorted(position, [low, low + LIST_BLOCK]))
            order = np.argsort(flat[inside], kind="stable")
            lists = np.concatenate([[0], np.cumsum(np.bincount(flat[inside], minlength=len(self.tokens)))])
            self.blocks.append((lists, position[inside][order]))

    def overlaps(self, tokens: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of ``tokens`` each set has, for the blocks with positions from ``low`` up to ``high``."""
        found = np.zeros(self.n_sets, np.int64)
        for block in range(low // LIST_BLOCK, -(-high // LIST_BLOCK)):
            lists, positions = self.blocks[block]
            found += np.bincount(positions[_ranges(lists[tokens], lists[tokens + 1])], minlength=self.n_sets)
        return found


def group_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """The group of each set, where sets of at least ``percent`` % Jaccard similarity are linked.

    Groups are named by their first set in order of size.  Empty sets are not allowed.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    index = ListIndex([sets[i] for i in order])
    # A partner is at most 100/percent times as large; answers reach one such step further, for those derived from them.
    reach = np.searchsorted(sizes, sizes * 100 // percent, "right")
    far = np.searchsorted(sizes, sizes * 100 // percent * 100 // percent, "right")
    group, pivots = np.arange(len(sets)), []
    for x in range(len(sets)):
        window = slice(x + 1, reach[x])
        if (group[window] == group[x]).all():
            continue
        pivots = [p for p in pivots if p[1] >= reach[x]]
        apart = [sizes[p] + sizes[x] - 2 * found[x] for p, _, found in pivots]
        if apart and min(apart) < sizes[x] // 2:
            p, _, found = pivots[int(np.argmin(apart))]
            gone = np.setdiff1d(index.sets[p], index.sets[x], assume_unique=True)
            new = np.setdiff1d(index.sets[x], index.sets[p], assume_unique=True)
            found = found - index.overlaps(gone, x, reach[x]) + index.overlaps(new, x, reach[x])
        else:
            found = index.overlaps(index.sets[x], x, far[x])
            pivots = [*pivots[-PIVOTS + 1 :], (x, far[x], found)]
        both = found[window]
        linked = x + 1 + np.flatnonzero(100 * both >= percent * (sizes[x] + sizes[window] - both))
        if len(linked):
            names = np.arange(len(sets))
            merged = np.append(group[linked], group[x])
            names[merged] = merged.min()
            group = names[group]
    result = np.empty(len(sets), np.int64)
    result[order] = order[group]
    return result


def _solve(rows: pa.Table) -> pa.Table:
    """Links (``a``, ``b``) that connect each set with the first one of its group; ``whole`` if the unit is a whole cluster."""
    ids, wholes, a, b, whole = rows["set_id"].to_pylist(), rows["whole"].to_pylist(), [], [], []
    lists = rows["shingles"].combine_chunks()
    values, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    offsets = offsets - offsets[0]
    clusters: dict[tuple, list[int]] = {}
    for i, key in enumerate(zip(rows["cluster"].to_pylist(), rows["first"].to_pylist(), rows["second"].to_pylist())):
        clusters.setdefault(key, []).append(i)
    for members in clusters.values():
        groups = group_sets([values[offsets[i] : offsets[i + 1]] for i in members])
        for i, g in zip(members, groups.tolist()):
            if members[g] != i:
                a.append(ids[i])
                b.append(ids[members[g]])
                whole.append(wholes[i])
    return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary()), "whole": pa.array(whole, pa.bool_())})


def _clusters(sets: DataFrame) -> DataFrame:
    """``set_id`` and ``cluster`` of the sets that share one of their rarest shingles with another."""
    tokens = sets.select("set_id", "n", F.explode("shingles").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    # Two linked sets share one of the first n - 80 % * n + 1 shingles in any common order; rare ones first.
    # Shingles that one set alone has come first of all and are left out.
    ranked = tokens.join(shared, "token").groupBy("set_id", "n")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("n_sets", "token"))).alias("tokens"))
    length = F.expr(f"n - (n * {PERCENT} + 99) div 100 + 1 - (n - size(tokens))").cast("int")
    rare = ranked.where(length > 0).select("set_id", F.explode(F.slice("tokens", 1, length)).alias("t")).select("set_id", "t.token")
    rare = stored(rare, "rare-shingles")
    first = rare.groupBy("token").agg(F.min("set_id").alias("b"))
    edges = rare.join(first, "token").select(F.col("set_id").alias("a"), "b").distinct()
    return connected_components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest linked doc_id) of each document."""
    docs = docs.select("doc_id", "text")
    all_sets = stored(docs.mapInArrow(_summaries, "doc_id bigint, n_shingles bigint, set_id binary"), "shingle-sets")
    total = all_sets.agg(F.sum("n_shingles")).first()[0] or 0
    shards = total // SHARD_SHINGLES + 1
    dealt = docs.mapInArrow(_by_shard(shards), DEALT)
    shared = dealt.groupBy("shard").applyInArrow(_count_shared(shards), "target bigint, docs array<bigint>, counts array<bigint>")
    shared = shared.groupBy("target").applyInArrow(_add_up, "doc_id bigint, n_shared bigint")
    open_sets = all_sets.join(shared, "doc_id").where(f"100 * n_shared >= {PERCENT} * n_shingles")
    first = stored(open_sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct(), "open-documents")
    sets = docs.join(small_side(first), "doc_id").mapInArrow(_full_sets, "set_id binary, n bigint, shingles array<bigint>")
    sets = stored(sets.where("n > 0").dropDuplicates(["set_id"]), "open-sets")

    clusters = stored(_clusters(sets), "clusters")
    weights = sets.select("set_id", "n").join(clusters, "set_id").groupBy("cluster").agg(F.sum("n").alias("weight"))
    weights = weights.withColumn("chunks", F.ceil(F.col("weight") / CHUNK_SHINGLES).cast("int"))
    placed = sets.join(clusters, "set_id").join(weights, "cluster")
    placed = placed.withColumn("chunk", F.expr("pmod(xxhash64(set_id), chunks)").cast("int"))
    # With one chunk the cluster is one unit; else a unit is two chunks, and each set is in every unit of its chunk.
    placed = placed.withColumn("other", F.explode(F.expr("CASE WHEN chunks = 1 THEN array(0) ELSE filter(sequence(0, chunks - 1), c -> c != chunk) END")))
    bins = (sets.agg(F.sum("n")).first()[0] or 0) // SHARD_SHINGLES + 1
    placed = placed.select("cluster", F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second"), (F.col("chunks") == 1).alias("whole"), "set_id", "shingles")
    placed = placed.withColumn("bin", F.pmod(F.xxhash64("cluster", "first", "second"), F.lit(max(bins, 12))))
    links = stored(placed.groupBy("bin").applyInArrow(_solve, "a binary, b binary, whole boolean"), "links")
    # The groups of a whole cluster are final; those of two chunks may go on in others.
    final = links.where("whole").select(F.col("a").alias("node"), F.col("b").alias("component"))
    links = final.union(connected_components(links.where("NOT whole").select("a", "b")))

    classes = all_sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("low"))
    classes = classes.join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
    classes = classes.withColumn("component", F.coalesce("component", "set_id"))
    lowest = classes.groupBy("component").agg(F.min("low").alias("component_id"))
    named = classes.join(lowest, "component").select("set_id", "component_id")
    return all_sets.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller doc_id.

    Of repeated rows with one doc_id, one stays.
    """
    linked = link_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(small_side(stored(linked, "near-duplicates")), "doc_id", "left_anti").dropDuplicates(["doc_id"])


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return link_documents(read_table(spark, folder, "documents"))
