"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Components become integers, so all distances are exact and the codes do not
depend on the order of the work.  Codebooks are fitted by rounds of assigning
every part to its nearest entry and moving each entry to the mean of its parts.

Between rounds a stored state saves most distance computations.  For each part
it holds the ``b`` closest entries, a lower bound of the distance to each of
them in ascending order, and one outer bound for all other entries.  When
entries move, the bounds shrink by as much.  A part whose bounds exceed the
exact distance to its own entry keeps it.  Otherwise the listed entries are
measured as far as their bounds ask for, and all entries only if the outer bound is too low.
Each block of vectors adapts ``b`` to the places that its parts needed.

- A vector that is null, or holds null or non-finite components, is left out.
- Vectors of different lengths, or of one that the number of parts does not
  divide, are filled up with zeros.
- Scaled components beyond 2**26 count as 2**26, so that distances stay exact.
- Repeated rows are coded each; among equal ids, the smaller vector comes first.
- An empty table gives no codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tables import read_table, small_side, stored, summed

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
CLIP = 2**26
CLOSEST = 8  # entries listed for each part at first
SLACK = 1e-6  # more than single precision loses, so that bounds stay bounds

BLOCK = (
    "ids array<bigint>, labels array<bigint>, parts binary, closest int, near binary, lower binary, outer binary, "
    "sums array<bigint>, counts array<bigint>"
)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has finite components only."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def scaled_parts(vectors: pa.ListArray, parts: int, width: int) -> np.ndarray:
    """Whole numbers of shape (vectors, parts, width), zeros filling short vectors."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), parts * width))
    out[np.arange(parts * width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(out * SCALE), -CLIP, CLIP).astype(np.int64).reshape(len(vectors), parts, width)


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of broadcastable integer arrays along their last axis."""
    return ((x - entries) ** 2).sum(-1)


def all_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every part in ``x`` to every entry."""
    peak = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * int(peak) ** 2 * x.shape[1] < 2**53:  # exact in doubles, where products are fast
        a, b = x.astype(float), entries.astype(float)
        return ((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T).astype(np.int64)
    return np.stack([squared_distances(x, entry) for entry in entries], 1)


def list_closest(x: np.ndarray, entries: np.ndarray, closest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The closest entries in order (ties to the lower index), their distances, and the distance of the next one."""
    squares = all_distances(x, entries)
    order = np.argsort(squares, axis=1, kind="stable")[:, : closest + 1]
    distances = np.sqrt(np.take_along_axis(squares, order, 1)) * (1 - SLACK)
    if order.shape[1] <= closest:
        return order, distances, np.full(len(x), np.inf)
    return order[:, :closest], distances[:, :closest], distances[:, closest]


def update_closest(
    x: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, lower: np.ndarray, outer: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lists after the entries have moved by ``moved``, and how many places each part needed.

    The first listed entry is the nearest one, exactly; the others only carry bounds.
    """
    near, outer = near.astype(np.int64), outer - moved.max(initial=0)
    lower = np.maximum(lower - moved[near], 0)
    best = squared_distances(x, entries[near[:, 0]])
    reach = np.sqrt(best) * (1 + SLACK)
    lower[:, 0] = reach * (1 - 3 * SLACK)
    ordered = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
    needed = np.maximum((ordered <= reach[:, None]).sum(1), 1)
    unsure = outer <= reach
    first = np.zeros(len(x), np.int64)
    for place in range(1, near.shape[1]):
        rows = np.flatnonzero((needed > place) & ~unsure)
        if not len(rows):
            break
        squares = squared_distances(x[rows], entries[near[rows, place]])
        lower[rows, place] = np.sqrt(squares) * (1 - SLACK)
        held = near[rows, first[rows]]
        better = (squares < best[rows]) | ((squares == best[rows]) & (near[rows, place] < held))
        best[rows[better]], first[rows[better]] = squares[better], place
    # The nearest entry goes first, whatever the bounds of the others say.
    key = lower.copy()
    key[np.arange(len(x)), first] = -1
    order = np.argsort(key, axis=1, kind="stable")
    near, lower = np.take_along_axis(near, order, 1), np.take_along_axis(lower, order, 1)
    if unsure.any():
        near[unsure], lower[unsure], outer[unsure] = list_closest(x[unsure], entries, near.shape[1])
    return near, lower, outer, needed


def block_of(ids: pa.Array, labels: pa.Array, x: np.ndarray, near: np.ndarray, lower: np.ndarray, outer: np.ndarray, k: int) -> pa.RecordBatch:
    """One row with the vectors of a batch, their lists, and the sum and number of parts of each entry."""
    n, parts, width = x.shape
    cell = (np.arange(parts) * k + near[:, :, 0]).ravel()
    flat = x.reshape(-1, width)
    sums = np.stack([np.bincount(cell, flat[:, j], parts * k) for j in range(width)], 1).astype(np.int64)
    counts = np.bincount(cell, minlength=parts * k)
    columns = [
        pa.array([ids.to_pylist()], pa.list_(pa.int64())),
        pa.array([labels.to_pylist()], pa.list_(pa.int64())),
        pa.array([x.astype(np.int32).tobytes()], pa.binary()),
        pa.array([near.shape[2]], pa.int32()),
        pa.array([near.astype(np.uint16).tobytes()], pa.binary()),
        pa.array([lower.astype(np.float32).tobytes()], pa.binary()),
        pa.array([outer.astype(np.float32).tobytes()], pa.binary()),
        pa.array([sums.ravel()], pa.list_(pa.int64())),
        pa.array([counts], pa.list_(pa.int64())),
    ]
    return pa.RecordBatch.from_arrays(columns, ["ids", "labels", "parts", "closest", "near", "lower", "outer", "sums", "counts"])


def first_blocks(vectors: DataFrame, entries: np.ndarray) -> DataFrame:
    """Vectors with whole lists of their parts' closest entries."""
    parts, k, width = entries.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = scaled_parts(batch["embedding"], parts, width)
                lists = [list_closest(x[:, p], entries[p], CLOSEST) for p in range(parts)]
                near, lower, outer = (np.stack(column, 1) for column in zip(*lists))
                yield block_of(batch["vec_id"], batch["label"], x, near, lower, outer, k)

    return vectors.select(F.col("vec_id").cast("bigint"), "embedding", F.col("label").cast("bigint")).mapInArrow(assign, BLOCK)


def read_block(row: dict, parts: int, width: int) -> tuple[np.ndarray, ...]:
    n, closest = len(row["ids"]), row["closest"]
    x = np.frombuffer(row["parts"], np.int32).reshape(n, parts, width).astype(np.int64)
    near = np.frombuffer(row["near"], np.uint16).reshape(n, parts, closest)
    lower = np.frombuffer(row["lower"], np.float32).reshape(n, parts, closest).astype(float)
    return x, near, lower, np.frombuffer(row["outer"], np.float32).reshape(n, parts).astype(float)


def next_blocks(blocks: DataFrame, before: np.ndarray, entries: np.ndarray) -> DataFrame:
    """The blocks after their entries have moved from ``before`` to ``entries``."""
    parts, k, width = entries.shape
    moved = np.sqrt(squared_distances(before, entries)) * (1 + SLACK)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                x, near, lower, outer = read_block(row, parts, width)
                lists = [update_closest(x[:, p], entries[p], moved[p], near[:, p], lower[:, p], outer[:, p]) for p in range(parts)]
                near, lower, outer, needed = (np.stack(column, 1) for column in zip(*lists))
                # Keep the places that 19 of 20 parts needed, and one more; the others fall back on the outer bound.
                closest = min(near.shape[2], int(np.quantile(needed, 0.95)) + 1)
                if closest < near.shape[2]:
                    outer = np.minimum(outer, lower[:, :, closest:].min(2))
                yield block_of(pa.array(row["ids"]), pa.array(row["labels"]), x, near[:, :, :closest], lower[:, :, :closest], outer, k)

    return blocks.mapInArrow(assign, BLOCK)


def fit_and_encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all whole vectors, and the codebooks, of shape (parts, entries, components).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  A codebook starts
    as that part of the vectors with the smallest ids.  An entry without parts stays as it is.
    The codes have ``vec_id``, ``label``, ``code`` (one byte for each part, two beyond
    256 entries) and ``error``, the squared distance between vector and code.
    """
    whole = whole_vectors(vectors)
    width = -(-max(whole.agg(F.max(F.size("embedding"))).first()[0] or 1, 1) // parts)
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()
    books = scaled_parts(first["embedding"].combine_chunks(), parts, width).transpose(1, 0, 2)
    blocks = stored(first_blocks(whole, books), "vector-codes") if books.shape[1] else first_blocks(whole.limit(0), books)
    for _ in range(rounds if books.shape[1] else 0):
        sums = summed(blocks, "sums").reshape(books.shape)
        counts = summed(blocks, "counts").reshape(books.shape[:2])[:, :, None]
        before, books = books, np.where(counts > 0, sums // np.maximum(counts, 1), books)
        blocks = stored(next_blocks(blocks, before, books), "vector-codes")
    size = np.uint8 if entries <= 256 else np.dtype(">u2")

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                x, near, *_ = read_block(row, parts, width)
                own = near[:, :, 0].astype(np.int64)
                error = squared_distances(x, books[np.arange(parts), own]).sum(1)
                code = [line.tobytes() for line in own.astype(size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(row["labels"], pa.int64()), pa.array(code, pa.binary()), pa.array(error)],
                    ["vec_id", "label", "code", "error"],
                )

    coded = blocks.select("ids", "labels", "parts", "closest", "near", "lower", "outer")
    return coded.mapInArrow(codes, "vec_id bigint, label bigint, code binary, error bigint"), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code and error of every embedding, the error of its label, and a digest of the codebooks."""
    codes, books = fit_and_encode(read_table(spark, folder, "embeddings"))
    codes = stored(codes, "vector-codes")
    by_label = stored(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(small_side(by_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
