"""Previous and following value within a key, in a total order, without one task per key.

``lag(value).over(Window.partitionBy(key).orderBy(order))`` sends every row
of a key to one task.  When one key carries a large share of all rows (the
busiest asset is quoted in almost every run), that task holds the share
alone.  ``neighbours_in_sequence`` computes the same result from a range
partitioning on ``(*key, *order)``: Spark samples the sort keys, so a hot key
is split across many contiguous ranges.

Each range is scanned in order on its own executor (a vectorised Arrow
pass), which settles all of its rows but the neighbours beyond its two ends.
Ranges are contiguous, so the row before a range is the last row of the range
before it.  A ``lag`` and a ``lead`` over the ends of the ranges, two rows for each
partition however many rows a key has, supply those.  The scan output is checkpointed once, so
that the rows and the ends come from the same ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from pricelake.session import checkpointed

_BEFORE = "_seq_before"
_AFTER = "_seq_after"
_FIRST = "_seq_first"  # no row of the key comes before
_HEAD = "_seq_head"  # first row of its range
_TAIL = "_seq_tail"  # last row of its range
_RANGE = "_seq_range"


def _alike(left: list[pa.Array], right: list[pa.Array]) -> pa.Array:
    """Rows whose keys are equal, nulls among themselves too."""
    same = None
    for a, b in zip(left, right):
        equal = pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))
        same = equal if same is None else pc.and_(same, equal)
    return same


def _scan_range(key: list[str], value: str, schema: StructType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow scan of one sorted range; each batch waits for the first row of the next one."""
    arrow = to_arrow_schema(schema)
    columns = [*key, value]

    def finish(batch: pa.RecordBatch, last: list[pa.Array] | None, coming: list[pa.Array] | None) -> pa.RecordBatch:
        n = batch.num_rows
        own = [batch.column(c) for c in columns]
        ends = [pa.nulls(1, c.type) for c in own]
        before = [pa.concat_arrays([e, c.slice(0, n - 1)]) for e, c in zip(last or ends, own)]
        after = [pa.concat_arrays([c.slice(1), e]) for e, c in zip(coming or ends, own)]
        follows, goes_on = _alike(own[:-1], before[:-1]), _alike(own[:-1], after[:-1])
        places = pa.array(range(n))
        head = pc.and_(pc.equal(places, 0), last is None)
        tail = pc.and_(pc.equal(places, n - 1), coming is None)
        follows, goes_on = pc.and_not(follows, head), pc.and_not(goes_on, tail)
        none = pa.scalar(None, own[-1].type)
        extra = [
            pc.if_else(follows, before[-1], none),
            pc.if_else(goes_on, after[-1], none),
            pc.invert(follows),
            head,
            tail,
            pa.array([TaskContext.get().partitionId()] * n, pa.int32()),
        ]
        return pa.RecordBatch.from_arrays([*batch.columns, *extra], schema=arrow)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = None, None
        for batch in batches:
            if batch.num_rows:
                if held is not None:
                    yield finish(held, last, [batch.column(c).slice(0, 1) for c in columns])
                    last = [held.column(c).slice(held.num_rows - 1) for c in columns]
                held = batch
        if held is not None:
            yield finish(held, last, None)

    return scan


def _partition_count(spark: SparkSession, requested: int | None) -> int:
    return requested or int(spark.conf.get("spark.sql.shuffle.partitions"))


def _scanned(df: DataFrame, key: list[str], order: list[str], value: str, num_partitions: int | None) -> DataFrame:
    """All rows with both neighbouring values and whether they are the first of their key."""
    n = _partition_count(df.sparkSession, num_partitions)
    ranged = df.repartitionByRange(n, *key, *order).sortWithinPartitions(*key, *order)
    vtype = df.schema[value].dataType
    flags = [StructField(c, BooleanType()) for c in (_FIRST, _HEAD, _TAIL)]
    schema = StructType([*df.schema.fields, StructField(_BEFORE, vtype), StructField(_AFTER, vtype), *flags, StructField(_RANGE, IntegerType())])
    scanned = checkpointed(ranged.mapInArrow(_scan_range(key, value, schema), schema))

    row = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(key)], F.col(value).alias("v"))
    ends = scanned.where(F.col(_HEAD) | F.col(_TAIL)).groupBy(F.col(_RANGE).alias("_end")).agg(
        F.max(F.when(F.col(_HEAD), row)).alias("_head"), F.max(F.when(F.col(_TAIL), row)).alias("_tail")
    )
    w = Window.orderBy("_end")  # over one row for each range
    beyond = ends.select("_end", F.lag("_tail").over(w).alias("_left"), F.lead("_head").over(w).alias("_right"))
    at_end = F.when(F.col(_HEAD) | F.col(_TAIL), F.col(_RANGE))
    joined = scanned.join(F.broadcast(beyond), at_end == F.col("_end"), "left")

    def continues(side: str) -> Column:
        same = F.col(side).isNotNull()
        for i, c in enumerate(key):
            same = same & F.col(c).eqNullSafe(F.col(side)[f"k{i}"])
        return same

    columns = {
        _BEFORE: F.when(F.col(_HEAD), F.when(continues("_left"), F.col("_left.v"))).otherwise(F.col(_BEFORE)),
        _AFTER: F.when(F.col(_TAIL), F.when(continues("_right"), F.col("_right.v"))).otherwise(F.col(_AFTER)),
        _FIRST: F.col(_FIRST) & ~(F.col(_HEAD) & continues("_left")),
    }
    return joined.withColumns(columns).drop("_end", "_left", "_right", _HEAD, _TAIL, _RANGE)


def neighbours_in_sequence(
    df: DataFrame, key: list[str], order: list[str], value: str, previous: str, following: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``value`` of the rows just before and after with the same ``key``, null at the ends.

    Rows are ordered by ``order`` within a key, nulls first.  It must be a total
    order (ties would make the neighbours arbitrary).  Null keys are equal to each other.
    """
    rows = _scanned(df, key, order, value, num_partitions)
    return rows.drop(_FIRST).withColumnsRenamed({_BEFORE: previous, _AFTER: following})


def previous_in_sequence(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    out: str,
    initial: DataFrame | None = None,
    initial_value: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the preceding row with the same ``key``.

    Rows are ordered by ``order`` within a key, which must be a total order
    (ties would make the predecessor arbitrary).  A key's first row takes
    ``initial_value`` from ``initial`` (at most one row per key), or null.
    Null keys form one sequence of their own.

    Only the first row of each key is joined with ``initial``; all others
    cross the network once, in the range exchange.
    """
    rows = _scanned(df, [key], order, value, num_partitions).drop(_AFTER).withColumnRenamed(_BEFORE, out)
    if initial is None or initial_value is None:
        return rows.drop(_FIRST)
    start = initial.select(F.col(key).alias("_ik"), F.col(initial_value).cast(df.schema[value].dataType).alias(out))
    first = rows.where(_FIRST).drop(out, _FIRST)
    first = first.join(start, first[key] == start["_ik"], "left").drop("_ik")
    return rows.where(~F.col(_FIRST)).drop(_FIRST).unionByName(first)
