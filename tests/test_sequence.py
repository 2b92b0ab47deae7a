"""The range-partitioned scan equals a window's lag and lead."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelake.operators.sequence import neighbours_in_sequence, previous_in_sequence


def expected(df, init):
    w = Window.partitionBy("k").orderBy("run", "pos")
    joined = df.join(init.withColumnRenamed("k", "_k"), F.col("k") == F.col("_k"), "left")
    first = F.row_number().over(w) == 1
    return joined.withColumn(
        "prev", F.when(first, F.col("iv").cast("decimal(24,12)")).otherwise(F.lag("v").over(w))
    ).select("k", "run", "pos", "v", "prev")


@pytest.mark.parametrize("parts,seed", [(1, 1), (3, 2), (8, 3), (40, 4)])
def test_matches_window_lag_with_a_hot_key(spark, parts, seed):
    rnd = random.Random(seed)
    rows = []
    for run in range(80):
        for pos in range(rnd.randint(0, 9)):
            # Made-up keys: one key holds about half of all rows, some are null.
            k = "HOT" if rnd.random() < 0.5 else rnd.choice(["A", "B", "c ", None])
            rows.append((k, f"r{run:03d}", pos, rnd.randint(0, 500)))
    df = spark.createDataFrame(rows, "k string, run string, pos int, v int").withColumn(
        "v", F.col("v").cast("decimal(24,12)")
    )
    init = spark.createDataFrame([("HOT", "5"), ("B", "0")], "k string, iv string")
    got = previous_in_sequence(df, "k", ["run", "pos"], "v", "prev", init, "iv", num_partitions=parts)
    want = expected(df, init)
    assert sorted(map(tuple, got.select("k", "run", "pos", "v", "prev").collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr
    )


@pytest.mark.parametrize("parts,seed", [(1, 5), (7, 6), (60, 7)])
def test_both_neighbours_match_a_window(spark, parts, seed):
    rnd = random.Random(seed)
    # Made-up series: one holds most rows, some have null keys and null values.
    rows = [(rnd.choice(["HOT"] * 6 + ["A", None]), rnd.choice(["usd", "usd", "eur", None]), t, rnd.choice([None, 1.5, 2.0])) for t in range(900)]
    df = spark.createDataFrame(rows, "k string, c string, t int, v double").repartition(5)
    w = Window.partitionBy("k", "c").orderBy("t")
    want = df.select("*", F.lag("v").over(w), F.lead("v").over(w))
    got = neighbours_in_sequence(df, ["k", "c"], ["t"], "v", "before", "after", num_partitions=parts)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_ends_of_ranges_grow_with_the_partitions_alone(spark, monkeypatch):
    from pricelake.operators import sequence

    kept = []
    monkeypatch.setattr(sequence, "checkpointed", lambda df: kept.append(df.cache()) or kept[-1])
    df = spark.range(5000).selectExpr("'HOT' AS k", "id AS t", "id AS v")
    assert sequence.neighbours_in_sequence(df, ["k"], ["t"], "v", "before", "after", 9).where("before IS NULL OR after IS NULL").count() == 2
    assert kept[0].where("_seq_head OR _seq_tail").count() <= 18


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string, run string, pos int, v decimal(24,12)")
    assert previous_in_sequence(df, "k", ["run", "pos"], "v", "prev").count() == 0
