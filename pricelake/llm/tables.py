"""Reading tables, storing intermediate ones, and joins with a checked broadcast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.session import scratch_folder

# Rows of a narrow table (an id or a hash, and a number) that may be broadcast: about 16 MB.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps start from the files: nothing is computed twice, and a lost
    executor costs a re-read.
    """
    folder = scratch_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_in_buckets(df: DataFrame, column: str, buckets: int, name: str) -> DataFrame:
    """Like ``stored``, in buckets by ``column``: a join on it then shuffles only its other side.

    There are at least as many buckets as shuffle partitions; with fewer, Spark would shuffle both sides.
    """
    spark = df.sparkSession
    buckets = max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    folder = scratch_folder(spark, name)
    table = folder.rsplit("/", 1)[1].replace("-", "_")
    df.write.bucketBy(buckets, column).option("path", folder).option("compression", "zstd").saveAsTable(table)
    result = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the name, which this call made: the files stay
    return result


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow table for broadcast if its counted rows allow it.

    Beyond ``max_rows`` the table is returned as it is, and the join shuffles.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def summed(df: DataFrame, column: str) -> np.ndarray:
    """The sum of all rows' arrays of whole numbers in ``column``, element by element.

    All arrays have the same length, which must not grow with the data.
    """
    places = df.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("total"))
    return np.array([row.total for row in places.orderBy("pos").collect()], np.int64)
