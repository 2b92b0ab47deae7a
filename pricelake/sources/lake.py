"""Readers and writers of the lake's layers on any filesystem Spark reaches.

Layout under one lake folder (prefixes come from ``LakeConfig``)::

    bronze/year=YYYY/month=MM/day=DD/run_id=<id>/     one JSON envelope per run
    operational/year=/month=/day=/run_id=/            NDJSON records per run
    silver/prices/as_of_date=<d>/                     Parquet
    gold/daily_summary/as_of_date=<d>/                Parquet
    state/<table>/version=<n>/                        keyed tables, one folder per version

Partitioned writes that replace runs or dates use dynamic partition
overwrite, so only the partitions present in the written rows are replaced.
Full-table replaces skip the write when the input is empty, which would
otherwise wipe the table.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, VariantType

from pricelake import schemas

# A stored bronze envelope as read back: the document's fields plus the
# partition folders, all as text so '07' stays '07'.
BRONZE_STORED = StructType(
    [
        StructField("ingested_at", StringType()),
        StructField("source", StringType()),
        StructField("currency", StringType()),
        StructField("assets", ArrayType(StringType())),
        StructField("data", VariantType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
        StructField("day", StringType()),
        StructField("run_id", StringType()),
    ]
)

DATE_PARTS = ["year", "month", "day"]
RUN_FOLDER = [*DATE_PARTS, "run_id"]


def join_path(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [p.strip("/") for p in parts[1:]])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one file (metadata only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return fs.listFiles(hpath, True).hasNext()


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers under ``path`` (folders with _SUCCESS)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for st in fs.listStatus(hpath):
        m = re.fullmatch(r"version=(\d+)", st.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def day_folders(spark: SparkSession, path: str) -> str:
    """A pattern for the day folders under ``path``; ``path`` itself where there are none.

    Read by this pattern, all run folders are listed by one parallel job instead of one job for each day.
    """
    jvm = spark.sparkContext._jvm
    pattern = join_path(path, "year=*/month=*/day=*")
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return pattern if found else path


def _folder_value(column: str) -> Column:
    """The value that a file's path has for a partition folder; null without one."""
    name = F.regexp_extract("_metadata.file_path", f".*/{column}=([^/]*)/", 1)
    for _ in range(2):  # once for the path as a URL and once for the folder's name
        name = F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
    return F.when(~name.isin("", "__HIVE_DEFAULT_PARTITION__"), name)


def _run_files(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """Path and run id of the files in run folders, from the listing alone: no file is opened.

    With ``days`` (folders under ``path``), those alone are listed.
    """
    folders = day_folders(spark, path) if days is None else [join_path(path, day) for day in days]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders)
    return files.where(F.col("length") > 1).select("path", _folder_value("run_id").alias("run_id")).where("run_id IS NOT NULL")


def stored_run_ids(spark: SparkSession, path: str) -> DataFrame:
    """Run ids of the stored bronze documents, from the listing alone: no file is opened."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "run_id string")
    return _run_files(spark, path).select("run_id").distinct()


LISTED_VALUES = 1_000


def only_values(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the distinct, non-null values of ``wanted``'s only column.

    Up to ``LISTED_VALUES`` values become a literal list, so that a scan skips the
    partitions and row groups without them.  More values are joined.
    """
    name = wanted.columns[0]
    wanted = wanted.where(F.col(name).isNotNull()).distinct()
    listed = [row[0] for row in wanted.limit(LISTED_VALUES + 1).collect()]
    if len(listed) <= LISTED_VALUES:
        return df.where(F.col(column).isin(listed))
    return df.join(wanted.withColumnRenamed(name, column), column, "left_semi")


def items_near(quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """The items of the files of ``runs``, and of many files those of the same days too, for a join on ``raw_key``.

    A file's key ends in its run folder and its name; what comes before is the
    day's folder.  There are few of those however many files there are, so
    the items of other days are dropped while they are read, before any shuffle.
    """
    if runs.limit(LISTED_VALUES + 1).count() <= LISTED_VALUES:
        return only_values(quotes, "raw_key", runs.select("raw_key"))
    day = F.regexp_replace("raw_key", "/[^/]*/[^/]*$", "")
    return only_values(quotes.withColumn("_day", day), "_day", runs.select(day.alias("_day"))).drop("_day")


def dates_of(df: DataFrame) -> list:
    """The distinct ``as_of_date`` values, null included: at most one for each calendar day."""
    return [row[0] for row in df.select("as_of_date").distinct().collect()]


def on_dates(df: DataFrame, dates: list) -> DataFrame:
    """Rows on the given dates; a partitioned table is read on those alone."""
    day = F.col("as_of_date")
    on = day.isin([d for d in dates if d is not None])
    return df.where(on | day.isNull() if None in dates else on)


def off_dates(df: DataFrame, dates: list) -> DataFrame:
    """Rows on all other dates."""
    listed = F.col("as_of_date").isin([d for d in dates if d is not None])
    return df.where(~F.coalesce(listed, F.lit(None in dates)))


def _dated(df: DataFrame, ts_col: str) -> DataFrame:
    ts = F.col(ts_col)
    return (
        df.withColumn("year", F.date_format(ts, "yyyy"))
        .withColumn("month", F.date_format(ts, "MM"))
        .withColumn("day", F.date_format(ts, "dd"))
    )


def _local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it; none if it is on another file system than the local one."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def _add_folders(path: str, folders: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes lines to the partition folders that are not there yet, and gives back the lines of all others.

    The lines of a folder follow each other.  A file gets its name once it is complete.
    """

    def named(column: str, value: str) -> str:  # with the characters escaped that Spark escapes
        return f"{column}=" + re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        lines = ((tuple(row[c] for c in folders), row) for batch in batches for row in batch.to_pylist())
        for values, rows in groupby(lines, key=lambda line: line[0]):
            if all(values):
                folder = os.path.join(path, *map(named, folders, values))
                try:
                    os.makedirs(folder)
                except FileExistsError:
                    pass
                else:
                    with open(f"{folder}/.part", "wb") as out:
                        out.writelines(row["value"] + b"\n" for _, row in rows)
                    os.rename(f"{folder}/.part", f"{folder}/part-{task:05d}-0.json")
                    continue
            yield pa.RecordBatch.from_pylist([row for _, row in rows], pa.schema([("value", pa.binary()), *((c, pa.string()) for c in folders)]))

    return add


def write_folders(lines: DataFrame, path: str, folders: list[str]) -> None:
    """Write the text ``value`` of each row to the partition folder that the columns ``folders`` name.

    Replaces the folders that are in ``lines`` and no others.  Each is a file of
    its own, so the time depends on their number, not on their bytes, and they
    go to a fixed number of tasks, which are not merged for being small.

    On a local file system, Spark's writer starts up to three processes for each
    folder, to set permissions.  So new folders are written directly there.  Spark
    replaces those that exist, also the ones of a task that failed and is repeated.
    """
    spark = lines.sparkSession
    rows = lines.select(F.col("value").cast("binary").alias("value"), *folders)
    rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *folders)
    local = _local_folder(spark, path)
    if local:
        rows = rows.sortWithinPartitions(*folders).mapInArrow(_add_folders(local, folders), rows.schema)
    writer = rows.withColumn("value", F.col("value").cast("string")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*folders).text(path)


def write_bronze(envelopes: DataFrame, path: str) -> None:
    """Store envelopes as JSON under year=/month=/day=/run_id= of ingest time.

    ``envelopes`` has ``run_id``, ``ingested_at`` (ISO text), ``source``,
    ``currency``, ``assets`` and ``data`` (the payload as a variant), at most
    one row per run.  Rewriting a run replaces only that run's folder.  The
    payload is written as a JSON array, unknown fields and nulls included.
    """
    rows = _dated(
        envelopes.withColumn("_ts", F.to_timestamp("ingested_at")), "_ts"
    )
    document = F.to_json(F.struct("run_id", "ingested_at", "source", "currency", "assets", "data"), {"ignoreNullFields": "false"})
    write_folders(rows.select(document.alias("value"), *RUN_FOLDER), path, RUN_FOLDER)


def _with_folders(files: DataFrame) -> DataFrame:
    """The date parts and ``run_id`` of files from the folders they lie in, or from the rows where there are none.

    Spark's own discovery of partition folders takes time that grows with the
    square of their number, and there is a folder for each run.
    """
    return files.select(*[F.coalesce(_folder_value(c), c).alias(c) if c in RUN_FOLDER else c for c in files.columns])


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Every stored envelope under ``path``; nothing when it is missing.

    The schema is declared, so there is no inference pass.  Partition folders
    supply the date parts and ``run_id``; where the files have no folder for
    each run, ``run_id`` comes from the document.  A file is one document,
    on one line or many.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], BRONZE_STORED)
    files = spark.read.schema(BRONZE_STORED).option("recursiveFileLookup", True).option("multiLine", True)
    return _with_folders(files.json(day_folders(spark, path)))


LISTED_FILES = 10_000


def days_of(keys: DataFrame) -> list[str]:
    """The day folders, without the layer's own, that the bronze keys in the only column of ``keys`` lie in."""
    day = F.regexp_extract(keys.columns[0], "(year=[^/]*/month=[^/]*/day=[^/]*)/", 1)
    return [row[0] for row in keys.select(day).distinct().collect() if row[0]]


def read_runs(spark: SparkSession, path: str, runs: DataFrame, how: str = "left_semi", days: list[str] | None = None) -> DataFrame:
    """The stored envelopes of the run ids in ``runs``, or with ``left_anti`` those of all other runs.

    Their files are found by the listing, which sends a line for each file to the driver; where the ``days`` that they
    lie in are known, only those are listed.  Up to ``LISTED_FILES`` are opened alone; of more, all are read and joined.
    """
    if days is not None:
        days = [day for day in days if path_exists(spark, join_path(path, day))]
    if days == [] or not path_exists(spark, path):
        return spark.createDataFrame([], BRONZE_STORED)
    runs = runs.select("run_id")
    stored = _run_files(spark, path, days)
    chosen = stored.join(runs, "run_id", how)
    files = [row.path for row in chosen.select("path").limit(LISTED_FILES + 1).collect()]
    if len(files) > LISTED_FILES:
        return read_bronze(spark, path).join(chosen.select("run_id"), "run_id", "left_semi").select(*BRONZE_STORED.fieldNames())
    other = [] if files else [row.path for row in stored.select("path").take(1)]
    if not files and not other:
        return spark.createDataFrame([], BRONZE_STORED)
    found = spark.read.schema(BRONZE_STORED).option("basePath", path).option("multiLine", True).json(files or other)
    return found if files else found.join(runs, "run_id", how).select(*BRONZE_STORED.fieldNames())  # which drops the other


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every JSON document under ``path`` at any folder depth, one for each file, with its ``file``."""
    document = StructType([f for f in BRONZE_STORED.fields if f.name not in DATE_PARTS])
    files = spark.read.schema(document).option("recursiveFileLookup", True).option("multiLine", True).json(path)
    return files.select("*", F.col("_metadata.file_path").alias("file"))


def envelope_items(envelopes: DataFrame, key: str = "run_id") -> DataFrame:
    """One row per payload element: its document's ``key``, 0-based pos and the item text."""
    arr = F.try_variant_get(F.col("data"), "$", "array<variant>")
    return envelopes.select(key, F.posexplode(arr).alias("pos", "_v")).select(
        key, F.col("pos").cast("int").alias("pos"), F.to_json("_v").alias("item")
    )


def write_operational(records: DataFrame, path: str) -> None:
    """Write records as NDJSON per run, dated by processing time.

    ``records`` carries the twelve record fields plus ``processed_at``; nulls
    are written out as JSON nulls.  Rewriting a run replaces only its folder.
    """
    rows = _dated(records.withColumn("_ts", F.to_timestamp("processed_at")), "_ts").drop("_ts")
    rows = rows.withColumn("run_id", F.col("pipeline_run_id"))
    record = F.to_json(F.struct(*schemas.OPERATIONAL.fieldNames()), {"ignoreNullFields": "false"})
    write_folders(rows.select(record.alias("value"), *RUN_FOLDER), path, RUN_FOLDER)


OPERATIONAL_STORED = StructType(
    list(schemas.OPERATIONAL.fields)
    + [StructField(c, StringType()) for c in [*DATE_PARTS, "run_id"]]
)


def read_operational(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], OPERATIONAL_STORED)
    return _with_folders(spark.read.schema(OPERATIONAL_STORED).option("recursiveFileLookup", True).json(day_folders(spark, path)))


def replace_table(df: DataFrame, path: str, partition_by: str | None = None, source: DataFrame | None = None) -> bool:
    """Replace the whole table at ``path``; skip when there is no input.

    Emptiness is tested on ``source`` when given (the input scan, where the
    test reads one row group), otherwise on ``df`` itself.  Returns whether
    anything was written.  Before a partitioned write the
    rows are rebalanced on the partition column, so each date gets a few
    well-sized files instead of one per task.
    """
    if (source if source is not None else df).isEmpty():
        return False
    out = df
    writer = None
    if partition_by:
        out = df.hint("rebalance", partition_by)
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_by)
    else:
        writer = out.write.mode("overwrite")
    writer.parquet(path)
    return True


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace only the partitions present in ``df``."""
    (
        df.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table with a declared schema; empty when the path is missing."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def replace_dates(rows: DataFrame, path: str, dates: list) -> None:
    """Replace the given dates of the table at ``path`` by ``rows``; dates without rows end up empty.

    ``rows`` must be stored elsewhere and lie on the given dates only.
    """
    left = dates_of(rows)
    if left:
        overwrite_partitions(rows, path, "as_of_date")
    elif off_dates(read_table(rows.sparkSession, path, rows.schema), dates).isEmpty():
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("as_of_date").parquet(path)
        return
    nothing = rows.drop("as_of_date").limit(0)

    def clear(day: dt.date | None) -> None:
        folder = "__HIVE_DEFAULT_PARTITION__" if day is None else day
        nothing.write.mode("overwrite").parquet(f"{path}/as_of_date={folder}")

    with ThreadPoolExecutor(16) as pool:  # each is a job of its own without any rows
        list(pool.map(clear, set(dates) - set(left)))


def clear_runs(envelopes: DataFrame, path: str) -> None:
    """Leave the folders of the given runs without a document.

    ``envelopes`` are stored ones, with their date parts and ``run_id``.  All
    folders are replaced by one write, each by a file without content.
    """
    write_folders(envelopes.select(F.lit("").alias("value"), *RUN_FOLDER), path, RUN_FOLDER)


def partition_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
