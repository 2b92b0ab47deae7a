"""Session settings every job relies on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and keep adaptive execution on.

    Quote times, dates and run ids are all defined in UTC, so the zone is
    part of the semantics, not a preference.  Adaptive execution sizes shuffle
    partitions from runtime statistics, broadcasts a join side only when its
    measured size is under the broadcast threshold, and splits skewed join
    partitions.  Tables with a folder for each run have many folders and small
    files, so a task lists a good number of them and reads files by their bytes, not
    only a few.  Each file is one document there, and a filter handed to the JSON
    reader is prepared anew for each file, so filters are left to the query.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "32k")
    spark.conf.set("spark.sql.json.filterPushdown.enabled", "false")
    return spark


def now_column(now: dt.datetime | str | Column | None) -> Column:
    """One clock reading as a timestamp column.

    ``None`` reads the clock once per query (``current_timestamp`` is
    evaluated once per plan), a ``datetime`` or ISO text is fixed by the
    caller, which makes reruns reproducible.
    """
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    if isinstance(now, dt.datetime):
        if now.tzinfo is None:
            now = now.replace(tzinfo=dt.timezone.utc)
        return F.lit(now.astimezone(dt.timezone.utc).isoformat()).cast("timestamp")
    return F.to_timestamp(F.lit(now))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables there, never to a machine-local folder, so
    that the loss of an executor loses nothing that another cannot read.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        # A local session runs on one machine, so a folder of its own is shared.
        import tempfile

        folder = tempfile.mkdtemp(prefix="pricelake-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder.

    Later branches read the stored rows instead of recomputing them, and the
    lineage is cut, so a lost executor costs a re-read, not a recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, unique to this call.

    Queries that show what a write stores (a layer written and read back)
    write there, so they never touch a lake that a caller did not name.
    """
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
