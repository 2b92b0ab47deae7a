"""Writes, reruns and plans of the lake jobs, on small tables built here."""

import json
import os

import pytest
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.plans import layers, pipeline
from pricelake.session import prepare_session
from pricelake.sources import lake as lk
from conftest import landed_tables, quote

NOW = "2026-04-15T06:00:00Z"


def test_bronze_round_trip_keeps_unknown_fields_and_nulls(spark, workdir):
    env = spark.createDataFrame(
        [("20260414T060000Z", "2026-04-14T06:00:00+00:00", "quotehub", "usd", ["a"], '[{"id": "a", "x": null, "tags": [1]}]')],
        "run_id string, ingested_at string, source string, currency string, assets array<string>, body string",
    ).select("run_id", "ingested_at", "source", "currency", "assets", F.parse_json("body").alias("data"))
    path = f"{workdir}/bronze"
    lk.write_bronze(env, path)
    back = lk.read_bronze(spark, path).first()
    assert (back["year"], back["month"], back["day"], back["run_id"]) == ("2026", "04", "14", "20260414T060000Z")
    item = lk.envelope_items(lk.read_bronze(spark, path)).first()["item"]
    assert json.loads(item) == {"id": "a", "x": None, "tags": [1]}
    assert lk.read_bronze(spark, f"{workdir}/missing").count() == 0


def test_run_folders_of_all_days_are_listed_by_one_job(spark, workdir):
    for month in (4, 5):
        for day in range(10, 27):
            for run in range(33):
                folder = f"{workdir}/bronze/year=2026/month=0{month}/day={day}/run_id=r{month}-{day}-{run}"
                os.makedirs(folder)
                with open(f"{folder}/part.json", "w") as out:
                    json.dump({"data": []}, out)
    for read in (lk.read_bronze, lk.stored_run_ids, lk.read_operational):
        spark.sparkContext.setJobGroup(f"list-{read.__name__}", "list run folders")
        found = read(spark, f"{workdir}/bronze")
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(f"list-{read.__name__}")
        spark.sparkContext.setJobGroup("other", "other")
        assert len(jobs) <= 1 and found.select("run_id").distinct().count() == 2 * 17 * 33


def test_small_runs_are_written_by_many_tasks(spark, workdir):
    env = spark.range(64).select(
        F.format_string("r%02d", "id").alias("run_id"), F.lit("2026-04-14T06:00:00Z").alias("ingested_at"), F.lit("s").alias("source"),
        F.lit("usd").alias("currency"), F.array(F.lit("a")).alias("assets"), F.lit("[]").alias("body"),
    ).dropDuplicates(["run_id"]).withColumn("data", F.parse_json("body"))
    lk.write_bronze(env.drop("body"), f"{workdir}/bronze")
    files = [f for _, _, names in os.walk(f"{workdir}/bronze") for f in names if f.startswith("part-")]
    assert len(files) == 64 and len({f.split("-")[1] for f in files}) == 8  # the session's shuffle partitions


def test_new_folders_hold_one_file_and_existing_ones_are_replaced(spark, workdir):
    def store(*rows):
        lk.write_folders(spark.createDataFrame(rows, "value string, day string, run_id string"), f"{workdir}/runs", ["day", "run_id"])

    odd = "a/b=1 %é:[x]"
    store(("old", "01", "r1"), ("1", "01", odd), ("2", "01", odd), ("kept", "02", "r1"), ("none", None, "r1"))
    files = [f for _, _, names in os.walk(f"{workdir}/runs/day=01") for f in names]
    assert len(files) == 2  # neither checksums nor anything else beside them
    store(("new", "01", "r1"), ("more", "01", "r1"), ("added", "03", "r1"))
    back = spark.read.schema("value string, day string, run_id string").text(f"{workdir}/runs")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [("new", "01", "r1"), ("more", "01", "r1"), ("1", "01", odd), ("2", "01", odd), ("kept", "02", "r1"), ("none", None, "r1"), ("added", "03", "r1")], key=str
    )


def test_folder_names_are_read_back_whatever_their_characters(spark, workdir):
    rows = [('{"run_id": "document"}', "2026", "04", "14", run) for run in ("a/b=1 %é:[x]+y", "r 2+3", "%41")]
    lk.write_folders(spark.createDataFrame(rows, "value string, year string, month string, day string, run_id string"), f"{workdir}/runs", lk.RUN_FOLDER)
    runs = spark.createDataFrame([("%41",)], "run_id string")
    assert sorted(r["run_id"] for r in lk.read_bronze(spark, f"{workdir}/runs").collect()) == sorted(row[-1] for row in rows)
    assert [r["run_id"] for r in lk.read_runs(spark, f"{workdir}/runs", runs).collect()] == ["%41"]


def test_many_small_files_are_read_by_few_tasks(spark, workdir):
    prepare_session(spark)
    rows = spark.range(600).selectExpr("'{}' value", "'2026' year", "'04' month", "'14' day", "cast(id as string) run_id")
    lk.write_folders(rows, f"{workdir}/runs", lk.RUN_FOLDER)
    for read in (lk.read_bronze, lk.read_operational):
        stored = read(spark, f"{workdir}/runs")
        assert stored.count() == 600 and stored.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
        plan = stored.select("run_id")._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema: struct<run_id:string>" in plan  # no partition for each run


def test_filters_are_not_prepared_for_each_document(spark, workdir):
    prepare_session(spark)
    lk.write_folders(spark.createDataFrame([('{"currency": "eur"}', "r1"), ('{"currency": "usd"}', "r2")], "value string, run_id string"), f"{workdir}/runs", ["run_id"])
    other = lk.read_bronze(spark, f"{workdir}/runs").where("currency != 'usd'")
    assert spark.conf.get("spark.sql.json.filterPushdown.enabled") == "false"
    assert [r["run_id"] for r in other.collect()] == ["r1"]


def test_empty_input_leaves_silver_untouched(spark, workdir):
    path = f"{workdir}/silver"
    runs, items = landed_tables(spark, [("20260414T060000Z", [quote("a", "a", "A", 1)])])
    sil = layers.silver.build_silver(runs, items, F.lit(NOW).cast("timestamp"))
    assert lk.replace_table(sil, path, "as_of_date", source=items)
    before = sorted(os.listdir(path))
    empty = items.limit(0)
    assert not lk.replace_table(sil.limit(0), path, "as_of_date", source=empty)
    assert sorted(os.listdir(path)) == before
    assert lk.read_table(spark, path, schemas.SILVER).count() == 1


def test_rerun_of_operational_job_changes_nothing(spark, data_dir, workdir):
    lake = pipeline.Lake(workdir, os.path.join(data_dir, "odd"))
    first = pipeline.process_runs(spark, lake, NOW, strict=False)
    n = first.records.count()
    version = pipeline.current_version(spark, lake)
    second = pipeline.process_runs(spark, lake, NOW)
    assert n > 0 and second.records.count() == 0 and second.runs.count() == 0
    assert pipeline.current_version(spark, lake) == version
    led = pipeline.run_ledger(spark, lake)
    assert led.where(F.col("run_id").isin([r["run_id"] for r in first.runs.collect()]) & (F.col("status") != "PROCESSED")).count() == 0


def test_strict_mode_fails_before_any_write(spark, data_dir, workdir):
    lake = pipeline.Lake(workdir, os.path.join(data_dir, "odd"))
    with pytest.raises(pipeline.RejectedQuotes):
        pipeline.process_runs(spark, lake, NOW)
    assert pipeline.current_version(spark, lake) == 0
    assert not os.path.exists(lake.operational)


def test_failed_batch_emits_failure_message_and_raises(spark, data_dir, workdir):
    lake = pipeline.Lake(workdir, os.path.join(data_dir, "odd"))
    # Made-up replies missing required columns, so the ingest stage fails.
    broken = spark.createDataFrame([(1,)], "response_id bigint")
    with pytest.raises(Exception):
        pipeline.daily_batch(spark, lake, broken, NOW)
    msgs = spark.read.parquet(lake.outbox).collect()
    assert [(m["channel"], m["subject"]) for m in msgs] == [("failures", "Crypto pipeline failure")]
    assert json.loads(msgs[0]["body"])["stage"] == "ingest"
    assert not os.path.exists(lake.silver)


def test_gold_plan_stays_in_the_jvm_and_prunes_columns(spark, data_dir):
    df = layers.gold_table(spark, os.path.join(data_dir, "odd"), NOW)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ReadSchema: struct<raw_key:string,pos:int,item:string>" in plan
