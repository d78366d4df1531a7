"""Collection runs landed as snapshots while their pages still arrive.

Pages come as a stream, in any order. A run has ended when some page was
captured more than ``idle_minutes`` after the run's latest one, or when the
stream is at its end. Its rows are then landed as a snapshot version; pages
that come later and change them land a further version.

Session windows with a watermark would drop such late pages, so each batch is
folded into tables that only grow:

- ``pages``: the parsed tables of the pages, by batch.
- ``runs``: per batch and run, the latest capture time. This small table alone
  tells which runs are due, and in which batches their pages are.
- ``snapshots``: the rows of each landed version.
- ``landed``: per run looked at, its version and a digest of its rows. It is
  written last, so a batch cut short is done again in full, and one that is
  delivered again is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from curveworks.session import path_exists
from curveworks.sources import pages as pg
from curveworks.sources.tables import SCHEMAS

RUNS = "run_id bigint, latest timestamp_ntz, batch bigint"
LANDED = "run_id bigint, version int, digest decimal(38,0), seen bigint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _done(spark: SparkSession, state: str, landing: str) -> bool:
    return path_exists(spark, f"{state}/landed/landing={landing}/_SUCCESS")


def take_pages(batch: DataFrame, number: int, state: str, idle_minutes: int = 30) -> None:
    """Fold one batch of pages into ``state`` and land the runs that have ended."""
    spark, landing = batch.sparkSession, f"b{number:09d}"
    if _done(spark, state, landing):
        return
    pg.first_tables(batch).write.mode("overwrite").parquet(f"{state}/pages/batch={number}")
    (batch.groupBy("run_id").agg(F.max("captured_at").alias("latest"))
     .write.mode("overwrite").parquet(f"{state}/runs/batch={number}"))
    _land(spark, state, landing, number, idle_minutes)


def land_rest(spark: SparkSession, state: str) -> None:
    """Land the runs that are still open, once no more pages are to come for now."""
    last = _read(spark, f"{state}/runs", RUNS).agg(F.max("batch")).first()[0]
    if last is not None and not _done(spark, state, f"b{last:09d}-end"):
        _land(spark, state, f"b{last:09d}-end", last, None)


def _land(spark: SparkSession, state: str, landing: str, number: int, idle_minutes: int | None) -> None:
    """Land a version of every run that has ended and whose rows are new or
    changed, looking only at runs with pages since they were last looked at."""
    arrived = _read(spark, f"{state}/runs", RUNS).where(F.col("batch") <= number)
    before = _read(spark, f"{state}/landed", LANDED).groupBy("run_id").agg(
        F.max("seen").alias("seen"), F.max("version").alias("version"), F.max_by("digest", F.struct("seen", "version")).alias("digest"))
    runs = arrived.groupBy("run_id").agg(F.max("latest").alias("latest"), F.max("batch").alias("last"))
    if idle_minutes is not None:
        now = arrived.agg(F.max("latest")).first()[0]
        runs = runs.where(F.col("latest") + F.make_dt_interval(mins=F.lit(idle_minutes)) < F.lit(str(now)).cast("timestamp_ntz"))
    due = (runs.join(before, "run_id", "left").where("seen is null or last > seen")
           .select("run_id", F.coalesce("version", F.lit(0)).alias("version"), "digest").persist())
    parts = arrived.join(due.select("run_id"), "run_id", "left_semi").select("run_id", "batch")
    schema = f"{pg.PARSED_SCHEMA}, batch bigint"
    rows = pg.ingest_pages(_read(spark, f"{state}/pages", schema).join(parts, ["run_id", "batch"], "left_semi").drop("batch")).persist()
    try:
        # Row numbers make a run's rows distinct, so that their sum tells any change.
        digests = rows.groupBy("run_id").agg(
            F.sum(F.xxhash64(F.to_json(F.struct(*rows.columns))).cast("decimal(20,0)")).cast("decimal(38,0)").alias("now"))
        checked = due.join(digests, "run_id", "left").withColumn("changed", ~F.col("now").eqNullSafe(F.col("digest")))
        version = (F.col("version") + F.col("changed").cast("int")).alias("version")
        (rows.join(checked.where("changed").select("run_id", version), "run_id")
         .write.mode("overwrite").parquet(f"{state}/snapshots/landing={landing}"))
        (checked.select("run_id", version, F.col("now").alias("digest"), F.lit(number).cast("bigint").alias("seen"))
         .write.mode("overwrite").parquet(f"{state}/landed/landing={landing}"))
    finally:
        rows.unpersist()
        due.unpersist()


def landed_runs(spark: SparkSession, state: str, every_version: bool = False) -> DataFrame:
    """The rows of every run's highest version (ingest columns), or those of
    every version with a column ``version``."""
    versions = _read(spark, f"{state}/landed", LANDED).select("run_id", "version").distinct()
    if not every_version:
        versions = versions.groupBy("run_id").agg(F.max("version").alias("version"))
    columns = pg.ingest_pages(spark.createDataFrame([], pg.PARSED_SCHEMA)).schema
    rows = spark.read.schema(columns.add("version", IntegerType())).parquet(f"{state}/snapshots").join(versions, ["run_id", "version"])
    names = [c for c in columns.names if c != "version"]
    return rows.select(*names, "version") if every_version else rows.select(*names)


def follow_pages(spark: SparkSession, source: str, state: str, checkpoint: str, idle_minutes: int = 30,
                 files_per_batch: int | None = None) -> None:
    """Take in the pages that ``source`` (a folder or pattern of Parquet files) holds
    and hasn't given yet, then land what is still open. A further call goes on
    where this one ended or was stopped."""
    reader = spark.readStream.schema(SCHEMAS["quote_pages"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    (reader.parquet(source).writeStream
     .foreachBatch(lambda batch, number: take_pages(batch, number, state, idle_minutes))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    land_rest(spark, state)
