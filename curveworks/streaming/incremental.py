"""Incremental daily reports from snapshot files landing as a stream.

Snapshot files (rows with the ``snapshot_files`` schema) land in a folder;
a file stream with a fixed schema picks them up and ``foreachBatch`` keeps
the published daily reports equal to a full backfill over every file seen
so far. Per batch:

1. Files already seen (by ``file_id``) are skipped, so a replayed batch or a
   file delivered twice changes nothing. New files are shaped once; their
   curve rows go to ``_curves`` and their identity and report date to
   ``_index``, both partitioned by snapshot date. ``_index`` is written last,
   so a batch cut short is redone in full on restart.
2. For every (snapshot date, name) the batch touches, the latest version is
   recomputed from ``_index`` (pruned to those dates).
3. Every report (name, report date) claimed before or after by a pair whose
   latest version changed is recomputed from ``_candidates`` (the latest versions before the
   batch) and those of step 2, and rewritten with dynamic partition
   overwrite; a report no candidate claims any more is replaced by a
   tombstone row (null ``pos``), which readers skip.
4. ``_candidates`` takes up the latest versions of step 2.

Work per batch grows with the batch, plus one scan of ``_candidates`` (one
small row per snapshot date and name). Progress is checkpointed by the
stream, so a restart resumes after the last finished batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curveworks.functions.text import snake_name
from curveworks.operators import context as ctx
from curveworks.plans.curves import shape_curves, template_projection
from curveworks.session import MOVED_BY_TASKS, file_system, path_exists
from curveworks.sinks import reports as rsink
from curveworks.sources.snapshots import clean_quotes, snapshot_manifest
from curveworks.sources.tables import SCHEMAS
from curveworks.spec import DEFAULT_SPEC, CurveSpec

INDEX_SCHEMA = ("file_id bigint, name string, version int, modified_at timestamp_ntz, path string, "
                "report_date string, shaped boolean, snapshot_date date")
CANDIDATE_SCHEMA = "file_id bigint, version int, report_date string, shaped boolean, snapshot_date date, name string"


def _read(spark, path, schema):
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _same_report(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on (name, report date), in which null dates are equal."""
    other = right.select(F.col("name").alias("_name"), F.col("report_date").alias("_date"))
    return left.join(other, (F.col("name") == F.col("_name")) & F.col("report_date").eqNullSafe(F.col("_date")), how)


def _curve_schema(template, spec):
    types = rsink.template_types(template, spec)
    cols = ", ".join(f"{snake_name(h)} {types[h].simpleString()}" for h in template)
    return f"file_id bigint, pos int, report_date string, {cols}, snapshot_date date"


def process_snapshot_batch(batch: DataFrame, state: str, template, entries, spec: CurveSpec = DEFAULT_SPEC) -> None:
    """Fold one batch of landed snapshot files into the published reports."""
    spark = batch.sparkSession
    aside = f"{state}/_writing/{uuid.uuid4().hex}"
    try:
        _fold(batch, state, template, entries, spec, aside)
    finally:
        fs, path = file_system(spark, aside)
        fs.delete(path(aside), True)


def _fold(batch: DataFrame, state: str, template, entries, spec: CurveSpec, aside: str) -> None:
    spark = batch.sparkSession
    index_path, curves_path, cand_path = f"{state}/_index", f"{state}/_curves", f"{state}/_candidates"

    def stored(df: DataFrame, name: str) -> DataFrame:
        # A small table that later steps read again and again. Cached, it would keep all its shuffle partitions.
        df.write.parquet(f"{aside}/{name}")
        return spark.read.schema(df.schema).parquet(f"{aside}/{name}")

    manifest = stored(snapshot_manifest(batch).dropDuplicates(["file_id"]), "manifest")
    dates = [r["snapshot_date"] for r in manifest.select("snapshot_date").distinct().collect()]
    if not dates:
        return
    of_dates = F.col("snapshot_date").isin(dates)
    seen = _read(spark, index_path, INDEX_SCHEMA).where(of_dates).select("file_id")
    new = stored(manifest.join(seen, "file_id", "left_anti"), "new")
    if not new.isEmpty():
        files = batch.select("file_id", "content").join(new.select("file_id"), "file_id", "left_semi").dropDuplicates(["file_id"])
        curves = template_projection(shape_curves(clean_quotes(files), "file_id", spec), template, "file_id", spec, extra=("report_date",))
        (curves.join(new.select("file_id", "snapshot_date"), "file_id").repartition("snapshot_date")
         .write.mode("append").options(**MOVED_BY_TASKS).partitionBy("snapshot_date").parquet(curves_path))
        # A batch cut short here has left curves that the index doesn't know, and leaves them once more.
        heads = (spark.read.schema(_curve_schema(template, spec)).parquet(curves_path).where(of_dates & (F.col("pos") == 0))
                 .select("file_id", "report_date", F.lit(True).alias("shaped")).dropDuplicates(["file_id"]))
        (new.join(heads, "file_id", "left")
         .select("file_id", "name", "version", "modified_at", "path", "report_date",
                 F.coalesce("shaped", F.lit(False)).alias("shaped"), "snapshot_date")
         .repartition("snapshot_date").write.mode("append").partitionBy("snapshot_date").parquet(index_path))

    pairs = manifest.select("snapshot_date", "name").distinct()
    index = spark.read.schema(INDEX_SCHEMA).parquet(index_path).where(of_dates)
    best = F.max_by(F.struct("file_id", "version", "report_date", "shaped"), F.struct("version", "modified_at", "path"))
    latest = (index.join(pairs, ["snapshot_date", "name"], "left_semi").groupBy("snapshot_date", "name")
              .agg(best.alias("b")).select("b.file_id", "b.version", "b.report_date", "b.shaped", "snapshot_date", "name"))
    old = stored(_read(spark, cand_path, CANDIDATE_SCHEMA), "candidates")
    # The candidates are written last: a pair whose latest version is one of them already has its reports.
    latest = stored(latest.join(old.select("snapshot_date", "name", "file_id"), ["snapshot_date", "name", "file_id"], "left_anti")
                    .select(*old.columns), "latest")
    if latest.isEmpty():
        return
    # Every report that a touched pair claimed before or claims now.
    touched_old = old.join(latest, ["snapshot_date", "name"], "left_semi").select(*old.columns)
    keys = stored(touched_old.unionByName(latest).where("shaped").select("name", "report_date").distinct(), "keys")
    now = old.join(latest, ["snapshot_date", "name"], "left_anti").select(*old.columns).unionByName(latest).where("shaped")
    rank = F.struct("snapshot_date", "version")
    winners = stored(_same_report(now, keys, "left_semi")
                     .withColumn("_best", F.max(rank).over(Window.partitionBy("name", "report_date")))
                     .where(rank == F.col("_best")).select("name", "report_date", "file_id", "snapshot_date"), "winners")
    win_dates = [r["snapshot_date"] for r in winners.select("snapshot_date").distinct().collect()]
    rows = (spark.read.schema(_curve_schema(template, spec)).parquet(curves_path)
            .where(F.col("snapshot_date").isin(win_dates) if win_dates else F.lit(False))
            .join(winners.select("file_id", "name"), "file_id").dropDuplicates(["file_id", "pos"]))
    data = rows.select("name", "report_date", "file_id", "pos", *[snake_name(h) for h in template])
    empty = _same_report(keys, winners, "left_anti")
    tombstones = empty.select("name", "report_date", F.lit(None).cast("bigint").alias("file_id"),
                              F.lit(None).cast("int").alias("pos"),
                              *[F.lit(None).cast(rsink.template_types(template, spec)[h]).alias(snake_name(h))
                                for h in template])
    reports = winners.select(F.col("name").alias("report_name"), "report_date")
    context = ctx.daily_context(reports, entries, spec.source_label)
    ctx_tomb = empty.select(F.col("name").alias("report_name"), "report_date",
                            F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("name"),
                            F.lit(None).cast("string").alias("href"))
    rsink.write_daily_reports(data.unionByName(tombstones), context.unionByName(ctx_tomb), f"{state}/reports",
                              template, spec)
    # Last, so that a batch cut short still finds what was claimed before it.
    # Partitioned by (date, name): the overwrite replaces exactly the
    # pairs this batch touched and keeps every other name of that date.
    (latest.repartition(spark.sparkContext.defaultParallelism, "snapshot_date", "name")
     .write.mode("overwrite").options(partitionOverwriteMode="dynamic", **MOVED_BY_TASKS)
     .partitionBy("snapshot_date", "name").parquet(cand_path))


def start_incremental_ingest(spark: SparkSession, landing: str, state: str, checkpoint: str, template, entries,
                             spec: CurveSpec = DEFAULT_SPEC, max_files_per_trigger: int | None = None):
    """Start the stream over ``landing`` (Parquet files of snapshot rows);
    it processes what is there and stops (``availableNow``). Returns the
    streaming query."""
    reader = spark.readStream.schema(SCHEMAS["snapshot_files"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    return (stream.writeStream
            .foreachBatch(lambda df, _epoch: process_snapshot_batch(df, state, template, entries, spec))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def published_reports(spark: SparkSession, state: str, template, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """The daily reports the stream keeps, as backfill rows."""
    return rsink.read_daily_reports(spark, f"{state}/reports", template, spec)
