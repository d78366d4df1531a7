"""Growing the combined history as stored reports land, without rebuilds.

Report sheet rows arrive as a stream in which all rows of one report file
come in the same batch. Per batch, the arriving reports are scanned, gated
on the template and trimmed exactly as the full rebuild does, and their
kept rows replace that report's rows in the history (dynamic partition
overwrite on ``report_id``; a report that now keeps nothing gets a
tombstone row). Each report's collected-date span is stored beside it, so
the context's first and last date are refreshed from one small row per
report. Rejected reports are logged as they arrive, one entry per report
(see :func:`logged_rejects`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.functions.text import snake_name
from curveworks.operators import context as ctx
from curveworks.operators import history as hist
from curveworks.sinks import reports as rsink
from curveworks.sources import reports as rep
from curveworks.sources.tables import SCHEMAS
from curveworks.spec import DEFAULT_SPEC, CurveSpec


def _history_schema(template, spec):
    types = rsink.template_types(template, spec)
    return "pos int, " + ", ".join(f"{snake_name(h)} {types[h].simpleString()}" for h in template) + \
        ", report_id string"


def process_report_batch(batch: DataFrame, state: str, template, entries, spec: CurveSpec = DEFAULT_SPEC) -> None:
    """Fold one batch of report sheet rows into the history."""
    spark = batch.sparkSession
    rows = batch.persist()
    try:
        headers = rep.report_headers(rows)
        arrived = (rows.where(rep.is_report_file(F.col("report_file")))
                   .select(rep.report_id(F.col("report_file")).alias("report_id")).distinct().persist())
        if arrived.limit(1).count() == 0:
            return
        kept = hist.combined_history(rep.daily_report_scan(rows), template, spec)
        types = rsink.template_types(template, spec)
        empty = arrived.join(kept.select("report_id"), "report_id", "left_anti")
        tomb = empty.select(F.lit(None).cast("int").alias("pos"),
                            *[F.lit(None).cast(types[h]).alias(snake_name(h)) for h in template], "report_id")
        out = kept.select("pos", *[snake_name(h) for h in template], "report_id").unionByName(tomb)
        (out.repartition("report_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("report_id").parquet(f"{state}/history"))
        spans = (kept.groupBy("report_id").agg(F.min("collected_date").alias("first_date"),
                                                F.max("collected_date").alias("last_date"))
                 .unionByName(empty.select(F.lit(None).cast("string").alias("first_date"),
                                           F.lit(None).cast("string").alias("last_date"), "report_id")))
        (spans.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("report_id").parquet(f"{state}/_spans"))
        # One partition per arriving report, replaced each time it arrives: a
        # rejected report gets its entry, an accepted one a tombstone (null
        # fingerprint), so a replay never logs twice and a fixed report
        # leaves the log.
        rejected = hist.schema_rejects(headers, template)
        accepted = arrived.join(rejected.select("report_id"), "report_id", "left_anti").select(
            "report_id", F.lit(None).cast("array<string>").alias("header"),
            F.lit(None).cast("string").alias("fingerprint"))
        (rejected.unionByName(accepted).withColumn("logged_at", F.current_timestamp())
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("report_id").parquet(f"{state}/_rejects"))
        span = spark.read.schema("first_date string, last_date string, report_id string").parquet(
            f"{state}/_spans").agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
        ctx.combined_context(span, entries, spec.source_label).write.mode("overwrite").parquet(f"{state}/context")
        arrived.unpersist()
    finally:
        rows.unpersist()


def start_history_append(spark: SparkSession, landing: str, state: str, checkpoint: str, template, entries,
                         spec: CurveSpec = DEFAULT_SPEC, max_files_per_trigger: int | None = None):
    """Start the stream over ``landing`` (Parquet files of report sheet rows,
    each file holding whole reports); processes what is there and stops."""
    reader = spark.readStream.schema(SCHEMAS["report_rows"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(landing).writeStream
            .foreachBatch(lambda df, _epoch: process_report_batch(df, state, template, entries, spec))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def appended_history(spark: SparkSession, state: str, template, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """The history the stream keeps, in the combined history's columns."""
    df = spark.read.schema(_history_schema(template, spec)).parquet(f"{state}/history")
    return df.where(F.col("pos").isNotNull()).select("report_id", "pos", *[snake_name(h) for h in template])


def logged_rejects(spark: SparkSession, state: str) -> DataFrame:
    """Reports the stream currently holds as rejected by the template gate."""
    df = spark.read.schema("header array<string>, fingerprint string, logged_at timestamp, report_id string").parquet(
        f"{state}/_rejects")
    return df.where(F.col("fingerprint").isNotNull()).select("report_id", "header", "fingerprint", "logged_at")
